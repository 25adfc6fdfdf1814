"""Build chat training examples from dialogues with any number of speakers by rotating the assistant role.

Each dialogue is rendered once per participant. That participant's turns become assistant messages, the other
participants' turns become named user messages, and loss is computed only on assistant messages. Every participant turn
is therefore a training target exactly once, with all preceding turns as context.

An example normally occupies one row, regardless of its turn count. Oversized examples are chunked across rows. Chunks
are not standalone examples: concatenating their messages, texts, ids and masks reproduces the full example exactly.
"""

import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import accumulate, compress, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seatwise.llm.corpus import text_or_empty
from seatwise.llm.tokenizer import TOKEN_ID_DTYPE, Encoder, Tokenizer
from seatwise.operators.columns import named
from seatwise.operators.joins import join_on
from seatwise.operators.ordering import running_total
from seatwise.operators.skew import flag_bloom_matches, join_summaries
from seatwise.workspace import materialize_compact, releasing_scratch

# ChatML special tokens. They use the first two ids after the tokenizer's vocabulary.
START, END = "<|im_start|>", "<|im_end|>"
EXAMPLE_SCHEMA = "text string, loss_spans array<struct<start long, stop long>>, input_ids array<int>, loss_mask array<boolean>"
# A dialogue's perspectives are processed consecutively, so a small cache avoids re-encoding its turns for each one.
TURN_CACHE_SIZE = 1024
TURN_ORDER = ("unnumbered", "turn", "speaker", "content")


@releasing_scratch
def rotate_perspectives(
    turns: DataFrame,
    max_row_chars: int = 1 << 20,
    system_speakers: Collection[str] = ("system",),
    *,
    id_col: str = "conv_id",
    order_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Build the dialogue's ``messages`` (``role``, ``name``, ``content``) for each ``conv_id`` and ``perspective``.

    Turns from ``system_speakers`` remain system messages, and turns without a speaker become unnamed user messages.
    Neither gets a perspective, so a dialogue containing only such turns produces no rows.

    To bound task memory, a dialogue longer than ``max_row_chars`` characters is chunked into ``n_parts`` rows, with a
    0-based ``part`` index. Every participant gets every chunk, including those in which they have no turns. A single
    turn is never split, however long. To keep each example in one row, set the limit above your training length.

    Null text is treated as empty. Turns with the same number are ordered by speaker and text, and unnumbered turns sort
    last. Duplicate rows are dropped, and rows with a null id form one dialogue. Other columns are ignored, and empty
    input produces no rows.
    """
    turns_df = turns.select(
        named(id_col).alias("conv_id"),
        named(order_col).isNull().alias("unnumbered"),
        named(order_col).alias("turn"),
        coalesce(named(speaker_col).cast("string"), lit("")).alias("speaker"),
        text_or_empty(text_col).alias("content"),
    )
    turn_size = least(length("content") + len(START + END), lit(max_row_chars))
    dialogue_sizes = turns_df.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    oversized_dialogues = materialize_compact(
        dialogue_sizes.where(col("size") > max_row_chars)
    )
    if oversized_dialogues.isEmpty():
        perspectives = _build_whole_dialogues(turns_df, system_speakers)
    else:
        flagged = flag_bloom_matches(
            turns_df, oversized_dialogues, ["conv_id"], "is_long"
        )
        chunked = _build_chunked_dialogues(
            flagged.where("is_long").withColumn("size", turn_size),
            max_row_chars,
            system_speakers,
        )
        perspectives = _build_whole_dialogues(
            flagged.where("NOT is_long"), system_speakers
        ).unionByName(chunked)

    def to_message(turn: Column) -> Column:
        speaker = turn["speaker"]
        role = when(speaker == col("perspective"), "assistant").when(
            speaker.isin(*system_speakers), "system"
        )
        name = when(role.isNull() & (speaker != ""), speaker)
        return struct(
            role.otherwise("user").alias("role"),
            name.alias("name"),
            turn["content"].alias("content"),
        )

    return perspectives.select(
        "conv_id",
        "part",
        "n_parts",
        "perspective",
        transform("turns", to_message).alias("messages"),
    )


def render_examples(dialogues: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``messages`` with ChatML ``text``, ``loss_spans``, ``input_ids`` and ``loss_mask`` columns.

    Loss covers the content and end token of each assistant message. Spans are 0-based, end-exclusive character offsets
    within the row. ChatML markers in a name or turn are escaped with a space after the ``<`` to prevent turn injection.
    Null or empty ``messages`` yield an empty example, null messages are skipped, and long messages are not truncated.
    """
    schema = StructType.fromDDL(EXAMPLE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = lru_cache(TURN_CACHE_SIZE)(tokenizer.encoder(special_tokens=False))
        for batch in batches:
            yield pa.array(
                [
                    _render_example(row.as_py() or [], encode, tokenizer.size)
                    for row in batch
                ],
                arrow_type,
            )

    rendered = dialogues.withColumn("messages", render("messages"))
    return rendered.withColumns(
        {name: col("messages")[name] for name in schema.names}
    ).drop("messages")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct(*TURN_ORDER))).alias("turns")


def _build_whole_dialogues(
    turns: DataFrame, system_speakers: Collection[str]
) -> DataFrame:
    participants = array_except(col("turns.speaker"), lit(["", *system_speakers]))
    dialogues = (
        turns.groupBy("conv_id")
        .agg(_collect_sorted_turns())
        .selectExpr("*", "0L AS part", "1L AS n_parts")
    )
    return dialogues.withColumn("perspective", explode(participants))


def _build_chunked_dialogues(
    turns: DataFrame, max_row_chars: int, system_speakers: Collection[str]
) -> DataFrame:
    """Split dialogues into chunks, assigning each turn by its start offset.

    A turn's ``size`` never exceeds the chunk size, so ``part`` numbers have no gaps.
    """
    cumulative = running_total(
        materialize_compact(turns.distinct()),
        ["conv_id"],
        TURN_ORDER,
        col("size"),
        "upto",
        "all",
    )
    chunked = materialize_compact(
        cumulative.withColumn("part", expr(f"(upto - size) DIV {max_row_chars}"))
    )
    speakers = chunked.groupBy("conv_id", col("speaker").alias("perspective")).agg(
        F.max("part").alias("part")
    )
    dialogue_stats = speakers.groupBy("conv_id").agg(
        count("*").alias("crowd"), (F.max("part") + 1).alias("n_parts")
    )
    speaker_parts = (
        join_summaries(speakers, dialogue_stats, ["conv_id"], "crowd", "perspective")
        .where(~col("perspective").isin("", *system_speakers))
        .selectExpr(
            "conv_id",
            "n_parts",
            "perspective",
            "explode(sequence(0, n_parts - 1)) AS part",
        )
    )
    return join_on(
        chunked.groupBy("conv_id", "part").agg(_collect_sorted_turns()),
        speaker_parts.hint("shuffle_hash"),
        ["conv_id", "part"],
    )


def _render_example(
    messages: list[dict[str, str]], encode: Encoder, start_id: int
) -> tuple[Any, ...]:
    start_token, end_token = np.array([[start_id], [start_id + 1]], TOKEN_ID_DTYPE)
    segments = [("", start_token[:0], False)]
    for message in filter(None, messages):
        name = " name=" + re.sub(r"\s", "_", message["name"]) if message["name"] else ""
        header, content = (
            _escape_chat_markers(text)
            for text in (f"{message['role']}{name}\n", message["content"] or "")
        )
        segments += [
            (START + header, np.concatenate([start_token, encode(header)]), False),
            (
                content + END,
                np.concatenate([encode(content), end_token]),
                message["role"] == "assistant",
            ),
            ("\n", encode("\n"), False),
        ]
    texts, ids, has_loss = zip(*segments)
    spans = compress(pairwise(accumulate(map(len, texts), initial=0)), has_loss)
    return (
        "".join(texts),
        list(spans),
        np.concatenate(ids).view(np.int32),
        np.repeat(has_loss, list(map(len, ids))),
    )


def _escape_chat_markers(text: str) -> str:
    return text.replace(START, f"< {START[1:]}").replace(END, f"< {END[1:]}")
