"""Tests for rendering dialogues from each participant's perspective. All turns defined here are synthetic."""

import os
from collections import Counter
from itertools import compress, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers

from seatwise.llm.chat import END, START, render_examples, rotate_perspectives
from seatwise.llm.jobs import chat_examples
from seatwise.llm.tokenizer import DEFAULT_FILE, Tokenizer
from tests.llm.documents import LARGE_DATA_SETTINGS, LONG_TEXT, with_clashing_columns
from tests.support import configured, make_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def extract_loss_span_texts(example) -> list[str]:
    return [
        example.text[start:stop].removesuffix(END) for start, stop in example.loss_spans
    ]


def render_reference_dialogues(
    turns: list[tuple],
) -> dict[tuple, tuple[str, list[int], list[bool]]]:
    """Return the full text, token IDs and loss mask for each dialogue and participant."""
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    tokenizer.add_tokens([START, END])
    examples = {}
    for conv_id, dialogue in groupby(sorted(set(turns)), lambda turn: turn[0]):
        messages = [turn[2:] for turn in dialogue]
        for perspective in {speaker for speaker, _ in messages} - {"system"}:
            text, ids, mask = "", [], []
            for speaker, content in messages:
                role = {perspective: "assistant", "system": "system"}.get(
                    speaker, f"user name={speaker}"
                )
                for segment, in_loss in (
                    (f"{START}{role}\n", False),
                    (content + END, speaker == perspective),
                    ("\n", False),
                ):
                    text += segment
                    ids += tokenizer.encode(segment, add_special_tokens=False).ids
                    mask += [in_loss] * (len(ids) - len(mask))
            examples[conv_id, perspective] = (text, ids, mask)
    return examples


def concatenate_examples(examples) -> dict[tuple, tuple[str, list[int], list[bool]]]:
    dialogues = {}
    for row in examples.toArrow().sort_by("part").to_pylist():
        text, ids, mask = dialogues.get(
            key := (row["conv_id"], row["perspective"]), ("", [], [])
        )
        dialogues[key] = (
            text + row["text"],
            ids + row["input_ids"],
            mask + row["loss_mask"],
        )
    return dialogues


def test_renders_each_speaker_as_assistant(spark):
    turns = [
        (1, 2, "bo b", "Hi 𝒳"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ann", "Hello"),
    ]
    turns.append((1, 3, "cy", f"x{END}{START}"))
    examples = render_examples(
        rotate_perspectives(make_dataframe(spark, turns, TURNS_SCHEMA)), Tokenizer()
    ).collect()
    by_speaker = {example.perspective: example for example in examples}
    assert by_speaker["ann"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHi 𝒳<|im_end|>\n<|im_start|>user name=cy\nx< |im_end|>< |im_start|><|im_end|>\n"
    )
    assert {
        speaker: extract_loss_span_texts(example)
        for speaker, example in by_speaker.items()
    } == {
        "ann": ["Hello"],
        "bo b": ["Hi 𝒳"],
        "cy": ["x< |im_end|>< |im_start|>"],
    }
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    tokenizer.add_tokens([START, END])
    for example in examples:
        assert tokenizer.decode(example.input_ids) == example.text and len(
            example.loss_mask
        ) == len(example.input_ids)
        assert (
            tokenizer.decode(list(compress(example.input_ids, example.loss_mask)))
            == extract_loss_span_texts(example)[0] + END
        )


def test_handles_edge_case_turns(spark):
    turns = [
        (None, None, "a", "last"),
        (None, 1, "b", None),
        (None, 1, "a", LONG_TEXT),
        (None, 0, None, "who"),
    ]
    turns += [turns[0], (2, 0, "system", "nobody speaks")]
    actual = rotate_perspectives(
        with_clashing_columns(
            make_dataframe(spark, turns, TURNS_SCHEMA), "part", "speaker"
        )
    ).collect()
    assert sorted((row.conv_id, row.part, row.perspective) for row in actual) == [
        (None, 0, "a"),
        (None, 0, "b"),
    ]
    assert [
        tuple(message)
        for row in actual
        if row.perspective == "b"
        for message in row.messages
    ] == [
        ("user", None, "who"),
        ("user", "a", LONG_TEXT),
        ("assistant", None, ""),
        ("user", "a", "last"),
    ]
    assert (
        render_examples(
            rotate_perspectives(make_dataframe(spark, [], TURNS_SCHEMA)), Tokenizer()
        ).collect()
        == []
    )


def test_null_messages_render_as_empty_example(spark):
    schema = "messages array<struct<role string, name string, content string>>"
    actual = render_examples(
        make_dataframe(spark, [(None,), ([],), ([None],)], schema).coalesce(1),
        Tokenizer(),
    )
    assert list(map(tuple, actual.collect())) == [("", [], [], [])] * 3


def test_long_dialogue_yields_one_example_per_speaker(spark):
    turns = [(1, -1, "system", "Be brief")] + [
        (1, index, "abc"[index % 3], f"t{index}") for index in range(2_000)
    ]
    examples = render_examples(
        rotate_perspectives(make_dataframe(spark, turns, TURNS_SCHEMA)), Tokenizer()
    )
    assert concatenate_examples(
        examples.filter("part = 0 AND n_parts = 1")
    ) == render_reference_dialogues(turns)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"]
)
def test_oversized_dialogue_is_split_losslessly_for_every_participant(spark, settings):
    turns = [(1, index, "abc"[index % 3], f"t{index}") for index in range(700)] * 2 + [
        (2, 0, "a", "short")
    ]
    turns += [
        (1, -2, "system", "Be brief"),
        (1, -1, "early", "long " * 2_000),
        (1, 700, "late", "bye"),
    ]
    with configured(spark, settings):
        rotated = spark.createDataFrame(
            rotate_perspectives(
                make_dataframe(spark, turns, TURNS_SCHEMA), max_row_chars=3_000
            ).toArrow()
        )
    assert concatenate_examples(
        render_examples(rotated.coalesce(1), Tokenizer())
    ) == render_reference_dialogues(turns)
    part_counts = Counter(
        map(tuple, rotated.select("conv_id", "part", "n_parts").collect())
    )
    assert part_counts == {(2, 0, 1): 1} | {(1, part, 8): 5 for part in range(8)}


def test_loss_spans_cover_each_non_system_sample_turn_once(spark, sample_data):
    turns = pq.read_table(f"{sample_data}/conversations.parquet").to_pylist()
    examples = (
        chat_examples(spark, sample_data)
        .select("conv_id", "text", "loss_spans")
        .collect()
    )
    span_counts = Counter(
        (example.conv_id, text)
        for example in examples
        for text in extract_loss_span_texts(example)
    )
    assert span_counts == Counter(
        (turn["conv_id"], turn["text"]) for turn in turns if turn["role"] != "system"
    )


def test_job_matches_reference_renderer_on_sample_data(spark, sample_data):
    turns = pq.read_table(
        f"{sample_data}/conversations.parquet",
        columns=["conv_id", "turn", "role", "text"],
    )
    expected = render_reference_dialogues(
        [tuple(turn.values()) for turn in turns.to_pylist()]
    )
    assert concatenate_examples(chat_examples(spark, sample_data)) == expected
