"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. The first stage drops texts that are null or contain no letters. Very long texts are
processed in full by every stage and span multiple sequences. Ties between duplicates go to the smallest id. Rows with a
null or duplicate id are treated as regular documents, extra columns pass through, and empty input yields no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from seatwise.llm.exact_dedup import drop_exact_duplicates
from seatwise.llm.jobs import END_OF_DOCUMENT, is_held_out, read_corpus_table
from seatwise.llm.language import filter_by_language_confidence, train_language_model
from seatwise.llm.mixing import mix_sources
from seatwise.llm.near_dedup import drop_near_duplicates
from seatwise.llm.packing import pack_sequences
from seatwise.llm.tokenizer import Tokenizer
from seatwise.workspace import materialize_table, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents whose language cannot be identified."""
    return filter_by_language_confidence(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source in proportion to the square root of its size. Upsampled copies keep the original id."""
    return mix_sources(docs, annotate=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, in their shuffled order, into sequences of 2,048 tokens."""
    return pack_sequences(docs, Tokenizer(), END_OF_DOCUMENT)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table.

    Each stage's output is materialized in the shared directory until the next stage has consumed it.
    """
    docs = read_corpus_table(spark, sf_dir)
    with scratch_scope() as scratch:
        for _, stage in STAGES:
            docs = materialize_table(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
    return docs
