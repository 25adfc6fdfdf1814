"""Small document DataFrames for tests. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seatwise.operators.ordering import MAX_GROUP_ROWS_SETTING
from seatwise.operators.skew import MAX_BROADCAST_ROWS_SETTING
from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "count",
    "size",
    "draw",
    "document",
    "identity",
    "component",
    "column_0",
    "_salt",
    "a.b",
)
# Force small inputs through the code paths for large and skewed tables.
LARGE_DATA_SETTINGS = {
    MAX_BROADCAST_ROWS_SETTING: 3,
    MAX_GROUP_ROWS_SETTING: 500,
    "spark.sql.shuffle.partitions": 3,
}


def make_random_words(seed: int, n: int) -> list[str]:
    """Generate ``n`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def make_templated_texts(n: int, n_fields: int = 60) -> list[str]:
    """Generate ``n`` texts from one template. Each field has eight fixed words and one of four values."""
    rng = random.Random(n)
    fields = [make_random_words(500 + field, 12) for field in range(n_fields)]
    return [
        " ".join(" ".join([*field[:8], rng.choice(field[8:])]) for field in fields)
        for _ in range(n)
    ]


LONG_TEXT = " ".join(make_random_words(99, 45_000))
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n", "en", None, 3),
    (4, "one", None, "a", 3),
    (5, "the very same row twice over", "en", "b", 28),
    (5, "the very same row twice over", "en", "b", 28),
    (5, "another text under that id", "en", "b", 26),
    (None, "a row that has no id", "en", "b", 20),
    (6, "größer 𝒳 ☃", "de", "b", 10),
    (7, LONG_TEXT, "en", "a", len(LONG_TEXT)),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ID."""
    return make_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns. Each holds its own name as a literal."""
    return df.withColumns(
        {name: lit(name) for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and IDs, and clashing column names."""
    return with_clashing_columns(
        make_dataframe(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )


def make_empty_documents(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the documents schema."""
    return make_dataframe(spark, [], DOCUMENTS_SCHEMA)


def get_edge_case_rows(*indices: int) -> list[tuple]:
    """Return the rows of ``make_edge_case_documents`` at the given indices."""
    return [(*EDGE_CASE_ROWS[index], *CLASHING_COLUMNS) for index in indices]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
