"""Column expressions for parsing and cleaning manually entered labels, codes and notes."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
)

from seatwise.functions import ColumnOrName

# Missing-value marker used in spreadsheets and published files.
MISSING = "NA"

# A stage label starts with its number, as in "23: Name". Only unsigned numbers are stripped for display.
STAGE_NUMBER = r"^(-*[0-9]+):"
STAGE_PREFIX = r"^[0-9]*: "

POOLING_NOTE = r"(?s)^Yes \(if pooled with (.*)\)\z"
COMPOUND_CODE_SEPARATOR = "_and_"

_WORD_START = r"(?<![\p{L}\p{M}\p{Nd}'’])(?=\p{L})"


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace the exact string ``NA`` with null."""
    return nullif(text, lit(MISSING))


def clean_cell(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces; return null if the result is empty or ``NA``."""
    return null_if_missing(nullif(trim(text), lit("")))


def split_piece(text: ColumnOrName, separator: str, position: int) -> Column:
    """Split on ``separator`` and return the part at the 1-based ``position``, or null if out of range."""
    return get(split(text, re.escape(separator)), position - 1)


def extract_branch_code(label: ColumnOrName) -> Column:
    """Extract a label's leading stage number as a string; empty if there is none."""
    return regexp_extract(label, STAGE_NUMBER, 1)


def strip_code_prefix(label: ColumnOrName) -> Column:
    """Strip the stage number, so ``23: Name`` becomes ``Name``. Labels with a negative number are unchanged."""
    return regexp_replace(label, STAGE_PREFIX, "")


def normalize_code(code: ColumnOrName) -> Column:
    """Normalize a route code to the format used in the statistics: lowercase, with underscores instead of hyphens."""
    return translate(lower(code), "-", "_")


def title_case(text: ColumnOrName) -> Column:
    """Uppercase each letter not preceded by a letter, digit or apostrophe, and lowercase the rest."""

    def capitalize(word: Column) -> Column:
        return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))

    return array_join(transform(split(text, _WORD_START), capitalize), "")


def pooling_partners(note: ColumnOrName) -> Column:
    """The route codes named in a decision such as ``Yes (if pooled with a, b)``, as an array."""
    codes = split(regexp_extract(note, POOLING_NOTE, 1), ",")
    return array_remove(transform(codes, lambda code: trim(code)), "")


def code_members(branch_code: ColumnOrName) -> Column:
    """Split a compound code such as ``52_and_-8`` into an array of distinct stage codes."""
    return array_distinct(array_remove(split(branch_code, COMPOUND_CODE_SEPARATOR), ""))
