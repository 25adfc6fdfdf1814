"""Deterministic random draws that depend only on a seed and a key, never on row order or partitioning.

A draw is the MD5 digest of ``<seed>|<purpose>|<key>|...``, so anyone can reproduce it from the published seed.
Null keys are omitted from the hash input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, md5

from seatwise.functions import ColumnOrName, as_column


def seeded_draw(seed: int | Column, purpose: str, *keys: ColumnOrName) -> Column:
    """Return 32 uniformly distributed hex digits. Draws with different ``purpose`` values are independent."""
    parts = [lit(seed), lit(purpose), *map(as_column, keys)]
    return md5(concat_ws("|", *[part.cast("string") for part in parts]))


def seeded_coin(seed: int | Column, *keys: ColumnOrName) -> Column:
    """Return a deterministic fair coin flip: true if the draw's first hex digit is 0 to 7."""
    return seeded_draw(seed, "coin", *keys) < "8"
