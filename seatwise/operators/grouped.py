"""Apply a user-defined pandas function to each group of a DataFrame."""

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatwise.operators.ordering import number_rows
from seatwise.workspace import repartition_across_cores

GroupFunction = Callable[[pd.DataFrame], pd.DataFrame]

# Small groups are batched into buckets of about this many rows to amortize the fixed cost of each call to Python.
ROWS_PER_BUCKET = 2000
MIN_BUCKETS = 32

# Without nullable dtypes, pandas casts columns of these types to float or object when they contain nulls.
NULLABLE_TYPES = {
    pa.bool_(): pd.BooleanDtype(),
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
}


def group_apply(
    df: DataFrame,
    keys: Sequence[str],
    rule: GroupFunction,
    schema: StructType | str,
    *,
    order: Sequence[str] = (),
    chunk_rows: int | None = None,
) -> DataFrame:
    """Apply ``rule`` to each group and concatenate the results, with the key columns followed by those of ``schema``.

    ``rule`` receives the non-key columns of one whole group. Integers stay exact even in columns that contain nulls.
    With ``order``, rows are sorted and get a 1-based ``position``. Each group must fit in one worker's memory, unless
    ``rule`` only needs adjacent rows and ``chunk_rows`` is set: it then receives that many consecutive rows at a time.
    """
    if chunk_rows and not order:
        raise ValueError("chunk_rows needs an order")
    result_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    max_size, n_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    rows = (
        number_rows(df, keys, order, size="_size", size_bound=max_size).drop("_size")
        if order
        else df
    )
    rows = rows.withColumn(
        "_chunk", expr(f"(position - 1) DIV {chunk_rows}" if chunk_rows else "0")
    )
    rows = rows.withColumn(
        "_parcel",
        pmod(xxhash64(*keys, "_chunk"), lit(n_rows // ROWS_PER_BUCKET + MIN_BUCKETS)),
    )
    arrow_schema = to_arrow_schema(result_schema)

    def apply_to_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("position") if order else bucket
        groups = defaultdict(list)
        for index, key in enumerate(bucket.select([*keys, "_chunk"]).to_pylist()):
            groups[repr(key)].append(index)
        input_table = bucket.drop_columns([*keys, "_chunk", "_parcel"]).combine_chunks()
        results = [
            rule(
                input_table.take(indices).to_pandas(
                    use_threads=False, types_mapper=NULLABLE_TYPES.get
                )
            )
            for indices in groups.values()
        ]
        key_indices = np.repeat(
            [indices[0] for indices in groups.values()],
            [len(result) for result in results],
        )
        value_arrays = [
            pa.chunked_array(
                [
                    pa.array(result[field.name], field.type, from_pandas=True)
                    for result in results
                ]
            )
            for field in arrow_schema
        ]
        key_arrays = bucket.select(keys).take(key_indices).columns
        return pa.table(
            key_arrays + value_arrays, names=[*keys, *arrow_schema.names]
        ).combine_chunks()

    output_schema = StructType(df.select(*keys).schema.fields + result_schema.fields)
    return (
        repartition_across_cores(rows, "_parcel")
        .groupBy("_parcel")
        .applyInArrow(apply_to_bucket, output_schema)
    )
