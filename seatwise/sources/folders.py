"""Commit checks and safe overwrites for output folders on any Hadoop-compatible file system."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

Reader = DataFrameReader | DataStreamReader

SUCCESS_MARKER = "_SUCCESS"

# Entries left by a successful or failed write: part files, partition folders, markers and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|__magic.*|\..*\.crc|\.spark-staging-.*"
)
# Characters that Spark escapes as %XX in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no file system API of its own."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def to_source_path(spark: SparkSession, path: str) -> str:
    """Return a streaming-compatible path. Streams reject single files, so a file becomes a glob matching only itself."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return f"{path[:-1]}[{path[-1]}]" if fs.isFile(hadoop_path) else path


def delete_scratch_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Register a scratch folder just created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)


def delete_scratch_now(spark: SparkSession, scratch_dir: str) -> None:
    """Immediately delete a folder registered with ``delete_scratch_on_exit``. Unregistered paths are ignored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def partition_folder(column: str, value: str) -> str:
    """Return the escaped ``column=value`` folder name that Spark uses for a partition."""
    return "=".join(
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", part)
        for part in (column, value)
    )


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, folder = _resolve_hadoop_path(spark, path)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(folder))
        if fs.exists(folder)
        else []
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the committed folders directly under ``parent``."""
    return [
        name
        for name in folder_entries(spark, parent)
        if is_committed(spark, f"{parent}/{name}")
    ]


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than Spark output, to prevent data loss from a mistyped path."""
    unexpected = [
        name
        for name in folder_entries(spark, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output, as it holds {unexpected[0]}"
        )


def write_folder(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write ``df`` to ``path`` with a ``_SUCCESS`` marker, overwriting any previous output."""
    require_safe_overwrite(df.sparkSession, path)
    (
        df.write.option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .save(path, file_format, "overwrite", list(partition_by) or None, **options)
    )
