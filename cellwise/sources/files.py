"""Readers and writers: headed CSV in, day-partitioned Parquet in and out.

Paths are any URI Spark can read (local, HDFS, object stores).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DAY_PARTITIONS = ("year", "month", "day")

#: Takes about two thirds of the room that Spark's default does for tables of text.
COMPRESSION = "zstd"

#: Bytes of a file that a task reads at most where it sorts what it reads. Sorted rows take some thirty times as many.
SORTED_SPLIT_BYTES = 16 << 20

# CSV reading defaults: header line gives the names, every column stays text, a
# doubled quote inside a quoted field is one quote, unquoted text keeps its spaces.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "enforceSchema": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None, **options) -> DataFrame:
    """Read headed CSV files (a file, a folder of files or a list of either) as all-text columns.

    Column names come from the header line. All files must name the same columns in the same
    order: one that does not fails the job, named, rather than being read by position. Empty fields read as NULL, ``NA`` stays
    text, short records are padded with NULL and fields beyond the header's count
    are dropped. A header line repeated inside a file is an ordinary record.
    Extra keyword arguments are passed to Spark's CSV reader.
    """
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **{k: str(v) for k, v in options.items()}})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path if isinstance(path, str) else list(path))


def read_partitioned_parquet(
    spark: SparkSession,
    path: str,
    partition_columns: Sequence[str] = DAY_PARTITIONS,
    data_schema: StructType | None = None,
    columns: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read a Parquet store split into ``column=value`` folders, partition values kept as text.

    Spark would otherwise infer ``day=01`` as the integer 1; an explicit text type
    returns folder values exactly as written. Filters on the partition columns
    prune folders before any file is opened. ``columns`` sets the output order
    (default: data columns, then partition columns). ``folder`` reads only that part of the store.
    """
    if data_schema is None:
        data_schema = spark.read.parquet(path).schema
    fields = [f for f in data_schema.fields if f.name not in partition_columns]
    schema = StructType(fields + [StructField(c, StringType(), True) for c in partition_columns])
    df = spark.read.schema(schema).option("basePath", path).parquet(folder or path)
    return df.select(*columns) if columns else df


def read_partition(
    spark: SparkSession,
    path: str,
    values: dict[str, str],
    partition_columns: Sequence[str] = DAY_PARTITIONS,
    data_schema: StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one partition of a store (for example one day) by its folder values.

    Spark lists only the folder that the leading partition columns name, not the whole
    store, so pass ``data_schema`` as well. A folder that does not exist has no rows.
    """
    folder = path.rstrip("/")
    for c in partition_columns:
        if not str(values.get(c, "")).isalnum():  # not given, or escaped in folder names
            break
        folder += f"/{c}={values[c]}"
    try:
        df = read_partitioned_parquet(spark, path, partition_columns, data_schema, columns, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = read_partitioned_parquet(spark, path, partition_columns, data_schema, columns)
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(str(v)))
    return df.where(cond)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str] = DAY_PARTITIONS,
    replace: str = "all",
    rebalance: bool = True,
    sorted_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet under ``column=value`` folders.

    ``replace="all"`` makes the target hold exactly this data: everything it held
    before is removed, days absent from ``df`` included. ``replace="present"``
    rewrites only the partitions that ``df`` has rows for and leaves every other
    folder untouched, so rerunning the same batch changes nothing.

    With ``rebalance`` the rows are redistributed by the partition values before
    writing, letting adaptive execution split large days and merge small ones into
    files of the advisory size instead of one file per task and day.

    ``sorted_by`` gives the order of rows within a file. Similar rows side by side take less room.
    """
    if replace not in ("all", "present"):
        raise ValueError(f"replace must be 'all' or 'present', got {replace!r}")
    if rebalance and partition_columns:
        df = df.hint("rebalance", *partition_columns)
    options = {}
    if sorted_by:
        df = df.sortWithinPartitions(*partition_columns, *sorted_by)
        options["parquet.writer.version"] = "v2"  # stores how a text starts only where that changes
    (
        df.write.mode("overwrite")
        .options(**options)
        .option("partitionOverwriteMode", "static" if replace == "all" else "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path, compression=COMPRESSION)
    )


@contextmanager
def small_splits(spark: SparkSession, split_bytes: int = SORTED_SPLIT_BYTES) -> Iterator[None]:
    """Jobs run inside this block read files in splits of ``split_bytes`` at most.

    For jobs whose first step sorts: the memory of a task then stays the same however large the table is.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(split_bytes))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spread_input(df: DataFrame, partitions: int | None) -> DataFrame:
    """Hash-spread a table over ``partitions`` tasks; None leaves it as it is read.

    For a small table stored as one Parquet row group or CSV file, whose parsing and
    keying would otherwise run in a single task. It shuffles the whole table, so leave
    it out for tables that are read from many splits.
    """
    return df if partitions is None else df.repartition(partitions, *df.columns)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as an unpartitioned Parquet table, replacing what the path held."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
