"""Table sinks: overwrite, append, CSV report output and keyed merges.

Tables are Parquet folders. Row counts of a write are taken with
``DataFrame.observe`` during the write itself, so no second job re-reads the data.

:class:`KeyedTable` gives MERGE-like upserts on plain Parquet: a merge appends its rows
under the next batch number, and reading takes each key's latest row.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: What a task of a merge reads at most, from files or from a shuffle. Sorting it can take fifty times as much memory.
TASK_BYTES = "16m"
#: A shuffle has so many parts at first; small ones are joined up to TASK_BYTES.
SHUFFLE_PARTS = 1000


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let larger tables lead to more tasks, not to larger ones, in all that is written meanwhile."""
    wanted = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(SHUFFLE_PARTS),
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass explicit output paths")
    return os.path.join(root, "shoplens", *parts)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return work_folder(spark, job, uuid.uuid4().hex)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as a Parquet table at ``path``, replacing an earlier copy; return the rows written."""
    observed, obs = _counted(df)
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def append_table(df: DataFrame, path: str, schema: T.StructType) -> int:
    """Append ``df`` in the declared column order and types; return the rows appended."""
    ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    observed, obs = _counted(ordered)
    observed.write.mode("append").parquet(path)
    return int(obs.get["rows"])


def create_empty_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create (or reset) an empty Parquet table with the declared schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def write_csv_report(df: DataFrame, path: str) -> int:
    """Write a report as comma-separated text with a header row, replacing an earlier copy."""
    observed, obs = _counted(df)
    (observed.write.mode("overwrite")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return int(obs.get["rows"])


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# characters Spark percent-escapes in partition folder names, besides control characters
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_folder(part: str, value) -> str:
    """The folder name Spark gives the partition ``part=value``."""
    if value is None:
        return f"{part}=__HIVE_DEFAULT_PARTITION__"
    text = str(value)
    escaped = "".join(f"%{ord(c):02X}" if c in _ESCAPED or ord(c) < 0x20 else c for c in text)
    return f"{part}={escaped}"


def read_partitions(spark: SparkSession, path: str, part: str, values) -> DataFrame | None:
    """The rows of the given partitions of a partitioned Parquet table, or None if none exists.

    Only the named partition folders are listed, so the cost follows the number of
    partitions read, not the number the table has accumulated.
    """
    folders = [os.path.join(path, partition_folder(part, v)) for v in values]
    folders = [f for f in folders if table_exists(spark, f)]
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders)


class KeyedTable:
    """A Parquet table with one row per ``keys``, kept as a log of batches.

    A merge only appends its rows under the next batch number; reading takes each key's
    latest row. So no stored row is ever rewritten: a merge that breaks off loses
    nothing, running it again changes nothing, and a row may change any other column.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, keys

    def read(self) -> DataFrame:
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        names = [f.name for f in self.schema.fields]
        latest = F.max_by(F.struct(*names, "_removed"), "_batch").alias("_row")
        log = self.spark.read.parquet(self.path).groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).agg(latest)
        return log.where("not _row._removed").select(*[F.col("_row")[n].alias(n) for n in names])

    def match(self, rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
        """Semi or anti join of ``rows`` with ``keys`` on the key columns, nulls equal."""
        renamed = keys.select(*[F.col(k).alias(f"_key_{k}") for k in self.keys])
        same = [rows[k].eqNullSafe(renamed[f"_key_{k}"]) for k in self.keys]
        return rows.join(renamed, same, how)

    def stored_rows(self, keys: DataFrame) -> DataFrame:
        """Current rows of ``keys``."""
        return self.match(self.read(), keys)

    def history(self, keys: DataFrame) -> DataFrame:
        """All rows that ``keys`` have ever had, the current ones included."""
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        logged = self.spark.read.parquet(self.path).where("not _removed")
        return self.match(logged.select(*self.schema.names), keys)

    def replace(self, new_rows: DataFrame, replaced_keys: DataFrame | None = None) -> None:
        """Make the rows of ``replaced_keys`` (default: the keys of ``new_rows``) equal ``new_rows``.

        Keys in ``replaced_keys`` without a new row are removed.
        """
        rows = new_rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        changes = rows.withColumn("_removed", F.lit(False))
        if replaced_keys is not None:
            gone = self.match(replaced_keys.select(*self.keys).distinct(), rows, "left_anti")
            changes = changes.unionByName(gone.withColumn("_removed", F.lit(True)), allowMissingColumns=True)
        stored = table_exists(self.spark, self.path)
        last = self.spark.read.parquet(self.path).agg(F.max("_batch")).first()[0] if stored else None
        self.log(changes, (last or 0) + 1)

    def log(self, changes: DataFrame, batch: int) -> None:
        """Append rows, with ``_removed`` true where a key goes, under a batch number above all earlier ones."""
        with small_tasks(self.spark):
            changes.withColumn("_batch", F.lit(batch).cast("long")).write.mode("append").parquet(self.path)
