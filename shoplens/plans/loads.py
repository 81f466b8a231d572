"""Loading jobs: the raw star schema, the CSV product catalogue and appended event batches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.sources.schemas import PRODUCTS, TABLES, WEB_EVENTS
from shoplens.sources.sinks import append_table, create_empty_table, overwrite_table, work_folder
from shoplens.sources.tables import read_table, with_default_test_flag

COUNT_SCHEMA = "table_name string, row_count bigint"


def load_star_schema_to(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the five raw tables with their declared schemas and store them under ``target``.

    A stored table whose columns or types differ from the declaration fails the job.
    Values are kept as stored; the only change is the declared default of
    ``is_test_account`` (null becomes 0). Each table replaces an earlier copy.
    Returns one row per table with the rows written.
    """
    counts = []
    for name in TABLES:
        df = read_table(spark, source, name, check=True)
        if name == "customers":
            df = with_default_test_flag(df)
        counts.append((name, overwrite_table(df, os.path.join(target, name))))
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables of ``folder`` into the shared warehouse folder of the session."""
    return load_star_schema_to(spark, folder, work_folder(spark, "warehouse", "raw"))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the product catalogue from a header CSV with the declared schema.

    Fields are quoted where they hold commas or quotes (quotes doubled inside).
    Malformed rows fail the job rather than being skipped or nulled.
    """
    return (
        spark.read.schema(PRODUCTS)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("quote", '"').option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def catalog_csv_load(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Load the CSV catalogue into a typed Parquet table at ``target``; return that table."""
    overwrite_table(read_catalog_csv(spark, csv_path), target)
    return spark.read.parquet(target)


def append_load(spark: SparkSession, batches: list[DataFrame], target: str,
                schema: T.StructType = WEB_EVENTS) -> DataFrame:
    """Create an empty table with the declared schema and append each batch in turn.

    Appending never removes or merges rows; every delivered row is kept.
    """
    create_empty_table(spark, target, schema)
    for batch in batches:
        append_table(batch, target, schema)
    return spark.read.parquet(target)
