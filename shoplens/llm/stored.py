"""Keep intermediate rows as tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

#: Spark removes a query's shuffle files once the query has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: What goes to a Python worker at once; executors hold several such batches outside their heap.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, read from a new table in the folder that spark.checkpoint.dir names.

    Like a checkpoint, this cuts the lineage and survives lost executors. The table is compressed,
    and the shuffle files that led to it go at once, as nothing needs them any more.
    """
    spark = rows.sparkSession
    target = f"{spark.sparkContext.getCheckpointDir()}/rows-{uuid.uuid4().hex}"
    wanted = {_CLEAN_UP: "true", _BATCH_BYTES: "4m"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        rows.write.option("compression", "zstd").parquet(target)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(target)
