"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from storelens.sources.tables import table_path

BATCH = "batch"


def table_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern from which a stream reads a table.

    A table kept as a folder of files is a source by itself; one kept as a single file is
    picked by its name from the data folder.
    """
    path = table_path(data_dir, name)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path, None) if files.getFileStatus(hadoop).isDirectory() else (data_dir, hadoop.getName())


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str) -> None:
    """Process everything available now in micro-batches, then stop.

    The same job started again later picks up only what arrived since.
    """
    query = (stream.writeStream.queryName(name).foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def earlier_batches(spark: SparkSession, path: str, schema: T.StructType | None, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (a replayed batch never sees its own)."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df.filter(F.col(BATCH) < F.lit(batch_id))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"
