"""Database tables over JDBC: parallel range reads and batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_parallel(spark: SparkSession, url: str, table: str = "purchasehistory",
                        partition_column: str | None = None, lower: int | None = None,
                        upper: int | None = None, num_partitions: int = 8,
                        properties: dict | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds only decide the range boundaries; rows outside them are still read by
    the first and last ranges, so the result is the table's full contents.  Without a
    partition column the table is read by one connection.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 1000) -> None:
    """Append rows to a database table, ``batch_size`` rows per round trip."""
    props = {**(properties or {}), "batchsize": str(batch_size)}
    df.write.jdbc(url, table, mode="append", properties=props)
