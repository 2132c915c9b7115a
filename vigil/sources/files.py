"""Typed file and relational sources: many Parquet files, parameterized SQL.

* :func:`read_parquet_files` reads any number of Parquet files as one
  DataFrame, each row tagged with its file and 1-based position in the file
  (Parquet's own row index, so no ordering shuffle is needed).
* :func:`read_sql` runs a parameterized query over catalog tables or views
  with named parameter markers, so values are bound, never pasted into text.
* :func:`read_jdbc` reads a query's result from a relational database as a
  partitioned scan when a numeric partition column and its range are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Rows of every Parquet file under ``paths`` with ``file_path`` and 1-based ``row_index`` first."""
    df = spark.read.parquet(*paths)
    data = [F.col(f"`{c}`") for c in df.columns]
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        (F.col("_metadata.row_index") + 1).cast("bigint").alias("row_index"),
        *data,
    )


def read_sql(
    spark: SparkSession, query: str, args: dict | None = None, views: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Result of ``query`` with named markers (``:name``) bound from ``args``; ``views`` are registered first."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """A relational query's rows, read in ``num_partitions`` parallel range scans when a partition column is given."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        reader = reader.option("query", query)
    else:
        reader = (
            reader.option("dbtable", f"({query}) AS q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
