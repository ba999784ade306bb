"""Writing output tables so that a rerun replaces what it rewrites and never duplicates it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, covered: DataFrame | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Dynamic partition overwrite: a rerun for a day rewrites that day's folder and leaves
    the other days alone. ``covered`` has the days that the run covers: those of them that are
    stored but have no more rows become empty.
    """
    emptied = []
    if covered is not None:
        stored = read_or_empty(df.sparkSession, path, df.schema).select(partition_col).distinct()
        emptied = [r[0] for r in stored.join(covered.select(partition_col), partition_col, "left_semi")
                   .join(df.select(partition_col), partition_col, "left_anti").collect()]
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    for day in emptied:
        df.limit(0).drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={day}")


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType, kind: str = "parquet") -> DataFrame:
    """Read a table of files, or an empty frame with ``schema`` if it does not exist yet."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
