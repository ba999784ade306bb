"""Reading the stored tables the detector works on.

Every table lives as ``<base_dir>/<name>.parquet``. Reads are lazy, so Catalyst
prunes columns and pushes filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_MESSAGES = "log_messages"
LOG_LINES = "log_lines"
WINDOW_STATS = "window_stats"
REGISTRY_WRITES = "registry_writes"
SET_WRITES = "set_writes"
DETECTOR_PROFILES = "detector_profiles"


def table_path(base_dir: str, name: str) -> str:
    """Path of a stored table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read a stored table; columns and filters are pruned at the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def log_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records: topic, partition, offset, arrival_ts, msg_key, value (bytes)."""
    return read_table(spark, base_dir, LOG_MESSAGES)


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of landed log files: file_name, line_no, value, landed_at."""
    return read_table(spark, base_dir, LOG_LINES)


def window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partial window statistics stored by earlier streaming runs."""
    return read_table(spark, base_dir, WINDOW_STATS)


def registry_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write log of the keyed registry."""
    return read_table(spark, base_dir, REGISTRY_WRITES)


def set_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write log of the named-set registry."""
    return read_table(spark, base_dir, SET_WRITES)


def detector_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named rule settings, one row per profile."""
    return read_table(spark, base_dir, DETECTOR_PROFILES)
