"""Events lost behind the watermark, for a stream that takes one hour of arrivals at a time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions import parsing
from botsieve.operators import events as ev
from botsieve.operators import windows as win
from botsieve.settings import DEFAULT, DetectorSettings


@dataclass
class ArrivalCounts:
    """foreachBatch writer of each arrival hour's events by event window.

    Counts of all micro-batches stay in ``out_dir``, whatever restarts lie between; a retried
    batch replaces its own.
    """

    out_dir: str
    settings: DetectorSettings = DEFAULT

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        event_time = F.when(F.col("status") == parsing.STATUS_VALID, F.col("event_time"))
        (ev.parse_messages(batch, ("arrival_ts",)).withColumn("event_time", event_time)
         .groupBy(win.epoch_bucket("arrival_ts", 3600).alias("batch_start"),
                  win.epoch_bucket("event_time", self.settings.window_s).alias("window_start"))
         .agg(F.count("event_time").alias("events"), F.max("event_time").alias("latest"))
         .write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}"))


def dropped_by_hour(counts: DataFrame, settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Per arrival hour: its watermark, valid events, and those whose window had closed before it.

    The watermark of an hour is the latest event of all earlier hours, less the allowed lateness.
    """
    seconds = lambda n: F.make_dt_interval(secs=F.lit(n))
    # One row for each hour: few enough for a single ordered window.
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.groupBy("batch_start").agg(F.max("latest").alias("latest")).select(
        "batch_start", (F.max("latest").over(earlier) - seconds(settings.watermark_s)).alias("watermark"))
    closed = F.col("window_start") + seconds(settings.window_s) <= F.col("watermark")
    return counts.join(marks, "batch_start").groupBy("batch_start", "watermark").agg(
        F.sum("events").alias("events"), F.sum(F.when(closed, F.col("events")).otherwise(0)).alias("dropped_events"))
