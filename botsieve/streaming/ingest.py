"""Log ingestion as a stream: landed JSON-array files to topic records.

New files in the spool folder are read a bounded number per micro-batch; each line is
cleaned by position and becomes one record with no key. The file source lists every file
it has read in the checkpoint, so each file name is consumed once and a restart publishes
no line of a finished file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsieve.functions.cleaning import clean_line
from botsieve.settings import TOPIC
from botsieve.sources.spool import number_lines, read_spool_stream
from botsieve.sources.topic import publish_to_broker


def topic_records_of(lines: DataFrame) -> DataFrame:
    """Landed lines with their columns and, in place of ``value``, the topic record that each becomes."""
    return lines.withColumns({"topic": F.lit(TOPIC), "msg_key": F.lit(None).cast("binary"), "value": clean_line("value").cast("binary")})


def start_ingest_to_table(spark: SparkSession, spool_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int = 100, glob: str | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Ingest landed files into a Parquet table of topic records (for replay or audit).

    Each batch has a folder of its own, which a repeated batch replaces.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (topic_records_of(number_lines(batch)).select("file_name", "line_no", "topic", "msg_key", "value")
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    return (read_spool_stream(spark, spool_dir, max_files_per_trigger, glob).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_ingest_to_broker(spark: SparkSession, spool_dir: str, bootstrap_servers: str,
                           checkpoint_dir: str, max_files_per_trigger: int = 100,
                           trigger: dict | None = None) -> StreamingQuery:
    """Ingest landed files into the topic on a broker, with leader acknowledgement."""
    records = topic_records_of(read_spool_stream(spark, spool_dir, max_files_per_trigger))
    return publish_to_broker(records, bootstrap_servers, checkpoint_dir, trigger=trigger)
