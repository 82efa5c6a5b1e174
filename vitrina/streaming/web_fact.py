"""The web-behaviour fact maintained from the web-event feed.

Events may arrive late and twice. Copies are removed with streaming
``dropDuplicates`` on ``evento_id`` (its state lives in the checkpoint, so a repeat
arriving after a restart is still dropped); dimension keys are stable functions of the
event's own values, so no lookup table is read; rows are appended through the file sink, whose commit log makes
each micro-batch land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.plans.star import build_fact_comportamiento_web
from vitrina.streaming.feeds import read_feed, run_to_end


def start_web_fact(spark: SparkSession, source_folder: str, output: str, checkpoint: str, once: bool = True,
                   moved_keys: dict[str, dict[int, int]] | None = None):
    """``moved_keys`` is the key map of the warehouse whose dimensions the fact is read with."""
    events = read_feed(spark, source_folder, "eventos_web").dropDuplicates(["evento_id"])
    fact = build_fact_comportamiento_web(events, deduplicate=False, moved=moved_keys or {})
    writer = fact.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def web_fact_from_stream(spark: SparkSession, source_folder: str, work: str) -> DataFrame:
    """Consume the feed to its end into ``work``/fact and return the table."""
    run_to_end(start_web_fact(spark, source_folder, f"{work}/fact", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/fact")
