"""Alerts when a datasource stops reporting trips from a region.

Every batch moves the clock to the latest arrival it has seen, so an alert is raised
while a feed is silent, by the arrival of other feeds' files. What a batch
needs of the past is one row per feed: when its last trip landed, and whether
its silence has been reported. That state and the batch's alerts are written
under the batch id, so a batch that is repeated after a stop reports nothing twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from routelake.functions.text import normalize_label
from routelake.session import path_exists
from routelake.streaming.live import (_batch_dir, _committed, first_deliveries_and_log, gathered, is_small, read_ingested,
                                      write_together)

FEED = ["region", "datasource"]
FEEDS = "region string, datasource string, last timestamp, reported boolean, clock timestamp"


def watch_silences(spark: SparkSession, feed: DataFrame, out_root: str, checkpoint: str,
                   after: timedelta = timedelta(days=7), available_now: bool = True) -> StreamingQuery:
    """Report under ``<out_root>/alerts`` each silence longer than ``after``, and again when the feed resumes.

    Takes a landing feed in order of arrival. Only first deliveries of a file count as trips, but
    every delivery moves the clock. Trips without region or datasource belong to no feed.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        alerts, state, log = outputs = [_batch_dir(f"{out_root}/{name}", batch_id) for name in ("alerts", "feeds", "_files")]
        if all(_committed(spark, path) for path in outputs):
            return
        small = is_small(batch)
        batch = gathered(batch) if small else batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trips, files = first_deliveries_and_log(spark, batch, f"{out_root}/_files", batch_id, small)
            before = (spark.read.schema(FEEDS).parquet(_batch_dir(f"{out_root}/feeds", batch_id - 1)) if batch_id
                      else spark.createDataFrame([], FEEDS))
            ticks = batch.select(F.col("landed_at").alias("clock")).unionByName(before.select("clock"))
            clock = gathered(ticks, small).agg(F.max("clock")).first()[0]
            landed = (trips.select(*[normalize_label(name).alias(name) for name in FEED], F.col("landed_at").alias("last"))
                      .dropna(subset=FEED).distinct().withColumn("reported", F.lit(False)))
            known = gathered(landed.unionByName(before.drop("clock")), small)
            since = F.lag("last").over(Window.partitionBy(*FEED).orderBy("last"))
            resumed = (known.withColumn("silent_since", since).where(F.col("last") > F.col("silent_since") + after)
                       .select(*FEED, "silent_since", F.col("last").alias("resumed_at")))
            latest = known.groupBy(*FEED).agg(F.max(F.struct("last", "reported")).alias("latest")).select(*FEED, "latest.*")
            silent = F.lit(clock) > F.col("last") + after
            raised = (latest.where(silent & ~F.col("reported"))
                      .select(*FEED, F.col("last").alias("silent_since"), F.lit(None).cast("timestamp").alias("resumed_at")))
            write_together({log: files, state: latest.withColumns({"reported": silent, "clock": F.lit(clock)}),
                            alerts: resumed.unionByName(raised)})
        finally:
            batch.unpersist()

    writer = feed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silences(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per silence so far: when the feed's last trip landed and when it resumed (NULL while it is silent)."""
    root = f"{out_root}/alerts"
    if not path_exists(spark, root):
        return spark.createDataFrame([], "region string, datasource string, silent_since timestamp, resumed_at timestamp")
    return read_ingested(spark, root).groupBy(*FEED, "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
