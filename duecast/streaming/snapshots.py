"""Continuous merge of arriving monthly snapshot files into the clean panel.

An arrival is what one write put into a folder of its own; it holds whole months, in
any number of part files. A month belongs to its latest arrival (by modification time,
then folder). Its parts may come in several micro-batches: they are added to the parts
already stored, and parts of an older arrival are ignored. Each batch rewrites the
months it touches, so a batch replayed after a restart gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.session import materialize, read_table, write_partitions
from duecast.sources import schemas
from duecast.sources.ingest import SNAPSHOT_COLUMNS, judged_snapshots
from duecast.sources.tables import good_rows


def latest_arrival(rows: DataFrame) -> DataFrame:
    """Rows of the latest arrival of each month; an arrival is as new as its newest part."""
    parts = rows.groupBy("month", "arrival").agg(F.max("arrived").alias("arrived"))
    latest = parts.groupBy("month").agg(F.max(F.struct("arrived", "arrival"))["arrival"].alias("_latest"))
    latest = latest.withColumnRenamed("month", "_month")
    # One row per month: the broadcast is bounded by the calendar.
    same = rows["month"].eqNullSafe(latest["_month"]) & (rows["arrival"] == latest["_latest"])
    return rows.join(F.broadcast(latest), same, "left_semi")


def append_snapshot_stream(
    spark: SparkSession,
    landing: str,
    panel: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file in `landing` not yet merged, then return the panel."""
    reader = spark.readStream.schema(schemas.SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing).select(
        "*",
        F.col("_metadata.file_modification_time").alias("arrived"),
        F.regexp_extract("_metadata.file_path", r"^(.*)/[^/]*$", 1).alias("arrival"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        stored = read_table(spark, panel)
        if stored is not None:
            # Bounded by the calendar.
            months = [r[0] for r in batch.select("month").distinct().collect()]
            touched = F.col("month").isin([m for m in months if m is not None]) | (F.col("month").isNull() & F.lit(None in months))
            rows = rows.unionByName(stored.where(touched).select(*batch.columns)).distinct()
        write_partitions(materialize(judged_snapshots(latest_arrival(rows)), "merged-months"), panel, "month")

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return good_rows(spark, panel, schemas.SNAPSHOTS).select(*SNAPSHOT_COLUMNS)
