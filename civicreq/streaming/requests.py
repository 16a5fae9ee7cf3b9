"""Streaming jobs over arriving request-export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicreq.functions.timestamps import hour_start, wall_clock_micros
from civicreq.operators.cleaning import clean_rows
from civicreq.operators.reports import CREATED, TYPE, five_boroughs
from civicreq.streaming.batchlog import BatchLog

HOURLY_SCHEMA = "window_start timestamp_ntz, complaint_type string, n bigint"


def clean_stream(raw_stream: DataFrame) -> DataFrame:
    """Every row rule of the cleaning on a stream; no column profile, so only the always-dropped columns go."""
    return clean_rows(raw_stream)


def start_clean_stream(raw_stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append cleaned rows to a Parquet table. The file sink's log makes each batch land exactly once."""
    writer = (
        clean_stream(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)


def hourly_type_counts_stream(cleaned_stream: DataFrame) -> DataFrame:
    """Running counts per creation hour and complaint type. No watermark: rows of any lateness still count."""
    window_start = hour_start(CREATED).alias("window_start")
    return (
        cleaned_stream.where(F.col(CREATED).isNotNull())
        .groupBy(window_start, TYPE)
        .agg(F.count(F.lit(1)).alias("n"))
    )


HOURLY_KEYS = ("window_start", TYPE)


def start_hourly_type_counts(
    raw_stream: DataFrame,
    table_root: str,
    checkpoint_path: str,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep the hourly type counts current: each batch logs the running counts of the keys it changed.

    Every ``compact_every`` batches the log is folded into a snapshot first.
    """
    log = BatchLog(raw_stream.sparkSession, table_root, HOURLY_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            log.compact_latest(list(HOURLY_KEYS), batch_id - 1)
        log.write(batch, batch_id)

    writer = (
        hourly_type_counts_stream(clean_stream(raw_stream))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def wall_clock_event_time(col: str = CREATED):
    """A zone-less wall-clock timestamp as an event-time instant (read as UTC), for watermarks and windows.

    Built from zone-free parts (date, hour, minute, second), so windows of whole days start at wall-clock
    midnight whatever the session time zone.
    """
    return F.timestamp_micros(wall_clock_micros(col))


def daily_borough_counts_stream(cleaned_stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """``borough, day, n`` per creation day, each day emitted once the watermark passes its end.

    The watermark trails the newest creation time seen by ``lateness``. A day is closed, emitted once and its
    state freed when the watermark passes its end; rows for a closed day are dropped (Spark reports them as
    ``numRowsDroppedByWatermark``). Rows within the allowance always count, which bounds the state to the
    open days.
    """
    events = five_boroughs(cleaned_stream).where(F.col(CREATED).isNotNull()).withColumn("event_time", wall_clock_event_time())
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"), "borough")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("w.start")) / F.lit(86_400_000_000)).cast("int"))
    return counts.select("borough", day.alias("day"), "n")


def start_daily_borough_counts(
    raw_stream: DataFrame, sink_path: str, checkpoint_path: str, lateness: str = "2 days", available_now: bool = True
) -> StreamingQuery:
    """Append closed days' counts to a Parquet table."""
    writer = (
        daily_borough_counts_stream(clean_stream(raw_stream), lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)


def current_hourly_type_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """``window_start, complaint_type, n``: the latest count of every key in the hourly counts log."""
    return BatchLog(spark, table_root, HOURLY_SCHEMA).latest(list(HOURLY_KEYS))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stream's Parquet sink as a batch table (only committed files, via the sink's log)."""
    return spark.read.schema(schema).parquet(path)
