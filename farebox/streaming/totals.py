"""Structured Streaming: demand totals kept current as ticket files arrive, and route bookings
appended to the ticket table as booking requests arrive.

Totals are a streaming aggregation in ``complete`` mode with a checkpoint. Every row counts
however late its journey time is, so there is no watermark; the state holds one row per corridor
(or per hour of day), bounded by the stop network, not by the data volume. After each micro-batch
the complete totals are published into ``<publish_dir>/batch=<id>/attempt=<random>``: a replayed
batch writes a new attempt folder instead of touching an old one, and readers take the newest
batch (any complete attempt of it holds the same rows).

The booking feed deduplicates requests by ``seq`` in streaming state - a redelivered request is
appended once, also across batches and restarts - prices each one against a fixed snapshot of
corridor mean fares (a stream-static join) and appends ticket rows through the file sink, whose
commit log makes the output exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.config import BookingRules
from farebox.functions.columns import both_ends, date_and_time, null_nan
from farebox.sources.sinks import is_file, list_complete, mark_complete
from farebox.sources.tables import SCHEMAS


def _file_stream(spark: SparkSession, name: str, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over ``source``: a folder that new files land in, or a single file
    (then its folder is watched for that file name only)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        folder, _, base = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(folder or ".")
    return reader.parquet(source)


def read_ticket_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticket files as a stream with the fixed ticket schema."""
    return _file_stream(spark, "tickets", source, max_files_per_trigger)


def od_totals_aggregate(stream: DataFrame) -> DataFrame:
    """Streaming passenger and fare sums per corridor."""
    t = stream.where(both_ends()).select("from_stop", "to_stop", "passenger_count",
                                         null_nan("fare").alias("fare"))
    return t.groupBy("from_stop", "to_stop").agg(
        F.sum("passenger_count").alias("passenger_count"), F.sum("fare").alias("fare"))


def hourly_totals_aggregate(stream: DataFrame) -> DataFrame:
    """Streaming passenger and fare sums per hour of day."""
    t = stream.where(F.col("time").isNotNull()).select(
        F.hour("time").cast("long").alias("hour"), "passenger_count", null_nan("fare").alias("fare"))
    return t.groupBy("hour").agg(F.sum("passenger_count").alias("passenger_count"), F.sum("fare").alias("fare"))


def _publisher(publish_dir: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:012d}/attempt=a{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{publish_dir.rstrip('/')}/{name}")
        mark_complete(batch.sparkSession, publish_dir, name)
    return publish


def start_totals(aggregate: DataFrame, checkpoint: str, publish_dir: str, name: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run a totals aggregation, publishing the complete totals after every micro-batch."""
    writer = (aggregate.writeStream.outputMode("complete").queryName(name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publisher(publish_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_totals(spark: SparkSession, publish_dir: str, schema: str) -> DataFrame:
    """The totals published by the newest micro-batch (empty before the first one)."""
    published = list_complete(spark, publish_dir)
    if not published:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{publish_dir.rstrip('/')}/{published[-1]}")


def od_totals_view(totals: DataFrame) -> DataFrame:
    """Published corridor totals with the fare per passenger."""
    pax = F.coalesce(F.col("passenger_count"), F.lit(0)).cast("long")
    fare = F.coalesce(F.col("fare"), F.lit(0.0))
    return totals.select("from_stop", "to_stop", pax.alias("passenger_count"), fare.alias("fare"),
                         F.try_divide(fare, pax).alias("avg_fare"))


def hourly_totals_view(totals: DataFrame) -> DataFrame:
    """Published hourly totals with sums of no value as 0."""
    return totals.select(F.col("hour").cast("long").alias("hour"),
                         F.coalesce(F.col("passenger_count"), F.lit(0)).cast("long").alias("passenger_count"),
                         F.coalesce(F.col("fare"), F.lit(0.0)).alias("fare"))


OD_SCHEMA = "from_stop string, to_stop string, passenger_count bigint, fare double"
HOURLY_SCHEMA = "hour bigint, passenger_count bigint, fare double"


def read_scan_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Door scan files as a stream with the fixed scan schema."""
    return _file_stream(spark, "ticket_scans", source, max_files_per_trigger)


# ---------------------------------------------------------------- booking feed

def read_booking_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Booking request files as a stream with the fixed request schema."""
    return _file_stream(spark, "booking_requests", source, max_files_per_trigger)


def booking_ticket_stream(requests: DataFrame, prices: DataFrame, rules: BookingRules = BookingRules(),
                          pieces: int = 16) -> DataFrame:
    """Ticket rows for route bookings in a request stream. ``prices`` is a static table of
    ``from_stop, to_stop, mean_fare`` (the snapshot the bookings are priced against). Each corridor's
    bookings are spread over ``pieces`` tasks, because skewed partitions of a stream are not split."""
    routes = requests.where(F.col("kind") == "route").dropDuplicates(["seq"])
    routes = routes.withColumn("_piece", F.pmod(F.xxhash64("seq"), F.lit(pieces)).cast("int"))
    prices = prices.withColumn("_piece", F.explode(F.array(*map(F.lit, range(pieces)))))
    priced = routes.join(prices, ["from_stop", "to_stop", "_piece"], "left")
    return priced.select(
        "seq", "from_stop", "to_stop",
        date_and_time(F.date_format("travel_date", "yyyy-MM-dd"), F.col("travel_time")).alias("time"),
        F.col("seats").alias("passenger_count"),
        F.coalesce(F.col("mean_fare"), F.lit(rules.default_fare_per_seat)).alias("fare"))


def start_booking_appends(rows: DataFrame, checkpoint: str, ticket_sink: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append ticket rows to the ticket folder through the exactly-once file sink."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", ticket_sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
