"""Ticket upload jobs: quality checks of the raw upload and its publication as the typed table.

The raw upload is the ``ticket_uploads`` table of ``data_dir`` (all text). ``upload_path`` may
point at a CSV upload instead; it is then read by header name with no type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import DAY_PARTITION
from farebox.functions.columns import both_ends, null_nan
from farebox.operators import bookings, quality
from farebox.session import new_run_dir
from farebox.sources.sinks import (add_to_version, mark_complete, publish_table, read_active, read_added, write_parquet,
                                   write_version)
from farebox.sources.tables import read_table, table_path, ticket_root
from farebox.sources.uploads import as_text, missing_required, read_upload_csv, read_upload_parquet, type_upload


def _stored(spark: SparkSession, data_dir: str, upload_path: str | None = None) -> DataFrame:
    if upload_path:
        return read_upload_csv(spark, upload_path)
    return read_upload_parquet(spark, table_path(data_dir, "ticket_uploads"))


def _raw(spark: SparkSession, data_dir: str, upload_path: str | None = None) -> DataFrame:
    return as_text(_stored(spark, data_dir, upload_path))


def required_columns_check(spark: SparkSession, data_dir: str, upload_path: str | None = None) -> DataFrame:
    """Which required columns the upload lacks; gates publication."""
    return quality.required_columns(spark, _raw(spark, data_dir, upload_path).columns)


def null_profile(spark: SparkSession, data_dir: str, upload_path: str | None = None) -> DataFrame:
    """Missing values per required column before conversion."""
    return quality.null_profile(_raw(spark, data_dir, upload_path))


def negative_counts(spark: SparkSession, data_dir: str, upload_path: str | None = None) -> DataFrame:
    """Negative passenger counts and fares after reading them as numbers."""
    return quality.negative_counts(_raw(spark, data_dir, upload_path))


def duplicate_count(spark: SparkSession, data_dir: str, upload_path: str | None = None) -> DataFrame:
    """Fully repeated rows after reading the numbers."""
    return quality.duplicate_count(_raw(spark, data_dir, upload_path))


def invalid_time_count(spark: SparkSession, data_dir: str, upload_path: str | None = None) -> DataFrame:
    """Rows whose date and time do not form a timestamp."""
    return quality.invalid_time_count(_raw(spark, data_dir, upload_path))


def upload_quality_report(spark: SparkSession, data_dir: str, upload_path: str | None = None) -> DataFrame:
    """Issue list and quality score of the upload."""
    return quality.quality_report(_raw(spark, data_dir, upload_path))


def upload_preview(spark: SparkSession, data_dir: str, n: int = 10, upload_path: str | None = None) -> DataFrame:
    """The first rows of the stored upload, as stored."""
    return quality.upload_preview(_stored(spark, data_dir, upload_path), n)


def _checked_upload(spark: SparkSession, data_dir: str, upload_path: str | None, out: str) -> DataFrame:
    """The typed rows of the upload, with its quality report written to ``out``. Fails when a required column
    is absent."""
    raw = _raw(spark, data_dir, upload_path)
    missing = missing_required(raw.columns)
    if missing:
        raise ValueError(f"upload lacks required columns: {', '.join(missing)}; nothing published")
    write_parquet(quality.quality_report(raw), f"{out}/quality_report")
    return type_upload(raw)


def ingest_ticket_upload(spark: SparkSession, data_dir: str, upload_path: str | None = None,
                         table_root: str | None = None, partition_by_day: bool = False) -> DataFrame:
    """Check the required columns, write the quality report, type the rows and publish them as the
    newest version of the ticket table (older versions are left in place): the one at ``table_root``,
    else the one that the session's jobs read, else one in the run's own folder. Fails, publishing nothing, when a required column is absent. With ``partition_by_day`` the version is laid out
    by the date of ``time`` (column ``trip_day``), which time-range filters then prune."""
    out = new_run_dir(spark, "ingest_ticket_upload")
    typed = _checked_upload(spark, data_dir, upload_path, out)
    root = table_root or ticket_root(spark) or f"{out}/tickets"
    if partition_by_day:
        publish_table(typed.withColumn(DAY_PARTITION, F.to_date("time")), root, [DAY_PARTITION])
        return read_active(spark, root).select(*typed.columns)
    publish_table(typed, root)
    return read_active(spark, root)


def refresh_ticket_table(spark: SparkSession, data_dir: str, upload_path: str | None = None,
                         table_root: str | None = None) -> DataFrame:
    """The daily refresh: publish the upload as the ticket table, add every route booking to it once, priced
    against the uploaded rows, and report demand per corridor from the table just written. The table is
    the one at ``table_root``, else the one that the session's jobs read, else one of the run. Readers see the
    new table once it holds the bookings too; a refresh that fails or stops before leaves the old one in place."""
    out = new_run_dir(spark, "refresh_ticket_table")
    root = table_root or ticket_root(spark) or f"{out}/tickets"
    version = write_version(_checked_upload(spark, data_dir, upload_path, out), root)
    uploaded = spark.read.parquet(f"{root.rstrip('/')}/{version}")
    booked = bookings.book_route_tickets(read_table(spark, data_dir, "booking_requests"), uploaded)
    add_to_version(bookings.booking_ticket_rows(booked), root, version)
    mark_complete(spark, root, version)

    def rows(table: DataFrame, is_upload: bool) -> DataFrame:
        return table.where(both_ends()).select("from_stop", "to_stop", "passenger_count", null_nan("fare").alias("fare"),
                                               F.lit(is_upload).alias("uploaded"))

    both = rows(read_active(spark, root), True).unionByName(rows(read_added(spark, root), False))
    return both.groupBy("from_stop", "to_stop").agg(
        F.count_if("uploaded").alias("uploaded_rows"), F.count_if(~F.col("uploaded")).alias("booked_rows"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).alias("passenger_count"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fare"))
