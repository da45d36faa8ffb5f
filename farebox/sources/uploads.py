"""Raw ticket uploads: read every column as text by header name, then type them.

An upload has the five required columns in any order and any number of extra columns. Two
layouts exist: ``time`` holding a full ``yyyy-MM-dd HH:mm`` value (seconds may follow), or a ``trip_date`` column
plus ``time`` holding ``HH:mm``. Missing-value tokens are null in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import REQUIRED_TICKET_COLUMNS
from farebox.functions.columns import date_and_time, missing_to_null, text_to_number

_FULL_TIME_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)\z"


def read_upload_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV upload with a header: every column as text, named by the header, in file order.
    No type inference, so nothing is guessed from a sample. Large files are split across tasks;
    ``multi_line`` allows quoted line breaks inside values but reads each file in one task."""
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("multiLine", "true" if multi_line else "false").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_upload_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet upload with the columns that its files really have, as stored: a declared schema would
    make absent columns look present and drop extra ones."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def as_text(raw: DataFrame) -> DataFrame:
    """Every column as text."""
    typed = [name for name, kind in raw.dtypes if kind != "string"]
    return raw.withColumns({name: F.col(f"`{name}`").cast("string") for name in typed}) if typed else raw


def missing_required(columns: list[str]) -> list[str]:
    """Required column names absent from ``columns``, in the required order."""
    present = set(columns)
    return [c for c in REQUIRED_TICKET_COLUMNS if c not in present]


def upload_time(raw: DataFrame):
    """The journey time of an upload row as ``timestamp_ntz`` (null when unreadable)."""
    time_text = missing_to_null("time")
    if "trip_date" in raw.columns:
        return date_and_time(missing_to_null("trip_date"), time_text)
    return date_and_time(F.regexp_extract(time_text, _FULL_TIME_RE, 1),
                         F.regexp_extract(time_text, _FULL_TIME_RE, 2), seconds=True)


def type_upload(raw: DataFrame) -> DataFrame:
    """Typed ticket rows: stops and extra columns as text with missing tokens as null, ``time``
    parsed, numbers read after trimming (the passenger count truncated toward zero). Every input
    row is kept."""
    missing = missing_required(raw.columns)
    if missing:
        raise ValueError(f"upload lacks required columns: {', '.join(missing)}")
    extras = [c for c in raw.columns if c not in REQUIRED_TICKET_COLUMNS]
    typed = [
        missing_to_null("from_stop").alias("from_stop"),
        missing_to_null("to_stop").alias("to_stop"),
        upload_time(raw).alias("time"),
        text_to_number("passenger_count").try_cast("long").alias("passenger_count"),
        text_to_number("fare").alias("fare"),
    ]
    return raw.select(*typed, *[missing_to_null(c).alias(c) for c in extras])
