"""Quality checks of a raw (all-text) ticket upload.

* null profile: missing values per required column, judged on the raw text;
* negative counts: values below zero once the two numeric columns are read as numbers;
* duplicates: rows beyond the first of each group equal in every column, the numeric columns
  compared as numbers and missing equal to missing;
* invalid times: rows whose date and time do not form a real timestamp.

The quality report takes all of it from one grouped pass: rows are grouped by their normalised
values (which is what the duplicate count needs anyway), and each group carries its size and how
many of its rows had raw missing numbers, so null and negative counts are sums over the groups.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import REQUIRED_TICKET_COLUMNS
from farebox.functions.columns import missing_to_null, round_half_even, text_to_number
from farebox.functions.numbering import top_ranked
from farebox.sources.uploads import missing_required, upload_time

NUMERIC = ("passenger_count", "fare")


def _is_missing(raw: DataFrame, c: str):
    if c not in raw.columns:
        return F.lit(True)
    return missing_to_null(c).isNull()


def required_columns(spark: SparkSession, columns: list[str]) -> DataFrame:
    """One row: the required names that are absent, every name found, and whether all are there."""
    missing = missing_required(columns)
    return spark.range(1).select(
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.array(*[F.lit(c) for c in columns]).cast("array<string>").alias("found_columns"),
        F.lit(not missing).alias("passed"))


def _pct(part, whole):
    return round_half_even(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), 2)


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per required column over all rows, one global aggregate."""
    counts = raw.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(_is_missing(raw, c)).alias(c) for c in REQUIRED_TICKET_COLUMNS])
    stacked = counts.select("_total", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
        for c in REQUIRED_TICKET_COLUMNS])))
    return stacked.select("column_name", "null_count",
                          _pct(F.col("null_count"), F.col("_total")).alias("null_pct"),
                          (F.col("null_count") > 0).alias("is_issue"))


def negative_counts(raw: DataFrame) -> DataFrame:
    """Values below zero per numeric column once read as numbers."""
    counts = raw.agg(*[F.count_if(text_to_number(c) < 0).cast("long").alias(c) for c in NUMERIC])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("negative_count")) for c in NUMERIC])))
    return stacked.withColumn("is_issue", F.col("negative_count") > 0)


def _normalised(raw: DataFrame) -> DataFrame:
    cols = [text_to_number(c).alias(c) if c in NUMERIC else missing_to_null(c).alias(c)
            for c in raw.columns]
    flags = [_is_missing(raw, c).alias(f"_raw_missing_{c}") for c in NUMERIC]
    return raw.select(*cols, *flags)


def upload_groups(raw: DataFrame) -> DataFrame:
    """Rows grouped by their normalised values: group size and raw-missing counts."""
    norm = _normalised(raw)
    return norm.groupBy(*raw.columns).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(f"_raw_missing_{c}")).alias(f"_missing_{c}") for c in NUMERIC])


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of equal rows (numbers compared as numbers)."""
    g = upload_groups(raw)
    s = g.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
              F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
    return s.withColumn("duplicate_pct",
                        F.coalesce(_pct(F.col("duplicate_rows"), F.col("total_rows")), F.lit(0.0)))


def invalid_time_count(raw: DataFrame) -> DataFrame:
    """Rows with a time whose date and time do not form a real timestamp."""
    checked = ~_is_missing(raw, "time")
    return raw.agg(F.count_if(checked).cast("long").alias("rows_checked"),
                   F.count_if(checked & upload_time(raw).isNull()).cast("long").alias("invalid_time_count"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Row count, columns with missing values, columns with negatives, duplicate rows, number of
    issues and ``quality_score = max(0, 100 - 10 * issues)``."""
    g = upload_groups(raw)

    def missing_sum(c):
        if c not in raw.columns:
            return F.sum("_n")
        if c in NUMERIC:
            return F.sum(f"_missing_{c}")
        return F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(F.lit(0)))

    s = g.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        *[F.coalesce(missing_sum(c), F.lit(0)).alias(f"_nulls_{c}") for c in REQUIRED_TICKET_COLUMNS],
        *[F.coalesce(F.sum(F.when(F.col(c) < 0, F.col("_n"))), F.lit(0)).alias(f"_neg_{c}") for c in NUMERIC],
    )
    null_cols = F.filter(F.array(*[F.when(F.col(f"_nulls_{c}") > 0, F.lit(c)) for c in REQUIRED_TICKET_COLUMNS]),
                         lambda x: x.isNotNull())
    neg_cols = F.filter(F.array(*[F.when(F.col(f"_neg_{c}") > 0, F.lit(c)) for c in NUMERIC]),
                        lambda x: x.isNotNull())
    out = s.select("total_rows", null_cols.alias("null_columns"), neg_cols.alias("negative_columns"),
                   "duplicate_rows")
    issues = (F.size("null_columns") + F.size("negative_columns")
              + F.when(F.col("duplicate_rows") > 0, F.lit(1)).otherwise(F.lit(0))).cast("long")
    return (out.withColumn("issue_count", issues)
            .withColumn("quality_score",
                        F.greatest(F.lit(0), F.lit(100) - F.lit(10) * F.col("issue_count")).cast("long")))


def upload_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in stored order (files by path, rows by position in the file), as
    stored. A bounded top-n over the file position, not a sort of the whole upload.

    Parquet reports each row's index in its file. Other formats (CSV) do not; there a row's place
    is the start of its file split and its place within the task that reads the split, which
    follows the file."""
    meta_fields = raw.select("_metadata").schema[0].dataType.fieldNames()
    if "row_index" in meta_fields:
        place = [F.col("_metadata.row_index").alias("_row")]
    else:
        place = [F.col("_metadata.file_block_start").alias("_block"),
                 F.monotonically_increasing_id().alias("_row")]
    order = ["_file", "_row"] if "row_index" in meta_fields else ["_file", "_block", "_row"]
    files, read = sorted(raw.inputFiles()), 1
    # Only the first files are read, twice as many each time they hold too few rows.
    while read < len(files) and _in_files(raw, files[:read]).limit(n).count() < n:
        read *= 2
    located = _in_files(raw, files[:read]).select("*", F.col("_metadata.file_path").alias("_file"), *place)
    first = top_ranked(located, order, n, "row_number")
    return first.select("row_number", *raw.columns)


def _in_files(raw: DataFrame, files: list[str]) -> DataFrame:
    """The rows of some files. Spark leaves out the other files when it plans the scan. Slashes after
    the scheme are ignored, as the listing writes ``file:///a`` where rows carry ``file:/a``."""
    path = F.regexp_replace(F.col("_metadata.file_path"), "^([^/]*:)/*", "$1")
    return raw.where(path.isin([re.sub("^([^/]*:)/*", r"\1", f) for f in files]))
