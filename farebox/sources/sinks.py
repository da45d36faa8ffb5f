"""Sinks: Parquet outputs, CSV exports, JSON documents and versioned table publishing.

Writers never delete anything: outputs go to folders a run creates for itself, tables are
published as new version folders, and appends add files. A written output is read back and
returned, so the caller continues from the stored rows instead of recomputing the plan (which
also cuts the lineage).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that keep text exactly: no trimming, RFC-style doubled quotes, quoted line breaks.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return the stored rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Add ``df`` as new files to the table folder at ``path``."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line into a new folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# On reading, an unquoted empty field is a null and a quoted one ("") an empty text. The parser
# reports unquoted empty fields as the null token, so it must differ from the empty text.
_READ_NULL_TOKEN = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV files written by ``write_csv`` with the given schema. Written texts may hold
    quoted line breaks, hence ``multi_line``; pass False to split large files across tasks when
    no value has one."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true" if multi_line else "false")
            .option("nullValue", _READ_NULL_TOKEN).option("emptyValue", "")
            .schema(schema).csv(path))


def write_recommendations_json(recs: DataFrame, path: str) -> None:
    """One JSON document (one line) per recommendation."""
    recs.write.mode("errorifexists").json(path)


# ---------------------------------------------------------------- versioned tables

def new_version() -> str:
    """Sortable version name: UTC time and a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and return its name. Readers see it once
    ``mark_complete`` notes it, so more rows can be added first.
    ``partition_by`` lays the version out in one folder per value, so filters on those columns
    skip whole folders."""
    version = f"version={new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_root.rstrip('/')}/{version}")
    return version


def publish_table(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the newest version of the table at ``table_root`` and return the
    version folder. Older versions stay in place; readers take the newest complete one, which is
    known by a marker written once all its rows are."""
    version = write_version(df, table_root, partition_by)
    mark_complete(df.sparkSession, table_root, version)
    return f"{table_root.rstrip('/')}/{version}"


def mark_complete(spark: SparkSession, root: str, name: str) -> None:
    """Note that the folder ``name`` under ``root`` holds all its rows."""
    spark.range(1).coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/_complete/{name}")


def list_complete(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root`` that are noted as complete, in order. Lists one small file
    for each, never the data files."""
    files = list_data_files(spark, f"{root.rstrip('/')}/_complete") or []
    return sorted({f.split("/_complete/", 1)[1].rsplit("/", 1)[0] for f in files})


def list_data_files(spark: SparkSession, path: str) -> list[str] | None:
    """Every data file under ``path`` as Spark lists it (hidden and in-progress files such as
    ``_SUCCESS`` or ``_temporary`` are skipped), or None when ``path`` does not exist. Only the
    listing runs; no file is read."""
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return list(listing.inputFiles())
    except AnalysisException:
        return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (any storage Spark reads)."""
    return list_data_files(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    files = list_data_files(spark, path)
    return bool(files) and len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def active_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder name of the newest complete version of a published table, None before the first one."""
    versions = [name for name in list_complete(spark, table_root) if name.startswith("version=")]
    return versions[-1] if versions else None


def read_active(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest complete version of a published table, without rows added to it later."""
    version = active_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table_root.rstrip('/')}/{version}")


def _additions(version: str | None) -> str:
    return f"added-to={(version or 'first').removeprefix('version=')}"


def add_to_active(df: DataFrame, table_root: str) -> None:
    """Add ``df`` to the newest version of a published table. Readers see all of its rows or none, and
    the next version starts without them. Before the first version the rows belong to the table that
    it will replace."""
    add_to_version(df, table_root, active_version(df.sparkSession, table_root))


def add_to_version(df: DataFrame, table_root: str, version: str | None) -> None:
    """Add ``df`` to one version of a table, also to one that readers do not see yet."""
    name = f"{_additions(version)}/part={new_version()}"
    df.write.mode("errorifexists").parquet(f"{table_root.rstrip('/')}/{name}")
    mark_complete(df.sparkSession, table_root, name)


def read_added(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The rows added to the newest version of a published table, None if there are none."""
    prefix = _additions(active_version(spark, table_root)) + "/"
    names = [name for name in list_complete(spark, table_root) if name.startswith(prefix)]
    return spark.read.parquet(*[f"{table_root.rstrip('/')}/{name}" for name in names]) if names else None
