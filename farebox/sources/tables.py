"""Fixed schemas of the tables the jobs read, and a reader that applies them.

A table ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a folder of files). Reading
with the declared schema skips schema inference on large folders and pins every column type.

Tickets may instead come from a published table, see ``ticket_root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.config import DAY_PARTITION
from farebox.functions.columns import text_to_number
from farebox.sources.sinks import active_version, read_active, read_added, read_csv

S, L, D, TS, DT, B = (T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType(),
                      T.DateType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tickets": _schema(("from_stop", S), ("to_stop", S), ("time", TS), ("passenger_count", L),
                       ("fare", D), ("route_id", S), ("distance_km", D)),
    "ticket_uploads": _schema(("route_id", S), ("from_stop", S), ("to_stop", S),
                              ("passenger_count", S), ("fare", S), ("distance_km", S),
                              ("trip_date", S), ("time", S)),
    "stops": _schema(("name", S), ("code", S), ("lat", D), ("lng", D)),
    "crew": _schema(("bus_number", S), ("person_type", S), ("person_id", S), ("name", S),
                    ("rating", D)),
    "booking_requests": _schema(("seq", L), ("requested_at", TS), ("kind", S), ("from_stop", S),
                                ("to_stop", S), ("passenger_name", S), ("passenger_phone", S),
                                ("passenger_email", S), ("travel_date", DT), ("travel_time", S),
                                ("bus_number", S), ("seats", L), ("fare_amount", D),
                                ("payment_method", S)),
    "ticket_scans": _schema(("seq", L), ("scanned_at", TS), ("bus_number", S), ("payload", S)),
    "complaint_requests": _schema(("seq", L), ("requested_at", TS), ("bus_number", S),
                                  ("person_type", S), ("person_id", S), ("category", S),
                                  ("description", S), ("timestamp", TS)),
    "incidents": _schema(("seq", L), ("requested_at", TS), ("employee_id", S), ("bus_number", S),
                         ("incident_type", S), ("description", S), ("location", S)),
    "complaint_updates": _schema(("seq", L), ("updated_at", TS), ("complaint_id", S),
                                 ("status", S), ("notes", S)),
    "registration_requests": _schema(("seq", L), ("requested_at", TS), ("username", S),
                                     ("full_name", S), ("email", S), ("phone", S),
                                     ("designation", S), ("employee_id", S)),
    "registration_decisions": _schema(("seq", L), ("requested_at", TS), ("registration_id", S),
                                      ("decision", S), ("note", S)),
    "vehicle_positions": _schema(("bus_number", S), ("route", S), ("status", S), ("lat", D),
                                 ("lng", D), ("reported_at", TS)),
    "routes": _schema(("route_code", S), ("name", S), ("from_stop", S), ("to_stop", S), ("distance_km", D),
                      ("duration_min", L), ("status", S)),
    "buses": _schema(("bus_number", S), ("capacity", L), ("bus_type", S), ("status", S)),
    "trips": _schema(("trip_id", L), ("departure", TS), ("bus_number", S), ("route_code", S),
                     ("driver_id", S), ("conductor_id", S), ("status", S)),
    "seat_requests": _schema(("seq", L), ("requested_at", TS), ("trip_id", L), ("passenger_phone", S),
                             ("seats", L)),
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its fixed schema. If the session names a published ticket
    table, ``tickets`` is its newest version with the bookings added since."""
    root = ticket_root(spark) if name == "tickets" else None
    if root is None:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if active_version(spark, root) is None:
        tickets = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    else:
        tickets = _with_ticket_types(read_active(spark, root))
    added = read_added(spark, root)
    if added is None:
        return tickets
    added = _with_ticket_types(added)
    if DAY_PARTITION in tickets.columns:
        added = added.withColumn(DAY_PARTITION, F.to_date("time"))
    return tickets.unionByName(added)


TICKET_TABLE_CONF = "spark.farebox.ticketTable"


def ticket_root(spark: SparkSession) -> str | None:
    """Folder of the published ticket table that uploads replace, bookings extend and all ticket jobs
    read: the session setting ``spark.farebox.ticketTable``. Unset, jobs read the table of their
    data folder. Until the first upload is published, that table is also what the setting stands for."""
    return spark.conf.get(TICKET_TABLE_CONF, None)


def _with_ticket_types(stored: DataFrame) -> DataFrame:
    """The ticket columns with their declared types, absent ones as null. Uploads keep their extra
    columns as text, so a distance has to be read as a number here."""
    def typed(field: T.StructField):
        if field.name not in stored.columns:
            return F.lit(None).cast(field.dataType).alias(field.name)
        kind = stored.schema[field.name].dataType
        if kind == field.dataType:
            return F.col(field.name)
        value = text_to_number(field.name) if kind == S and field.dataType in (L, D) else F.col(field.name)
        return value.try_cast(field.dataType).alias(field.name)

    day = [DAY_PARTITION] if DAY_PARTITION in stored.columns else []
    return stored.select(*map(typed, SCHEMAS["tickets"].fields), *day)


def read_exported_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read a ticket export back with the ticket schema."""
    return read_csv(spark, path, SCHEMAS["tickets"])
