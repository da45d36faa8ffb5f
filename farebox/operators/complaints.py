"""Complaints: intake with category checks and crew names, driver incidents, admin updates, the
admin queue and per-person scorecards.

The complaint store holds both sources, keyed by ``(source, seq)``. Crew names are looked up by
``(bus_number, person_type)`` - the bus and role the rider named - not by person id. Busy buses
make that join key skewed on the complaint side; the crew side has one row per key, and hot keys
are salted over several tasks (``farebox.functions.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import COMPLAINT_CATEGORIES
from farebox.functions.columns import request_id, stamp_id
from farebox.functions.joins import DEFAULT_HOT_ROWS, skew_safe_join
from farebox.functions.numbering import number_rows

STORE_COLUMNS = ("source", "seq", "complaint_id", "requested_at", "bus_number", "person_type",
                 "person_id", "person_name", "category", "description", "timestamp", "status",
                 "admin_notes")


def _crew_names(crew: DataFrame) -> DataFrame:
    return (crew.select("bus_number", "person_type", F.col("name").alias("_crew_name"))
            .dropDuplicates(["bus_number", "person_type"]))


def enrich_complaints(requests: DataFrame, crew: DataFrame, categories=COMPLAINT_CATEGORIES,
                      hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every complaint request once, accepted when its category is one of the allowed texts
    (exact), with the named crew member's name and a complaint id; rejects carry a reason. A bus
    and role with ``hot_rows`` or more complaints is spread over several tasks."""
    r = requests.dropDuplicates(["seq"])
    ok = F.col("category").isin(*categories)
    named = skew_safe_join(r, _crew_names(crew), ["bus_number", "person_type"], "left", hot_rows=hot_rows)
    return named.select(
        "seq", ok.alias("accepted"),
        F.when(~ok, F.lit("invalid_category")).alias("reject_reason"),
        F.when(ok, request_id("CMP")).alias("complaint_id"),
        "bus_number", "person_type", "person_id",
        F.when(ok, F.coalesce("_crew_name", F.lit("Unknown"))).alias("person_name"),
        "category",
        F.when(ok, F.coalesce("timestamp", "requested_at")).alias("timestamp"),
        F.when(ok, F.lit("pending")).alias("status"),
        "requested_at", "description")


def incident_rows(incidents: DataFrame) -> DataFrame:
    """Driver incidents as pending complaint-store rows of type ``system``."""
    i = incidents.dropDuplicates(["seq"])
    return i.select(
        F.lit("incident").alias("source"), "seq", stamp_id("INC").alias("complaint_id"), "requested_at",
        "bus_number", F.lit("system").alias("person_type"), F.col("employee_id").alias("person_id"),
        F.lit("System Report").alias("person_name"), F.col("incident_type").alias("category"),
        "description", F.col("requested_at").alias("timestamp"), F.lit("pending").alias("status"),
        F.concat(F.lit("Incident reported by "), F.col("employee_id")).alias("admin_notes"))


def complaint_store(enriched: DataFrame, incidents: DataFrame) -> DataFrame:
    """Accepted complaints and incidents in one store."""
    complaints = enriched.where(F.col("accepted")).select(
        F.lit("complaint").alias("source"), "seq", "complaint_id", "requested_at", "bus_number",
        "person_type", "person_id", "person_name", "category", "description", "timestamp", "status",
        F.lit(None).cast("string").alias("admin_notes"))
    return complaints.unionByName(incident_rows(incidents)).select(*STORE_COLUMNS)


def quarantined(enriched: DataFrame) -> DataFrame:
    """Rejected complaint requests with their reason."""
    return enriched.where(~F.col("accepted")).select("seq", "reject_reason", "bus_number", "person_type",
                                                     "person_id", "category", "requested_at")


def apply_complaint_updates(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The store after admin updates: an update applies to the row with its exact id (the
    smallest seq when ids repeat); the latest update sets the status and the latest non-empty
    note sets the notes."""
    per_id = updates.groupBy("complaint_id").agg(
        F.max_by("status", "seq").alias("_status"),
        F.max_by("notes", F.when(F.coalesce(F.col("notes"), F.lit("")) != "", F.col("seq"))).alias("_notes"),
        F.count(F.lit(1)).alias("_n"))
    targets = store.groupBy("complaint_id").agg(F.min_by(F.struct("source", "seq"), F.col("seq")).alias("_t")) \
        .select("complaint_id", F.col("_t.source").alias("source"), F.col("_t.seq").alias("seq"))
    applied = targets.join(per_id, "complaint_id").drop("complaint_id")
    joined = store.join(applied, ["source", "seq"], "left")
    return joined.select(
        *[c for c in STORE_COLUMNS if c not in ("status", "admin_notes")],
        F.when(F.col("_n").isNotNull(), F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("_notes"), F.col("admin_notes")).alias("admin_notes"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("updates_applied"),
    )


def unknown_updates(store: DataFrame, updates: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Update rows whose complaint id matches no store row (an id with very many updates is
    spread over several tasks)."""
    return skew_safe_join(updates, store.select("complaint_id").distinct(), ["complaint_id"], "left_anti",
                          hot_rows=hot_rows)


def complaint_queue(store: DataFrame, status: str | None = None) -> DataFrame:
    """The admin list: optional status filter, newest first, with total and pending counts taken
    after the filter."""
    kept = store.select("source", "seq", "complaint_id", "bus_number", "person_name", "category", "timestamp", "status")
    if status is not None:
        kept = kept.where(F.col("status") == F.lit(status))
    numbered = number_rows(kept, [F.col("timestamp").desc(), "source", "seq"], "position")
    # The totals read the numbered rows, which are already materialised.
    counts = numbered.agg(F.struct(F.count(F.lit(1)).alias("total"),
                                   F.count_if(F.col("status") == "pending").alias("pending")).alias("c")).scalar()
    return numbered.withColumn("_c", counts).select(
        "position", "source", "seq", "complaint_id", "bus_number", "person_name", "category",
        "timestamp", "status", F.col("_c.total").cast("long").alias("queue_total"),
        F.col("_c.pending").cast("long").alias("queue_pending"))


def crew_scorecard(store: DataFrame) -> DataFrame:
    """Per person: first-seen name and type, number of complaints and counts by category.

    Two-level aggregation: (person, category) first - a partial hash aggregate, so a person with
    very many complaints costs one row per category - then per person."""
    s = store.where(F.col("person_id").isNotNull())
    first_key = F.struct("requested_at", "source", "seq")
    per_cat = s.groupBy("person_id", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct(F.col("person_name").alias("name"), "person_type"), first_key).alias("first"),
        F.min(first_key).alias("first_key"))
    per_person = per_cat.groupBy("person_id").agg(
        F.min_by("first", "first_key").alias("first"),
        F.sum("n").cast("long").alias("total_complaints"),
        F.map_from_entries(F.collect_list(F.struct("category", F.col("n").cast("long")))).alias("by_category"))
    return per_person.select("person_id", F.col("first.name").alias("name"),
                             F.col("first.person_type").alias("person_type"), "total_complaints",
                             "by_category")
