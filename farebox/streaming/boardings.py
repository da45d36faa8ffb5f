"""Boardings: door scans of a bus that follow each other within some minutes, kept current while scans arrive.

Scans arrive in any order and however late. The stream therefore keeps each bus's scans in slots as long as the longest
gap: scans of one slot always belong together, and only neighbouring slots can be linked. A late scan changes one slot,
and with it perhaps joins two boardings; no scan is ever too late. A checkpoint makes restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.columns import clock_micros
from farebox.operators.bookings import scan_ticket_id

SLOT = "bus_number string, slot bigint, scans array<struct<seq: bigint, scanned_at: timestamp_ntz, ticket_id: string>>, batch bigint"
MINUTE = 60_000_000


def scans_by_slot(scans: DataFrame, gap_min: int = 5) -> DataFrame:
    """``bus_number, slot, scans`` for a stream of scans. Copies of a scan are one element of the set."""
    slot = F.floor(clock_micros("scanned_at") / F.lit(gap_min * MINUTE)).alias("slot")
    return scans.groupBy("bus_number", slot).agg(
        F.collect_set(F.struct("seq", "scanned_at", scan_ticket_id().alias("ticket_id"))).alias("scans"))


def start_slots(scans: DataFrame, checkpoint: str, slot_dir: str, gap_min: int = 5, available_now: bool = True) -> StreamingQuery:
    """Append every slot that changed to ``slot_dir``, with the number of its micro-batch."""
    def publish(slots: DataFrame, batch_id: int) -> None:
        slots.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(slot_dir)

    writer = (scans_by_slot(scans, gap_min).writeStream.outputMode("update").queryName("boarding_slots")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def boardings(slots: DataFrame, gap_min: int = 5) -> DataFrame:
    """One row per boarding from the slots published so far, of which the newest version counts."""
    newest = slots.groupBy("bus_number", "slot").agg(F.max_by("scans", "batch").alias("scans"))
    bus = Window.partitionBy("bus_number").orderBy("slot")
    timed = newest.withColumns({"first": F.array_min("scans.scanned_at"), "last": F.array_max("scans.scanned_at")})
    gap = clock_micros("first") - clock_micros(F.lag("last").over(bus))
    begins = F.when(F.coalesce(gap > gap_min * MINUTE, F.lit(True)), F.col("first"))
    return (timed.withColumn("begins", begins).withColumn("first_scan", F.max("begins").over(bus))
            .select("bus_number", "first_scan", F.inline("scans")).groupBy("bus_number", "first_scan")
            .agg(F.max("scanned_at").alias("last_scan"), F.count(F.lit(1)).alias("scans"),
                 F.count_distinct(F.when(F.col("ticket_id") != "", F.col("ticket_id"))).alias("tickets")))
