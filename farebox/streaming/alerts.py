"""Warnings of tickets shown on two buses, raised while door scans arrive.

A scan is suspicious if the same ticket was shown on another bus up to some minutes before. Scans arrive in any
order and however late, so every scan counts against those before and after it. The stream keeps each ticket's
scans in slots as long as that time span; a scan is judged in its own slot and is evidence there and in the next,
so state is touched only where a scan matters.

Slots that changed are judged again after each micro-batch. That can find a scan twice, so a second stream passes on
the first alert for each scan. Both keep checkpoints: a restart neither loses nor repeats alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.columns import clock_micros
from farebox.operators.bookings import scan_ticket_id

ALERT = "seq bigint, scanned_at timestamp_ntz, ticket_id string, bus_number string, other_bus string"
MINUTE = 60_000_000


def scans_by_slot(scans: DataFrame, minutes: int = 10) -> DataFrame:
    """``ticket_id, slot, scans`` for a stream of scans. Copies of a scan are one element of the set."""
    slot = F.floor(F.col("at") / F.lit(max(minutes, 1) * MINUTE))
    shown = (scans.select("seq", "scanned_at", "bus_number", scan_ticket_id().alias("ticket_id"), clock_micros("scanned_at").alias("at"))
             .where(F.col("ticket_id") != ""))
    return (shown.withColumn("judged", F.explode(F.array(F.lit(True), F.lit(False))))
            .groupBy("ticket_id", F.when(F.col("judged"), slot).otherwise(slot + 1).alias("slot"))
            .agg(F.collect_set(F.struct("seq", "scanned_at", "bus_number", "at", "judged")).alias("scans")))


def shared_tickets(slots: DataFrame, minutes: int = 10) -> DataFrame:
    """The suspicious scans in rows of ``scans_by_slot``, each with one other bus."""
    before = Window.partitionBy("ticket_id", "slot").orderBy("at").rangeBetween(-minutes * MINUTE, Window.currentRow)
    # If any bus in this time differs from the scan's own, the first or the last by name does.
    first, last = F.min("bus_number").over(before), F.max("bus_number").over(before)
    other = F.when(first != F.col("bus_number"), first).when(last != F.col("bus_number"), last)
    return (slots.select("ticket_id", "slot", F.inline("scans")).withColumn("other_bus", other)
            .where(F.col("judged") & F.col("other_bus").isNotNull())
            .select("seq", "scanned_at", "ticket_id", "bus_number", "other_bus"))


def start_judging(scans: DataFrame, checkpoint: str, found_dir: str, minutes: int = 10, available_now: bool = True) -> StreamingQuery:
    """Append suspicious scans to ``found_dir``, each at least once."""
    def judge(slots: DataFrame, batch_id: int) -> None:
        shared_tickets(slots, minutes).write.mode("append").parquet(found_dir)

    writer = (scans_by_slot(scans, minutes).writeStream.outputMode("update").queryName("shared_ticket_scans")
              .option("checkpointLocation", checkpoint).foreachBatch(judge))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_alerts(spark: SparkSession, found_dir: str, checkpoint: str, alert_dir: str, available_now: bool = True) -> StreamingQuery:
    """Pass on what ``start_judging`` finds, each scan exactly once."""
    writer = (spark.readStream.schema(ALERT).parquet(found_dir).dropDuplicates(["seq"])
              .writeStream.outputMode("append").format("parquet").queryName("shared_ticket_alerts")
              .option("checkpointLocation", checkpoint).option("path", alert_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
