"""Streams equal batch results, also after a restart and with redelivered requests; CSV exports
round-trip."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows
from helpers import table, tickets

from farebox.operators import bookings, demand
from farebox.plans import exports
from farebox.sources.sinks import read_csv, write_csv, write_parquet
from farebox.streaming import totals
from farebox.sources.tables import read_exported_tickets


def _run_od(spark, src, out):
    q = totals.start_totals(totals.od_totals_aggregate(totals.read_ticket_stream(spark, src, 1)),
                            f"{out}/ck", f"{out}/pub", "t_od")
    q.awaitTermination()
    return totals.od_totals_view(totals.latest_totals(spark, f"{out}/pub", totals.OD_SCHEMA))


def test_stream_restart_neither_loses_nor_repeats(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    parts = [
        [("A", "B", "2025-01-01 08:00:00", 1, 2.0), ("A", "B", "2025-01-01 08:00:00", 1, 2.0)],
        [("B", "A", "2024-12-01 08:00:00", 5, float("nan")), (None, "A", None, 3, 1.0)],
        [("A", "B", "2020-01-01 00:00:00", 2, 1.0)],          # very late row still counts
    ]
    for i, p in enumerate(parts[:2]):
        tickets(spark, p).coalesce(1).write.parquet(f"{src}/part{i}")
    first = _run_od(spark, f"{src}/*", f"{scratch_dir}/run")
    assert {(r["from_stop"], r["to_stop"]): r["passenger_count"] for r in first.collect()} == {("A", "B"): 2, ("B", "A"): 5}
    tickets(spark, parts[2]).coalesce(1).write.parquet(f"{src}/part2")
    again = _run_od(spark, f"{src}/*", f"{scratch_dir}/run")
    batch = demand.od_matrix(tickets(spark, [r for p in parts for r in p]))
    assert_same_rows(again.toPandas(), batch.toPandas(), "restart")


def test_booking_stream_appends_each_seq_once(spark, scratch_dir):
    # Made-up booking requests for the test.
    base = {"requested_at": dt.datetime(2025, 1, 1, 8), "kind": "route", "from_stop": "A", "to_stop": "B",
            "passenger_name": "Test Rider", "passenger_phone": "5550000000", "travel_date": dt.date(2025, 1, 2),
            "travel_time": "9:30", "bus_number": "B1", "seats": 2}
    src = f"{scratch_dir}/req"
    table(spark, "booking_requests", [dict(base, seq=1), dict(base, seq=2, kind="fare")]).coalesce(1).write.parquet(f"{src}/p0")
    prices = write_parquet(bookings.corridor_fares(tickets(spark, [("A", "B", None, 1, 40.0)]))
                           .withColumnRenamed("_mean_fare", "mean_fare"), f"{scratch_dir}/prices")

    def run():
        rows = totals.booking_ticket_stream(totals.read_booking_stream(spark, f"{src}/*", 1), prices)
        totals.start_booking_appends(rows, f"{scratch_dir}/ck", f"{scratch_dir}/sink").awaitTermination()
        return spark.read.parquet(f"{scratch_dir}/sink")

    assert run().count() == 1
    table(spark, "booking_requests", [dict(base, seq=1), dict(base, seq=3, travel_time="25:00")]).coalesce(1) \
        .write.parquet(f"{src}/p1")                                    # seq 1 redelivered later
    out = {r["seq"]: r for r in run().collect()}
    assert sorted(out) == [1, 3]
    assert out[1]["fare"] == 40.0 and out[1]["passenger_count"] == 2 and str(out[1]["time"]) == "2025-01-02 09:30:00"
    assert out[3]["time"] is None


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    rows = [(" lead", "trail ", "2025-01-01 08:00:00", 1, 2.5), ('quo"te', "com,ma", "2025-01-01 08:00:00", 2, 1.0),
            ("line\nbreak", "", None, None, None), (None, "x", "2025-01-01 08:00:00", 3, 1e20)]
    t = tickets(spark, rows)
    write_csv(t, f"{scratch_dir}/csv")
    back = read_exported_tickets(spark, f"{scratch_dir}/csv")
    assert_same_rows(back.toPandas(), t.toPandas(), "tickets csv")
    od = demand.od_matrix(t).select("from_stop", "to_stop", "passenger_count", "fare")
    write_csv(od, f"{scratch_dir}/od")
    assert_same_rows(read_csv(spark, f"{scratch_dir}/od", od.schema).toPandas(), od.toPandas(), "od csv")
    with open(next(p for p in __import__("glob").glob(f"{scratch_dir}/od/*.csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "from_stop,to_stop,passenger_count,fare"


def test_hourly_stream_restart_equals_batch(spark, scratch_dir):
    src = f"{scratch_dir}/hsrc"
    parts = [[("A", "B", "2025-01-01 08:10:00", 2, 1.0), (None, "B", "2025-01-01 09:00:00", 3, float("nan"))],
             [("A", "B", "2025-01-02 08:59:59", 4, 2.0), ("A", "B", None, 9, 9.0)]]

    def run():
        stream = totals.read_ticket_stream(spark, f"{src}/*", 1)
        q = totals.start_totals(totals.hourly_totals_aggregate(stream), f"{scratch_dir}/hck", f"{scratch_dir}/hpub", "t_hourly")
        q.awaitTermination()
        return totals.hourly_totals_view(totals.latest_totals(spark, f"{scratch_dir}/hpub", totals.HOURLY_SCHEMA))

    tickets(spark, parts[0]).coalesce(1).write.parquet(f"{src}/p0")
    assert {r["hour"]: r["passenger_count"] for r in run().collect()} == {8: 2, 9: 3}
    tickets(spark, parts[1]).coalesce(1).write.parquet(f"{src}/p1")
    batch = demand.hourly_demand(tickets(spark, [r for p in parts for r in p]))
    assert_same_rows(run().toPandas(), batch.toPandas(), "hourly restart")
