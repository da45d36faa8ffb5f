"""Hot keys: one corridor, bus or email holding a third of all rows. Results stay exact when
joins are forced to sort-merge with tiny skew thresholds (so adaptive execution splits the hot
partitions), and aggregates pre-aggregate before their shuffle."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows
from helpers import table, tickets

from farebox.operators import bookings, complaints, demand, registrations


@pytest.fixture
def skew_conf(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot_requests(spark, n=30000):
    # Made-up booking requests for the test: a third go to one corridor.
    base = {"requested_at": dt.datetime(2025, 1, 1, 8), "kind": "route", "passenger_name": "Test Rider",
            "passenger_phone": "5550000000", "travel_date": dt.date(2025, 1, 2), "travel_time": "09:00",
            "bus_number": "B1", "seats": 1}
    rows = [dict(base, seq=i, from_stop="HOT" if i % 3 == 0 else f"S{i % 97}", to_stop="X") for i in range(n)]
    return table(spark, "booking_requests", rows).repartition(8)


def test_hot_corridor_booking_join(spark, skew_conf):
    reqs = _hot_requests(spark)
    t = tickets(spark, [("HOT", "X", None, 1, 50.0)] + [(f"S{i}", "X", None, 1, float(i)) for i in range(97)])
    got = bookings.book_route_tickets(reqs, t, hot_rows=1000)
    plan_df = got.select("seq", "fare_per_seat")
    rows = {r["seq"]: r["fare_per_seat"] for r in plan_df.collect()}
    assert len(rows) == 30000
    assert all(rows[i] == 50.0 for i in range(0, 30000, 3))
    assert all(rows[i] == float(i % 97) for i in range(1, 30000, 3))
    plan = plan_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "_salt" in plan
    unsalted = bookings.book_route_tickets(reqs, t).select("seq", "fare_per_seat")
    assert sorted(map(tuple, unsalted.collect())) == sorted(map(tuple, plan_df.collect()))


def test_hot_bus_complaint_join(spark, skew_conf):
    # Made-up complaints for the test: a third name one busy bus.
    rows = [{"seq": i, "requested_at": dt.datetime(2025, 1, 1), "bus_number": "BUSY" if i % 3 == 0 else f"B{i % 50}",
             "person_type": "driver", "person_id": f"E{i % 7}", "category": "other", "description": "x"} for i in range(3000)]
    reqs = table(spark, "complaint_requests", rows).repartition(8)
    crew_rows = [{"bus_number": "BUSY", "person_type": "driver", "person_id": "E1", "name": "Hot Driver"}] + \
        [{"bus_number": f"B{i}", "person_type": "driver", "person_id": f"E{i}", "name": f"D{i}"} for i in range(50)]
    out = complaints.enrich_complaints(reqs, table(spark, "crew", crew_rows), hot_rows=100)
    names = {r["seq"]: r["person_name"] for r in out.collect()}
    assert len(names) == 3000 and all(names[i] == "Hot Driver" for i in range(0, 3000, 3))


def test_hot_email_screening(spark, skew_conf):
    rows = [{"seq": i, "requested_at": dt.datetime(2025, 1, 1), "username": f"u{i}", "full_name": "T",
             "email": "same@example.org" if i % 3 == 0 else f"e{i}@example.org", "phone": "1",
             "designation": "viewer", "employee_id": None} for i in range(1, 3001)]
    out = registrations.screen_registrations(table(spark, "registration_requests", rows).repartition(8), hot_rows=100)
    accepted = {r["seq"] for r in out.where("accepted").collect()}
    assert 3 in accepted and not any(s in accepted for s in range(6, 3001, 3))
    assert len(accepted) == 2000 + 1


def test_hot_corridor_aggregate_is_partial(spark):
    rows = [("HOT", "X", "2025-01-01 08:00:00", 1, 1.0)] * 2000 + [(f"S{i}", "X", None, 1, 1.0) for i in range(1000)]
    t = tickets(spark, rows).repartition(8)
    od = demand.od_matrix(t)
    plan = od._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning")   # partial step below the shuffle
    hot = od.where("from_stop = 'HOT'").first()
    assert hot["passenger_count"] == 2000
    assert_same_rows(od.toPandas(), demand.od_matrix(t.coalesce(1)).toPandas())


def test_skew_safe_join_equals_plain_join(spark):
    from pyspark.sql import functions as F

    from farebox.functions.joins import skew_safe_join

    big = spark.range(5000).select(F.col("id").alias("seq"),
                                   F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
                                   .otherwise((F.col("id") % 13).cast("string")).alias("k"))
    small = spark.createDataFrame([("hot", 1)] + [(str(i), i) for i in range(0, 13, 2)], "k string, v int")
    for how in ("left", "inner", "left_semi", "left_anti"):
        cols = ["seq", "k", "v"] if how in ("left", "inner") else ["seq", "k"]
        salted = skew_safe_join(big, small, ["k"], how, hot_rows=100).select(*cols)
        plain = big.join(small, ["k"], how).select(*cols)
        assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_hot_key_pieces_follow_its_size(spark):
    from pyspark.sql import functions as F

    from farebox.functions.joins import hot_keys

    big = spark.range(10000).select(F.col("id").alias("seq"),
                                    F.when(F.col("id") < 5000, F.lit("a")).when(F.col("id") < 5300, F.lit("b"))
                                    .otherwise((F.col("id") % 500).cast("string")).alias("k"))
    pieces = {r["k"]: r["_pieces"] for r in hot_keys(big, ["k"], 250).collect()}
    assert pieces == {"a": 20, "b": 2}


def test_salted_jobs_equal_plain_jobs_on_real_tables(spark, sf001, scratch_dir):
    from farebox.plans import bookings as booking_jobs
    from farebox.plans import service

    def rows(df, cols):
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    salted = booking_jobs.book_route_tickets(spark, sf001, output_dir=scratch_dir + "/b1", hot_rows=20)
    plain = booking_jobs.book_route_tickets(spark, sf001, output_dir=scratch_dir + "/b2")
    assert rows(salted, ["seq", "fare_per_seat"]) == rows(plain, ["seq", "fare_per_seat"])
    salted = service.complaint_intake(spark, sf001, output_dir=scratch_dir + "/c1", hot_rows=10)
    plain = service.complaint_intake(spark, sf001, output_dir=scratch_dir + "/c2")
    assert rows(salted, ["source", "seq", "person_name"]) == rows(plain, ["source", "seq", "person_name"])
    salted = service.registration_screening(spark, sf001, output_dir=scratch_dir + "/r1", hot_rows=2)
    plain = service.registration_screening(spark, sf001, output_dir=scratch_dir + "/r2")
    assert rows(salted, ["seq", "reject_reason"]) == rows(plain, ["seq", "reject_reason"])
