"""Raw upload handling: CSV in any column order, the required-column gate, the quality score,
typing and the preview order."""

from __future__ import annotations

import os

import pytest
from helpers import as_dicts

from farebox.operators import quality
from farebox.sources.uploads import read_upload_csv, type_upload


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_any_order_extras_and_typing(spark, scratch_dir):
    path = f"{scratch_dir}/up/a.csv"
    _write(path, "fare,extra,time,to_stop,passenger_count,from_stop,trip_date\n"
                 " 25.50 ,x,8:05,B ,4.5,A,2025-02-03\n"
                 "NaN,,25:61,B,many,A,2025-02-03\n"
                 "-5,,08:00,B,-2,N/A,2025-02-30\n")
    raw = read_upload_csv(spark, path)
    typed = as_dicts(type_upload(raw))
    assert typed[0]["fare"] == 25.5 and typed[0]["passenger_count"] == 4 and typed[0]["to_stop"] == "B "
    assert str(typed[0]["time"]) == "2025-02-03 08:05:00" and typed[0]["extra"] == "x"
    assert typed[1]["fare"] is None and typed[1]["time"] is None and typed[1]["passenger_count"] is None
    assert typed[2]["from_stop"] is None and typed[2]["time"] is None and typed[2]["passenger_count"] == -2


def test_missing_required_column_blocks(spark, scratch_dir):
    path = f"{scratch_dir}/up/b.csv"
    _write(path, "from_stop,to_stop,time,fare\nA,B,2025-01-01 08:00,3\n")
    raw = read_upload_csv(spark, path)
    row = as_dicts(quality.required_columns(spark, raw.columns))[0]
    assert row["missing_columns"] == ["passenger_count"] and row["passed"] is False
    with pytest.raises(ValueError):
        type_upload(raw)


def test_all_eight_issues_score_twenty(spark):
    rows = [("A", "B", "2025-01-01", "08:00", "1", "10"),
            (None, None, "2025-01-01", None, None, None),
            ("A", "B", "2025-01-01", "08:00", "-1", "-3"),
            ("A", "B", "2025-01-01", "08:00", "1.0", "10"),   # equal to the first row once read as numbers
            ]
    raw = spark.createDataFrame(rows, "from_stop string, to_stop string, trip_date string, time string, "
                                      "passenger_count string, fare string")
    rep = as_dicts(quality.quality_report(raw))[0]
    assert rep["null_columns"] == ["from_stop", "to_stop", "time", "passenger_count", "fare"]
    assert rep["negative_columns"] == ["passenger_count", "fare"]
    assert rep["duplicate_rows"] == 1 and rep["issue_count"] == 8 and rep["quality_score"] == 20
    dup = as_dicts(quality.duplicate_count(raw))[0]
    assert dup["duplicate_rows"] == 1 and dup["duplicate_pct"] == 25.0


def test_unreadable_numbers_are_not_missing(spark):
    raw = spark.createDataFrame([("A", "B", "x", "many", " 12 ")],
                                "from_stop string, to_stop string, time string, passenger_count string, fare string")
    prof = {r["column_name"]: r["null_count"] for r in as_dicts(quality.null_profile(raw))}
    assert prof == {"from_stop": 0, "to_stop": 0, "time": 0, "passenger_count": 0, "fare": 0}


def test_preview_follows_file_order(spark, sf001):
    import pyarrow.parquet as pq

    from farebox.sources.tables import read_table

    raw = read_table(spark, sf001, "ticket_uploads")
    got = as_dicts(quality.upload_preview(raw, 7), ["row_number"])
    want = pq.read_table(f"{sf001}/ticket_uploads.parquet").slice(0, 7).to_pylist()
    assert [g["row_number"] for g in got] == list(range(1, 8))
    assert [{k: g[k] for k in want[0]} for g in got] == want


def test_day_partitioned_publish_prunes_time_filters(spark, sf001, scratch_dir):
    from farebox.operators import demand
    from farebox.plans import uploads
    from farebox.sources.sinks import read_active

    plain = uploads.ingest_ticket_upload(spark, sf001, table_root=f"{scratch_dir}/t1")
    by_day = uploads.ingest_ticket_upload(spark, sf001, table_root=f"{scratch_dir}/t2", partition_by_day=True)
    assert by_day.columns == plain.columns and by_day.count() == plain.count()
    stored = read_active(spark, f"{scratch_dir}/t2")
    assert "trip_day" in stored.columns
    window = demand.filter_time_range(stored, "2025-03-01 00:00:00", "2025-03-03 12:00:00")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trip_day" in plan
    same = demand.filter_time_range(plain, "2025-03-01 00:00:00", "2025-03-03 12:00:00")
    assert window.count() == same.count() > 0


def test_preview_of_csv_files_follows_file_order(spark, scratch_dir):
    folder = f"{scratch_dir}/csvup"
    for name, start in (("b.csv", 100), ("a.csv", 0)):
        _write(f"{folder}/{name}", "from_stop,to_stop,time,passenger_count,fare\n" +
               "".join(f"S{start + i},T,2025-01-01 08:00,{i},1\n" for i in range(30)))
    raw = read_upload_csv(spark, folder)
    got = [r["from_stop"] for r in as_dicts(quality.upload_preview(raw, 35), ["row_number"])]
    assert got == [f"S{i}" for i in range(30)] + [f"S{100 + i}" for i in range(5)]
