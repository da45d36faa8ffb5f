"""Small DataFrame builders for hand-made test tables."""

from __future__ import annotations

import datetime as dt

from farebox.sources.tables import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    """A table with the fixed schema of ``name``; absent fields are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def tickets(spark, rows):
    """Rows as (from_stop, to_stop, time text or None, passenger_count, fare)."""
    return table(spark, "tickets", [
        {"from_stop": f, "to_stop": t, "time": ts(tm) if tm else None, "passenger_count": p, "fare": fa}
        for f, t, tm, p, fa in rows])


def as_dicts(df, order=None):
    rows = [r.asDict() for r in (df.orderBy(*order) if order else df).collect()]
    return rows
