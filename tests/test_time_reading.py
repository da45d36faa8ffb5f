"""Property tests of the text readers against plain readings of their rules: a date and time is a
real ``yyyy-MM-dd`` date, a one- or two-digit hour 0-23, a colon and two-digit minutes 0-59; a
number is read after trimming blanks, with missing-value tokens and unreadable text as null."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.functions.columns import date_and_time


def _expected(d, t):
    if d is None or t is None:
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) or not re.fullmatch(r"[0-9]{1,2}:[0-9]{2}", t):
        return None
    y, m, day = (int(x) for x in d.split("-"))
    h, mi = (int(x) for x in t.split(":"))
    try:
        return dt.datetime(y, m, day, h, mi)
    except ValueError:
        return None


dates = st.one_of(
    st.none(),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["2025-02-30", "2024-02-29", "2025-1-05", " 2025-01-05", "2025-01-05\n", "", "soon"]),
)
times = st.one_of(
    st.none(),
    st.builds(lambda h, m, pad: (f"{h:02d}" if pad else str(h)) + f":{m:02d}", st.integers(0, 25),
              st.integers(0, 61), st.booleans()),
    st.sampled_from(["8:5", "08:00\n", " 08:00", "25:61", "soon", "", "8:05", "123:00", "08:00:00"]),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(dates, times), min_size=1, max_size=40))
def test_date_and_time_matches_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "d string, t string")
    got = [r[0] for r in df.select(date_and_time("d", "t")).collect()]
    assert got == [_expected(d, t) for d, t in pairs]


def _number(text):
    from farebox.config import MISSING_TEXTS

    if text is None or text in MISSING_TEXTS:
        return None
    stripped = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", stripped):
        return None
    return float(stripped)


numbers = st.one_of(
    st.none(),
    st.builds(lambda sign, whole, frac, pad: f"{' ' * pad}{sign}{whole}{frac}{' ' * pad}",
              st.sampled_from(["", "-", "+"]), st.integers(0, 10 ** 6).map(str),
              st.sampled_from(["", ".", ".5", ".25", ".125"]), st.integers(0, 2)),
    st.sampled_from(["", "NA", "N/A", "null", "NaN", "nan", "None", "<NA>", "#N/A", "many", "4.5", " 12 ", "25.50",
                     "-2", "1-2", "12a", " "]),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=1, max_size=40))
def test_text_to_number_matches_rule(spark, texts):
    from farebox.functions.columns import text_to_number

    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(text_to_number("x")).collect()]
    assert got == [_number(t) for t in texts]
