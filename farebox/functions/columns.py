"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
ANSI mode is assumed: divisions use ``try_divide`` and text is read with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.config import MISSING_TEXTS, DemandTiers

CORRIDOR = ("from_stop", "to_stop")


def col(c) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def null_nan(c) -> Column:
    """A double with NaN turned into null, so that NaN never takes part in sums or means."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def missing_to_null(c) -> Column:
    """Null for the texts that mean a missing value in an upload; other text is kept as is."""
    c = col(c)
    return F.when(c.isin(*MISSING_TEXTS), F.lit(None).cast("string")).otherwise(c)


_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def text_to_number(c) -> Column:
    """Read a text as a double after trimming blanks; unreadable text, NaN and missing-value
    tokens become null. Only decimal digits with an optional sign, point and exponent are a number."""
    text = F.trim(missing_to_null(c))
    return F.when(text.rlike(_NUMBER_RE), text.try_cast("double"))


def round_half_even(c, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals with halves to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def sum_or_zero(c, zero=0) -> Column:
    """``sum`` that yields zero instead of null when no value is present."""
    return F.coalesce(F.sum(col(c)), F.lit(zero))


def both_ends(df_prefix: str = "") -> Column:
    """True when both ends of the corridor are present."""
    return F.col(df_prefix + "from_stop").isNotNull() & F.col(df_prefix + "to_stop").isNotNull()


def demand_tier(c, tiers: DemandTiers = DemandTiers(),
                labels=("High Demand", "Medium", "Low")) -> Column:
    """Label by demand: above ``tiers.high`` the first label, above ``tiers.medium`` the second,
    else the third."""
    c = col(c)
    return (F.when(c > tiers.high, F.lit(labels[0]))
            .when(c > tiers.medium, F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def traffic_tier(c, tiers: DemandTiers = DemandTiers()) -> Column:
    """Stop traffic label with the demand cut-offs."""
    return demand_tier(c, tiers, ("High Traffic", "Medium Traffic", "Low Traffic"))


def route_name(from_col="from_stop", to_col="to_stop") -> Column:
    """Display name of a corridor: ``from → to``."""
    return F.concat(col(from_col), F.lit(" → "), col(to_col))


def request_id(prefix: str, ts="requested_at", seq="seq") -> Column:
    """Id made of a prefix, the request time as ``yyyyMMddHHmmss`` and the arrival sequence."""
    return F.concat(F.lit(prefix), F.date_format(col(ts), "yyyyMMddHHmmss"), col(seq).cast("string"))


def stamp_id(prefix: str, ts="requested_at") -> Column:
    """Id made of a prefix and the request time only (such ids may repeat)."""
    return F.concat(F.lit(prefix), F.date_format(col(ts), "yyyyMMddHHmmss"))


# Anchored with \z: in Java regular expressions ``$`` also matches before a final line break.
_DATE_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_TIME_RE = r"^([0-9]{1,2}):([0-9]{2})\z"
_SECONDS_RE = r"^([0-9]{1,2}):([0-9]{2})(?::([0-5][0-9]))?\z"


def date_and_time(date_text, time_text, seconds: bool = False) -> Column:
    """``timestamp_ntz`` from a ``yyyy-MM-dd`` date and an ``H:mm`` or ``HH:mm`` time of day, which may
    end in ``:ss`` if ``seconds`` is set.

    Null when either part is missing, badly shaped, or not a real calendar date and time
    (hour 0-23, minute and second 0-59)."""
    d, t, clock = col(date_text), col(time_text), _SECONDS_RE if seconds else _TIME_RE
    ok = d.rlike(_DATE_RE) & t.rlike(clock)

    def part(c, pattern, i):
        return F.regexp_extract(c, pattern, i).cast("int")

    made = F.try_make_timestamp_ntz(
        part(d, _DATE_RE, 1), part(d, _DATE_RE, 2), part(d, _DATE_RE, 3),
        part(t, clock, 1), part(t, clock, 2),
        F.coalesce(F.regexp_extract(t, clock, 3).try_cast("int"), F.lit(0)) if seconds else F.lit(0))
    return F.when(ok, made)


def has_text(c) -> Column:
    """Whether a text holds anything but white space of any kind. False for null."""
    return F.coalesce(col(c).rlike(r"(?U)\S"), F.lit(False))


def clock_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` on the same clock, whatever the time zone."""
    ts = col(ts)
    minutes = (F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def ntz_literal(text: str | None) -> Column | None:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text, or None."""
    if text is None:
        return None
    return F.lit(text).cast("timestamp_ntz")


def within_time(time_col, start: str | None, end: str | None) -> Column | None:
    """Inclusive time bounds, each optional. A null time fails any given bound."""
    cond = None
    t = col(time_col)
    if start is not None:
        cond = t >= ntz_literal(start)
    if end is not None:
        upper = t <= ntz_literal(end)
        cond = upper if cond is None else cond & upper
    return cond
