"""Column expressions shared by the operators.

Every helper returns a ``Column`` built only from ``pyspark.sql.functions``,
so the work stays in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less epoch; adding seconds to it gives UTC wall-clock time that does
# not depend on the session time zone.
EPOCH_NTZ_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# A plain decimal number, optionally signed, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed from raw text: blank, tab, line feed, vertical tab,
# form feed, carriage return (the regular-expression class \s).
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def rating_value(c) -> Column:
    """Numeric value of a raw score text, NULL when it is not a decimal number."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def rating_is_valid(c, lo: float, hi: float) -> Column:
    """True when the raw score text is a finite decimal number within [lo, hi]."""
    # Decimal text never parses to NaN, and an overflow to infinity fails the range.
    return F.coalesce(rating_value(c).between(lo, hi), F.lit(False))


def rating_as_long(c) -> Column:
    """Score as an integer, truncated toward zero ('4.5' -> 4, ' 4' -> 4)."""
    return rating_value(c).cast("long")


def timestamp_is_valid(c, cutoff_epoch: int) -> Column:
    """Event time present, positive and not later than the cutoff (epoch seconds)."""
    t = col(c)
    return F.coalesce((t > 0) & (t <= F.lit(cutoff_epoch)), F.lit(False))


def epoch_to_ntz(c) -> Column:
    """Epoch seconds as a zone-less UTC wall-clock timestamp."""
    return F.timestamp_add("SECOND", col(c), F.expr(EPOCH_NTZ_SQL))


def utc_wall_clock(ts) -> Column:
    """A zoned timestamp as zone-less UTC wall-clock time, whatever the session zone."""
    return epoch_to_ntz(F.unix_seconds(col(ts)))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a zoned timestamp, as a date."""
    return F.trunc(F.to_date(utc_wall_clock(ts)), "month")


def utc_date_of_epoch(c) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.to_date(epoch_to_ntz(c))


def primary_position(flags) -> Column:
    """0-based position of the first maximal genre flag; 0 for null or empty arrays."""
    f = col(flags)
    return F.when(f.isNull() | (F.size(f) <= 0), F.lit(0)).otherwise(
        F.coalesce(F.array_position(f, F.array_max(f)) - 1, F.lit(0))
    ).cast("int")


def recency(ts, reference_ts, half_life_days: float) -> Column:
    """Weight that halves every ``half_life_days`` before ``reference_ts``."""
    age_days = F.greatest(F.lit(0.0), (col(reference_ts) - col(ts)) / F.lit(86400.0))
    return F.pow(F.lit(0.5), age_days / F.lit(float(half_life_days)))


def safe_ratio(num, den, digits: int | None = 6) -> Column:
    """num / den rounded, 0 when den is 0 or NULL (ANSI mode throws on x / 0)."""
    n, d = col(num), col(den)
    r = F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0)).otherwise(n.cast("double") / d)
    return F.round(r, digits) if digits is not None else r


def score_order(score) -> Column:
    """Ranking key of a score: ties within 1e-9 are broken by the caller."""
    return F.round(col(score), 9)


def hex16_to_unsigned(hex_col) -> Column:
    """First 16 hex digits read as an unsigned 64-bit integer, as decimal(20,0)."""
    return F.conv(F.substring(col(hex_col), 1, 16), 16, 10).cast("decimal(20,0)")


def shortest_float_text(c, max_digits: int = 21) -> Column:
    """Shortest fixed-point text that reads back as the same double.

    Matches the usual ``repr`` of a float for magnitudes in [1e-4, 1e16),
    which covers ratios and metrics; other magnitudes fall back to Spark's own
    text.  NULL stays NULL.
    """
    v = col(c).cast("double")
    out = None
    for d in range(1, max_digits + 1):
        s = F.format_string(f"%.{d}f", v)
        cond = s.cast("double") == v
        out = F.when(cond, s) if out is None else out.when(cond, s)
    fixed = F.regexp_replace(out, r"(\.\d*?[0-9])0+$", "$1")
    in_range = (F.abs(v) >= 1e-4) & (F.abs(v) < 1e16)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v == 0, F.lit("0.0"))
        .when(in_range, fixed)
        .otherwise(v.cast("string"))
    )
