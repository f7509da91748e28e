"""Column expressions shared by every layer.

All helpers build plain Catalyst expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = _dt.datetime(1970, 1, 1)
_LONG_MAX = 9223372036854775807



def ntz_literal(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any zone.

    ``F.lit`` of a Python datetime goes through the local zone of the Python
    process; casting its text form keeps the wall-clock value exactly.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip5(c: str | Column) -> Column:
    """Zip prefix as decimal text, left-padded with '0' when shorter than five.

    The source loses leading zeros by storing prefixes as integers; longer
    values are kept whole rather than truncated as ``lpad`` alone would.
    """
    s = col(c).cast("string")
    return F.when(F.length(s) < 5, F.lpad(s, 5, "0")).otherwise(s)


def parse_source_ts(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Parse a source time into a UTC ``timestamp_ntz``; bad text gives NULL.

    Accepts 'YYYY-MM-DD HH:MM:SS' (already UTC) and 'YYYY-MM-DDTHH:MM:SS±HH:MM'
    (local time, shifted to UTC). Anything else, including impossible dates,
    is NULL. The result never depends on the session time zone. Columns that
    already hold timestamps are only cast.
    """
    c = col(c)
    if isinstance(dtype, (T.TimestampNTZType,)):
        return c
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return c.cast("timestamp_ntz")
    s = c.cast("string")

    def at(pos: int, ch: str) -> Column:
        return F.substring(s, pos, 1) == ch

    # Fixed separator positions; try_cast validates the digits between them.
    date_time = at(5, "-") & at(8, "-") & at(14, ":") & at(17, ":")
    plain_shape = (F.length(s) == 19) & date_time & at(11, " ")
    offset_shape = ((F.length(s) == 25) & date_time & at(11, "T") & (at(20, "+") | at(20, "-"))
                    & at(23, ":"))
    plain = F.when(plain_shape, s.try_cast("timestamp_ntz"))
    local = F.substring(s, 1, 19).try_cast("timestamp_ntz")
    sign = F.when(at(20, "-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (
        F.substring(s, 21, 2).try_cast("int") * 60 + F.substring(s, 24, 2).try_cast("int")
    )
    shifted = F.when(offset_shape, F.timestamp_add("MINUTE", -offset_minutes, local))
    return F.coalesce(plain, shifted)


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    23:00 to 01:00 the next day is 0 days; NULL when either side is NULL.
    """
    return F.timestamp_diff("DAY", col(start), col(end)).cast("long")


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, without any zone."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), col(ts))


def latest_first_key(ts: str | Column) -> Column:
    """Ascending sort key that puts later times first and NULL times last."""
    return F.coalesce(-micros(ts), F.lit(_LONG_MAX))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def month_index(d: str | Column) -> Column:
    """Months since year 0 (year * 12 + month) for calendar month differences."""
    d = col(d)
    return (F.year(d) * 12 + F.month(d)).cast("long")


def half_up(num: str | Column, den: str | Column, places: int = 0) -> Column:
    """``num / den`` rounded half up to ``places``, computed exactly, as a double.

    Both sides must be whole numbers (counts, or amounts scaled to integers).
    The quotient is taken as a decimal with 18 fractional digits, which
    decides every half-way case exactly for denominators below 10**17; the
    result is NULL when the denominator is 0 or NULL.
    """
    n = col(num).cast("decimal(20,0)")
    d = col(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), places).cast("double")


def half_up_units(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half up to a whole number, as a long (exact).

    Used to hold rounded figures as integers (tenths, hundredths) so that
    thresholds and later arithmetic on them are exact.
    """
    n = col(num).cast("decimal(20,0)")
    d = col(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), 0).cast("long")


def half_up_decimal(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded half up to ``places``, as ``decimal(18, places)``."""
    n = col(num).cast("decimal(20,0)")
    d = col(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), places).cast(f"decimal(18,{places})")


def money_mean(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """Exact half-up mean of a two-place decimal total over a row count."""
    return half_up(col(total) * 100, col(count) * 100, places)


def to_units(value: str | Column, places: int) -> Column:
    """A value already rounded to ``places`` decimals, as a whole number of units."""
    return F.round(col(value) * (10 ** places), 0).cast("long")


def severity(count: str | Column) -> Column:
    """Anomaly severity: above 1000 'High', above 50 'Medium', else 'Low'."""
    c = col(count)
    return F.when(c > 1000, "High").when(c > 50, "Medium").otherwise("Low")


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'; NULL parts are empty."""
    return F.md5(F.concat_ws("-", *[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts]))


def region_of(state: str | Column) -> Column:
    """Brazilian macro-region of a state code, NULL for any other code."""
    from souk.functions.constants import REGIONS

    s = col(state)
    expr = None
    for region, codes in REGIONS.items():
        expr = (F.when(s.isin(*codes), region) if expr is None else expr.when(s.isin(*codes), region))
    return expr


def title_case(c: str | Column) -> Column:
    """Title case as Python's ``str.title`` does it: every letter that follows
    a non-letter is upper-cased and every other letter lower-cased.

    ``initcap`` only starts words after spaces; here the text is split after
    each non-letter character and each piece is capitalized.
    """
    pieces = F.split(col(c), r"(?<=[^\p{L}])")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


MISSING_MARK = "—"


def shown_or_mark(c: str | Column) -> Column:
    """The value, or an em dash when it is NULL or empty (for display)."""
    c = col(c)
    return F.when(c.isNull() | (c.cast("string") == ""), F.lit(MISSING_MARK)).otherwise(c.cast("string"))
