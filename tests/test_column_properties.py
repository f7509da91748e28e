"""Exact rounding and timestamp parsing agree with Python's own arithmetic on
generated inputs (each batch checked in one Spark job)."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from souk.functions.columns import half_up, parse_source_ts

pairs = st.lists(st.tuples(st.integers(0, 10 ** 12), st.integers(1, 10 ** 9)), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(pairs, st.integers(0, 3))
def test_half_up_matches_decimal(spark, rows, places):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(half_up("n", "d", places)).collect()]
    q = Decimal(1).scaleb(-places)
    want = [float((Decimal(n) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP))
            for n, d in rows]
    # Decimal division above uses 28 significant digits, enough for these sizes.
    assert got == want


moments = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
    lambda t: t.replace(microsecond=0))
offsets = st.integers(-14 * 60, 14 * 60).map(lambda m: m - m % 15)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(moments, offsets), min_size=1, max_size=200))
def test_offset_times_shift_to_utc(spark, rows):
    def text(t, m):
        sign = "-" if m < 0 else "+"
        return f"{t:%Y-%m-%dT%H:%M:%S}{sign}{abs(m) // 60:02d}:{abs(m) % 60:02d}"

    texts = [(text(t, m), f"{t:%Y-%m-%d %H:%M:%S}") for t, m in rows]
    df = spark.createDataFrame(texts, "iso string, plain string")
    got = df.select(parse_source_ts("iso").alias("a"), parse_source_ts("plain").alias("b")).collect()
    assert [r.a for r in got] == [t - dt.timedelta(minutes=m) for t, m in rows]
    assert [r.b for r in got] == [t for t, _ in rows]
