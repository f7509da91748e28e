"""The point-in-time seller join equals a brute-force scan of all versions."""

import datetime as dt

from souk.operators.star import point_in_time_join

T1, T2, T3 = dt.datetime(2017, 1, 1), dt.datetime(2017, 6, 1), dt.datetime(2018, 1, 1)


def test_matches_brute_force(spark):
    versions = [
        ("v1", "hot", "1", "a", "SP", T1, T2), ("v2", "hot", "2", "a", "SP", T2, None),
        ("v3", "cold", "3", "b", "RJ", T2, T3),
        ("v4", "late", "4", "c", "MG", T3, None),
    ]
    history = spark.createDataFrame(versions, "scd_id string, seller_id string, zip_code string, city string, "
                                              "state string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts_rows = []
    for i in range(200):  # one seller holds most lines
        facts_rows.append((f"sk{i}", f"o{i}", 1, "hot", T1 + dt.timedelta(days=i)))
    facts_rows += [
        ("x1", "p1", 1, "hot", T2),            # exactly at a change: only the new version
        ("x2", "p2", 1, "cold", T3),           # at the end of a closed version: none
        ("x3", "p3", 1, "cold", T1),           # before the first version: none
        ("x4", "p4", 1, "late", None),         # no purchase time: dropped
        ("x5", "p5", 2, "unknown", T2),        # seller without history: dropped
        ("x6", "p6", 1, "late", T3),
    ]
    facts = spark.createDataFrame(facts_rows, "order_item_sk string, order_id string, order_item_id long, "
                                              "seller_id string, order_purchase_timestamp timestamp_ntz")
    got = sorted((r.order_item_sk, r.scd_id) for r in point_in_time_join(facts, history).collect())
    want = sorted(
        (sk, v[0]) for sk, _, _, seller, ts in facts_rows if ts is not None
        for v in versions if v[1] == seller and v[5] <= ts and (v[6] is None or ts < v[6])
    )
    assert got == want
    assert len({sk for sk, _ in got}) == len(got)
    assert ("x1", "v2") in got and not any(sk in ("x2", "x3", "x4", "x5") for sk, _ in got)
