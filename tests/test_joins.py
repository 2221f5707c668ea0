"""The skew-splitting join returns exactly what a plain join returns."""

from __future__ import annotations

from dunning.operators.joins import hot_keys, skew_split_join


def test_hot_keys_are_split_and_results_unchanged(spark):
    # one customer holds most of the rows, one row has no customer
    big = spark.createDataFrame(
        [(i, 7 if i % 10 else i, f"c{i}") for i in range(1, 400)] + [(999, None, "none")],
        "id bigint, client_id bigint, label string",
    )
    unique = spark.createDataFrame([(7, "hot"), (10, "ten"), (20, "twenty"), (5, "absent")], "client_id bigint, name string")
    assert hot_keys(big, "client_id", 8) == [7]
    for how in ("left", "inner", "left_semi", "left_anti"):
        expected = sorted(map(tuple, big.join(unique, "client_id", how).collect()), key=str)
        got = sorted(map(tuple, skew_split_join(big, unique, "client_id", how).select(*big.join(unique, "client_id", how).columns).collect()), key=str)
        assert got == expected, how
