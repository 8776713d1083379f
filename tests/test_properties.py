"""Properties of the index functions over generated inputs."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stratus.functions import indices as ix

finite = st.one_of(st.none(), st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda x: round(x, 2)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(finite, finite, finite, finite), min_size=1, max_size=30))
def test_comfort_in_range_and_severity_follows_rules(spark, rows):
    df = spark.createDataFrame(rows, "t double, r double, v double, p double")
    got = df.select("t", "r", "v", "p", ix.comfort_score(F.col("t"), F.col("r"), F.col("v")).alias("c"),
                    ix.weather_severity(F.col("p"), F.col("v")).alias("s")).collect()
    for row in got:
        if None in (row.t, row.r, row.v):
            assert row.c is None
        else:
            assert 0.0 <= row.c <= 100.0
        p, v = row.p, row.v
        expected = (4 if p is not None and v is not None and p > 20 and v > 60 else
                    3 if v is not None and v > 50 else
                    2 if p is not None and p > 15 else
                    1 if p is not None and p > 5 else 0)
        assert row.s == expected
