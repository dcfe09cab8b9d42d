"""Column expressions against exact Python arithmetic."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteworks.functions.expr import is_blank, js_trim, percent_half_away
from siteworks.operators.search import like_pattern

cents = st.integers(min_value=-10**13, max_value=10**13)


def exact_percent(u: int, a: int) -> Decimal:
    if a <= 0:
        return Decimal("0.00")
    q = Fraction(u * 100, a)  # 100 * u / a with u, a in cents
    sign = -1 if q < 0 else 1
    hundredths = int(abs(q) * 100 + Fraction(1, 2))
    return (Decimal(sign * hundredths) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=50, max_size=200))
def test_percent_is_exact(spark, pairs):
    pairs = pairs + [(1, 80000), (-1, 80000), (1005, 100000), (125, 100000), (0, 0), (5, -3)]
    df = spark.createDataFrame(
        [(Decimal(u) / 100, Decimal(a) / 100) for u, a in pairs], "u decimal(38,2), a decimal(15,2)"
    )
    got = [r.p for r in df.select(percent_half_away(F.col("u"), F.col("a")).alias("p")).collect()]
    assert got == [exact_percent(u, a) for u, a in pairs]


def test_trim_and_blank_cover_unicode_spaces(spark):
    # Made-up texts padded with tab, no-break, ideographic space and byte-order mark.
    texts = ["\t a  ", "　﻿", " \n ", "x", ""]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    rows = df.select(js_trim(F.col("s")).alias("t"), is_blank(F.col("s")).alias("b")).collect()
    assert [r.t for r in rows] == ["a", "", "", "x", ""]
    assert [r.b for r in rows] == [False, True, True, False, True]


def test_like_pattern_escapes():
    assert like_pattern("nord") == "%nord%"
    assert like_pattern("c\\o") == "%co%"
    assert like_pattern("50\\%") == "%50\\%%"


def test_left_join_spread_equals_left_join(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 10), (4, None), (5, 99)], "id bigint, k bigint")
    right = spark.createDataFrame([(10, "a"), (11, "b")], "k bigint, v string")
    from siteworks.functions.expr import left_join_spread

    got = sorted(tuple(r) for r in left_join_spread(left, right, "k", "k").collect())
    want = sorted(tuple(r) for r in left.join(right, "k", "left").select("id", "k", "v").collect())
    assert got == want


def test_shuffle_partitions_scale_with_input():
    from siteworks.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600


def test_null_keys_spread_over_partitions(spark):
    from siteworks.functions.expr import left_join_spread

    previous = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = spark.range(4000).select(F.col("id"), F.when(F.col("id") < 0, F.col("id")).alias("k"))
        right = spark.range(10).select(F.col("id").alias("k"), F.lit("v").alias("v"))
        joined = left_join_spread(left, right, "k", "k")
        used = joined.select(F.spark_partition_id().alias("p")).distinct().count()
        plain = left.join(right, "k", "left").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert plain == 1 and used > 1
