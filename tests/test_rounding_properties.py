"""Exact rounding helpers against Python fractions on generated inputs."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import half_up_ratio, mean6, percent


def half_away(x: Fraction, scale: int) -> Fraction:
    q = abs(x) * 10**scale
    n = math.floor(q + Fraction(1, 2))
    return Fraction(n if x >= 0 else -n, 10**scale)


pairs = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-10**12, 10**12)),
        st.one_of(st.none(), st.just(0), st.integers(-10**6, 10**6)),
    ),
    min_size=1,
    max_size=200,
)


@settings(max_examples=6, deadline=None)
@given(rows=pairs, scale=st.integers(0, 6))
def test_half_up_ratio_is_exact(spark, rows, scale):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), scale)).collect()]
    for (n, d), g in zip(rows, got):
        if n is None or d is None or d == 0:
            assert g is None
        else:
            assert Fraction(g) == half_away(Fraction(n, d), scale)


@settings(max_examples=4, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=200))
def test_percent_is_exact(spark, rows):
    df = spark.createDataFrame(rows, "part long, total long")
    got = [r[0] for r in df.select(percent(F.col("part"), F.col("total"), 1)).collect()]
    for (p, t), g in zip(rows, got):
        assert (g is None) if t == 0 else Fraction(g) == half_away(Fraction(100 * p, t), 1)


@settings(max_examples=4, deadline=None)
@given(groups=st.lists(st.lists(st.one_of(st.none(), st.integers(0, 10**11)), min_size=1, max_size=40),
                       min_size=1, max_size=20))
def test_mean6_is_exact(spark, groups):
    rows = [(g, None if v is None else Decimal(v).scaleb(-6)) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, x decimal(38,6)")
    got = {r.g: r.m for r in df.groupBy("g").agg(mean6(F.col("x")).alias("m")).collect()}
    for g, vals in enumerate(groups):
        present = [Fraction(v, 10**6) for v in vals if v is not None]
        if not present:
            assert got[g] is None
        else:
            assert Fraction(got[g]) == half_away(sum(present) / len(present), 6)
