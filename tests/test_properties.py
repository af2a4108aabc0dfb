"""Properties: the LCS score equals a plain dynamic program; label cleaning is idempotent."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from questlog.functions.labels import normalize_label_list
from questlog.functions.similarity import lcs_length_py, score_pairs

TEXT = st.text(alphabet="abAB ™®é-:", max_size=140)


def expected_score(a: str, b: str) -> int:
    if a == b:
        return 100
    if not a and not b:
        return 0
    return int((Decimal(200 * lcs_length_py(a, b)) / Decimal(len(a) + len(b))).quantize(Decimal(1), ROUND_HALF_EVEN))


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=60))
def test_score_equals_dynamic_program(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").distinct()
    for r in score_pairs(df, "a", "b").collect():
        assert r["score"] == expected_score(r["a"], r["b"])


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text(alphabet="aB/()',<>:[] x", max_size=8), max_size=5), min_size=1, max_size=20))
def test_label_cleaning_is_idempotent(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "x array<string>")
    once = df.select(normalize_label_list(F.col("x")).alias("y"))
    twice = once.select(normalize_label_list(F.col("y")).alias("z"), "y").collect()
    assert all(r["y"] == r["z"] for r in twice)
