from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, nullif

from headsign.llm import screening
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    ("max_words", "let_through"), [(screening.MAX_WORDS, 0.02), (100, 0.85)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, max_words, let_through
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    key = nullif("id", lit(2))
    might_contain = screening.might_be_in(
        key, spark.range(-10_000, 20_000, 3).select(key)
    )
    probe_df = spark.range(-10_000, 20_000).select(
        ((col("id") + 10_000) % 3 == 0).alias("stored"),
        might_contain.cast("int").alias("passed"),
    )
    pass_rates = dict(collect_sorted_rows(probe_df.groupBy("stored").avg("passed")))
    assert pass_rates[True] == 1
    assert pass_rates[False] < let_through
