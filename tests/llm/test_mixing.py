from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from kerbline.llm.mixing import compute_sampling_rates, replicate
from kerbline.llm.queries import source_mixture
from tests.llm.corpus import LARGE_SCALE_CONF, documents, add_conflicting_columns
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_tables_dir,
    settings,
)


@pytest.fixture
def docs(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'large' WHEN id < 17000 THEN 'small' END AS source"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'nine byte' AS text", source_expr
    )


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    assert_rows_equal(
        compute_sampling_rates(docs),
        [
            ("large", 160_000, 4 / 7, 0.75),
            ("small", 10_000, 1 / 7, 3.0),
            (None, 40_000, 2 / 7, 1.5),
        ],
    )


def test_mixture_matches_explicit_weights_and_excludes_unlisted_sources(docs):
    mixed_df = replicate(
        docs, compute_sampling_rates(docs, {"small": 3, None: 1, "absent": 5}, epochs=2)
    )
    counts = dict(collect_sorted_rows(mixed_df.groupBy("source").count()))
    assert counts == {
        "small": pytest.approx(31_500, rel=0.03),
        None: pytest.approx(10_500, rel=0.03),
    }


def test_copy_counts_are_poisson_distributed(docs):
    copy_counts_df = (
        replicate(docs, compute_sampling_rates(docs))
        .where("source = 'large'")
        .groupBy("doc_id")
        .count()
    )
    histogram = dict(
        collect_sorted_rows(
            copy_counts_df.groupBy(F.col("count").alias("copies")).count()
        )
    )
    for count in range(1, 5):
        expected = 16_000 * math.exp(-0.75) * 0.75**count / math.factorial(count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)


def test_high_sampling_rate_has_expected_mean_and_variance(docs):
    subset_df = docs.where("doc_id < 200")
    copy_counts_df = (
        replicate(subset_df, compute_sampling_rates(subset_df, epochs=2000))
        .groupBy("doc_id")
        .count()
    )
    mean, variance = copy_counts_df.agg(F.avg("count"), F.variance("count")).first()
    assert mean == pytest.approx(2000, abs=12) and variance == pytest.approx(
        2000, rel=0.35
    )


def test_row_order_is_randomized_and_depends_only_on_seed(spark, docs):
    rates = compute_sampling_rates(docs)
    mixed_rows = replicate(docs, rates).collect()
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": 7}):
        assert replicate(docs.repartition(5), rates).collect() == mixed_rows
    assert replicate(docs, rates, seed=1).collect() != mixed_rows
    for start in range(0, 20_000, 5000):
        assert sum(
            row.source == "large" for row in mixed_rows[start : start + 1000]
        ) == pytest.approx(571, abs=60)


def test_preserves_all_columns_for_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, "", None, None),
        (None, "x" * 500_000, None, None),
        *[(3, "a", None, None)] * 2,
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    mixed_df = replicate(docs, compute_sampling_rates(docs, epochs=12))
    assert mixed_df.columns == [*docs.columns, "copy"]
    rows_per_copy_df = mixed_df.groupBy("doc_id", F.length("text"), "place").agg(
        F.count("*") / (F.max("copy") + 1)
    )
    assert_rows_equal(
        rows_per_copy_df,
        [
            (1, None, "extra", 1.0),
            (2, 0, "extra", 1.0),
            (None, 500_000, "extra", 1.0),
            (3, 1, "extra", 2.0),
        ],
    )


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    docs = documents(spark, [])
    assert replicate(docs, compute_sampling_rates(docs)).count() == 0
    with pytest.raises(ValueError, match="weights"):
        compute_sampling_rates(docs, {"web": -1})


def test_query_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    source_mixture(spark, get_sample_tables_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
