"""Test statistics and data quality checks that have no SQL equivalent against brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean, stdev

import pytest

from forecourt.analytics.statistics import PRICE_QUANTILES, approx_station_counts
from forecourt.layout import MAIN_FUELS, NAME_COLUMNS
from forecourt.plans import quality, questions, statistics
from tests import brute_force
from tests.support import assert_same_rows


def is_within_rank_tolerance(value, values, target_rank, tolerance):
    """Return whether ``value`` occurs in ``values`` at a 1-based rank within ``tolerance`` of ``target_rank``."""
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approximate_product_stats(spark, data_dir):
    groups = brute_force.group_values(
        brute_force.read_priced_records(data_dir), ["product"]
    )
    rows = questions.product_stats_approx(spark, data_dir).collect()

    assert sorted(row.product for row in rows) == sorted(MAIN_FUELS)
    for row in rows:
        prices = list(map(float, groups[(row.product,)]))
        assert (row.n, row.mean_price, row.stddev_price) == pytest.approx(
            (len(prices), mean(prices), stdev(prices))
        )
        assert is_within_rank_tolerance(
            row.median_price, prices, (row.n + 1) / 2, row.n / 10_000 + 1
        )


def test_approximate_quantiles(spark, data_dir):
    groups = brute_force.group_values(
        brute_force.read_priced_records(data_dir), ["state", "product"]
    )
    rows = statistics.approx_price_quantiles(spark, data_dir).collect()

    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(prices)) for key, prices in groups.items()],
    )
    for row in rows:
        assert list(row[3:]) == sorted(row[3:])
        for quantile_col, fraction in PRICE_QUANTILES.items():
            assert is_within_rank_tolerance(
                row[quantile_col], groups[row[:2]], fraction * row.n, row.n / 1000 + 1
            )


def test_approximate_station_counts(spark, data_dir):
    observations = [
        {**row, "kind": kind, "start": start}
        for row in brute_force.records(data_dir)
        if row["tax_id"] and row["date"]
        for kind, start in [
            ("month", row["month"]),
            ("year", row["month"].replace(month=1)),
            ("all", None),
        ]
    ]
    groups = brute_force.group_values(
        observations, ["state", "kind", "start"], "tax_id"
    )
    rows = statistics.approx_station_counts(spark, data_dir).collect()

    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(tax_ids)) for key, tax_ids in groups.items()],
    )
    for row in rows:
        assert (
            1
            <= row.n_outlets
            == pytest.approx(len(set(groups[row[:3]])), rel=0.05, abs=2)
        )


def test_approximate_station_counts_are_accurate_at_high_cardinality(spark):
    records = spark.range(600_000).selectExpr(
        "'SP' AS state",
        "string(id DIV 2) AS tax_id",
        "format_string('01/%02d/2024', id % 12 + 1) AS collected_on",
    )
    for row in approx_station_counts(records).collect():
        assert row.n_outlets == pytest.approx(
            50_000 if row.period_kind == "month" else 300_000, rel=0.025
        )


def test_clipped_monthly_stats(spark, data_dir):
    groups = brute_force.group_values(
        brute_force.read_priced_records(data_dir, dated=True), ["product", "month"]
    )
    expected = [
        (*key, *brute_force.sigma_clipped_stats(prices))
        for key, prices in groups.items()
    ]
    assert_same_rows(statistics.clipped_monthly_stats(spark, data_dir), expected)


def test_spelling_variants(spark, data_dir):
    counts = Counter(
        (name, row[name])
        for row in brute_force.records(data_dir)
        for name in NAME_COLUMNS
        if row[name]
    )
    spellings = [
        {"column": column, "slug": brute_force.slug(value), "use": (-n, value)}
        for (column, value), n in counts.items()
    ]
    expected = [
        (column, value, slug, -n, min(variants)[1])
        for (column, slug), variants in brute_force.group_values(
            spellings, ["column", "slug"], "use"
        ).items()
        for n, value in variants
        if slug and len(variants) > 1
    ]
    assert expected
    assert_same_rows(quality.name_spelling_variants(spark, data_dir), expected)
