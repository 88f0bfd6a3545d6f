"""Model tests: exact results where the fit is unique, otherwise holdout accuracy and data leakage checks."""

import math
from collections import Counter
from datetime import date
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from forecourt.layout import MAIN_FUELS
from forecourt.models.confidence import bootstrap_state_means
from forecourt.models.estimation import ESTIMATE_COLUMNS, estimate_prices
from forecourt.models.forecasting import forecast_state_prices
from forecourt.models.station_levels import period_adjusted_station_prices
from forecourt.models.zones import FEATURE_PRODUCTS, cluster_cities
from forecourt.plans import models
from forecourt.sources.prices import (
    clean_price_records,
    filter_valid_dates,
    read_dated_prices,
    read_records,
)
from tests import brute_force
from tests.support import assert_same_rows, create_input_df, make_record, to_sorted_rows


def test_adjusted_station_prices_match_least_squares_solution(spark, data_dir):
    expected = []
    sp_rows = [
        row
        for row in brute_force.read_priced_records(data_dir, dated=True)
        if row["state"] == "SP"
    ]
    for product in ("GASOLINA", "ETANOL", "DIESEL"):
        rows = [row for row in sp_rows if row["product"] == product]
        stations, months = list({row["station"] for row in rows}), list(
            {row["month"] for row in rows}
        )
        station_dummies = np.array(
            [[row["station"] == station for station in stations] for row in rows], float
        )
        month_dummies = np.array(
            [[row["month"] == month for month in months] for row in rows], float
        )
        prices = np.array([row["price"] for row in rows], float)
        # Scale each month by 1/sqrt(row count) so the minimum-norm solution has month effects that average zero.
        month_dummies /= np.sqrt(month_dummies.sum(axis=0))
        station_weights = (station_dummies / station_dummies.sum(axis=0)).T
        demeaned_months = (
            month_dummies - station_dummies @ station_weights @ month_dummies
        )
        month_effects = np.linalg.lstsq(
            demeaned_months,
            prices - station_dummies @ station_weights @ prices,
            rcond=1e-9,
        )[0]
        adjusted_prices = station_weights @ (prices - month_dummies @ month_effects)
        station_stats = zip(
            stations,
            station_dummies.sum(axis=0),
            station_weights @ prices,
            adjusted_prices,
        )
        expected += [
            (product, station, int(n), raw_mean, adjusted_price)
            for station, n, raw_mean, adjusted_price in station_stats
        ]

    assert_same_rows(models.period_adjusted_station_prices(spark, data_dir), expected)


def test_adjusted_station_prices_handle_disconnected_months(spark):
    observations = [("A", 1, "5"), ("A", 2, "7"), ("B", 2, "8"), ("B", 3, "10")]
    observations += [(None, 6, "1"), (None, 7, "2"), ("D", 9, "4")]
    rows = [
        make_record(price, station=station, collected_on=f"01/{month:02}/2024")
        for station, month, price in observations
    ]
    adjusted_df = period_adjusted_station_prices(
        filter_valid_dates(
            clean_price_records(create_input_df(spark, "price_rows", rows))
        )
    )
    assert_same_rows(
        adjusted_df.select("station", "adjusted_price"),
        [("A", 7.0), ("B", 8.0), (None, 1.5), ("D", 4.0)],
    )


def observation_key(row):
    return row["state"], row["city"], row["tax_id"], row["product"], row["date"]


def test_estimates_cover_all_holdout_and_missing_prices(spark, data_dir):
    valid_rows = [
        row for row in brute_force.records(data_dir) if row["product"] and row["date"]
    ]
    expected_counts = Counter(
        observation_key(row)
        for row in valid_rows
        if row["date"].day % 5 == 0 or row["price"] is None
    )
    rows = models.estimate_missing_prices(spark, data_dir).collect()

    assert_same_rows(
        [row[:6] for row in rows], [(*key, n) for key, n in expected_counts.items()]
    )
    assert all(math.isfinite(row.estimated_price) for row in rows)


def test_estimates_outperform_monthly_median_and_report_holdout_error(
    spark, larger_sample_dir, tmp_path
):
    rows = [
        row
        for row in brute_force.read_priced_records(larger_sample_dir, dated=True)
        if row["product"]
    ]
    training_prices = brute_force.group_values(
        [row for row in rows if row["date"].day % 5], ["product", "month"]
    )
    medians = {key: median(prices) for key, prices in training_prices.items()}
    holdout_rows = [
        row
        for row in rows
        if row["date"].day % 5 == 0 and (row["product"], row["month"]) in medians
    ]

    estimates_df = models.estimate_missing_prices(
        spark, larger_sample_dir, str(tmp_path)
    )
    estimates = {row[:5]: row.estimated_price for row in estimates_df.collect()}
    model_mae = mean(
        abs(float(row["price"]) - estimates[observation_key(row)])
        for row in holdout_rows
    )
    baseline_mae = float(
        mean(
            abs(row["price"] - medians[row["product"], row["month"]])
            for row in holdout_rows
        )
    )

    assert model_mae < 0.5 * baseline_mae
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/holdout_error"),
        [(len(holdout_rows), model_mae, baseline_mae)],
    )


def test_holdout_prices_do_not_leak_into_estimates(spark, sample_dir):
    records_df = read_records(spark, sample_dir)
    perturbed_df = records_df.withColumn(
        "sale_price", expr("IF(collected_on RLIKE '^.[05]/', '99', sale_price)")
    )
    before, after = (
        to_sorted_rows(estimate_prices(df).select(*ESTIMATE_COLUMNS))
        for df in (records_df, perturbed_df)
    )
    assert after == before


def test_estimates_for_unseen_products_months_and_locations(spark):
    def collect_estimates(*rows):
        return [
            row.estimated_price
            for row in estimate_prices(
                create_input_df(spark, "price_rows", rows)
            ).collect()
        ]

    unseen = [
        make_record(None, product="GNV"),
        make_record(None, collected_on="01/01/2020"),
    ]
    unseen += [make_record("7", collected_on="05/06/2024")]
    assert (
        collect_estimates(make_record("4"), make_record(None, state=None), *unseen)
        == [4.0] * 4
    )
    assert collect_estimates(make_record("0"), *unseen) == [0.0] * 3
    assert collect_estimates(*unseen) == [None] * 3


def month_index(day):
    return day.year * 12 + day.month - 1


def test_forecasts_cover_every_series_and_target_month(spark, data_dir):
    rows = [
        row
        for row in brute_force.read_priced_records(data_dir, dated=True)
        if row["state"] and row["product"] in MAIN_FUELS
    ]
    latest_index = max(month_index(row["date"]) for row in rows)
    target_months = [
        date(index // 12, index % 12 + 1, 1)
        for index in range(latest_index - 11, latest_index + 2)
    ]
    expected = []
    for series_key, series_rows in brute_force.group_values(
        rows, ["state", "product"], None
    ).items():
        means = {
            month: float(mean(prices))
            for (month,), prices in brute_force.group_values(
                series_rows, ["month"]
            ).items()
        }
        for target_month in target_months:
            if prior_months := [month for month in means if month < target_month]:
                expected.append(
                    (
                        *series_key,
                        target_month,
                        means.get(target_month),
                        means[max(prior_months)],
                    )
                )

    forecasts = models.forecast_state_prices(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in forecasts], expected)
    assert all(math.isfinite(row.forecast_mean) for row in forecasts)


def test_forecasts_outperform_naive_baseline(spark, larger_sample_dir):
    mae_exprs = [
        f"avg(abs(actual_mean - {prediction_col}))"
        for prediction_col in ("forecast_mean", "last_mean")
    ]
    model_mae, baseline_mae = (
        models.forecast_state_prices(spark, larger_sample_dir)
        .selectExpr(*mae_exprs)
        .first()
    )
    assert model_mae < baseline_mae


def test_future_prices_do_not_leak_into_forecasts(spark, sample_dir):
    def forecast_through_july(df):
        return to_sorted_rows(
            forecast_state_prices(df)
            .filter("month_start <= '2025-07-01'")
            .drop("actual_mean")
        )

    prices_df = read_dated_prices(spark, sample_dir)
    perturbed_df = prices_df.withColumn(
        "price",
        expr("IF(collected_date >= '2025-07-01', price + length(station), price)"),
    )
    assert forecast_through_july(
        perturbed_df.filter("price IS NOT NULL")
    ) == forecast_through_july(prices_df)


def test_city_clusters_are_converged_and_compact(spark, data_dir):
    groups = brute_force.group_values(
        brute_force.read_priced_records(data_dir), ["state", "city", "product"]
    )
    cities = {
        key[:2]
        for key in groups
        if all(key[:2])
        and all((*key[:2], fuel) in groups for fuel in FEATURE_PRODUCTS.values())
    }
    expected = [
        (
            *city,
            *[
                float(median(groups[(*city, fuel)]))
                for fuel in FEATURE_PRODUCTS.values()
            ],
        )
        for city in cities
    ]
    rows = models.cluster_cities(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)

    points = np.array([row[2:5] for row in rows])
    zones = np.array([row.zone_no - 1 for row in rows])
    assert set(zones) == {0, 1, 2, 3}
    centroids = np.array([points[zones == zone].mean(axis=0) for zone in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), zones]
    assert np.all(np.diff(centroids[:, 0]) > -1e-9)
    assert np.all(assigned_distances <= distances.min(axis=1) + 1e-6)
    assert (
        np.sum(assigned_distances**2) <= np.sum((points - points.mean(axis=0)) ** 2) / 2
    )


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    rows = [
        make_record(price, city=city, product=fuel)
        for city, price in zip("ABC", "656")
        for fuel in FEATURE_PRODUCTS.values()
    ]
    zones_df = cluster_cities(
        clean_price_records(
            create_input_df(
                spark, "price_rows", [*rows, make_record(city="D", product="ETANOL")]
            )
        )
    )
    assert_same_rows(zones_df.select("city", "zone_no"), [("A", 2), ("B", 1), ("C", 2)])


def test_clustering_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("forecourt.models.zones.MAX_STARTS", 2)
    monkeypatch.setattr("forecourt.models.zones.MAX_ITERATIONS", 1)
    with pytest.raises(ValueError, match="settled"):
        models.cluster_cities(spark, sample_dir)


def test_bootstrap_reports_observed_mean_for_every_state(spark, data_dir):
    diesel_rows = [
        row
        for row in brute_force.read_priced_records(data_dir)
        if row["product"] in ("DIESEL", "DIESEL S10")
    ]
    expected = [
        (
            *key,
            len({row["tax_id"] for row in group}),
            float(mean(row["price"] for row in group)),
        )
        for key, group in brute_force.group_values(
            diesel_rows, ["product", "state"], None
        ).items()
    ]
    rows = models.top_state_confidence(spark, data_dir).collect()

    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row.low_mean <= row.high_mean for row in rows)
    for shares in brute_force.group_values(rows, ["product"], "share_dearest").values():
        assert sum(shares) == pytest.approx(1)


def test_confidence_interval_matches_outlet_level_standard_error(spark):
    # Each state has 400 outlets with a price standard deviation of 1. An outlet's ten
    # observations are identical, so they do not increase the effective sample size.
    prices_df = spark.range(12_000).selectExpr(
        "'DIESEL' AS product",
        "array('SP', 'RJ', 'PE')[id DIV 4000] AS state",
        "string(id DIV 10) AS tax_id",
        "CAST(IF(id < 8000, 5, 4) + id DIV 10 % 2 * 2 AS DECIMAL(12,4)) AS price",
    )
    rows = bootstrap_state_means(prices_df, n_replicates=1000).collect()

    assert {row.state: row.share_dearest for row in rows} == pytest.approx(
        {"SP": 0.5, "RJ": 0.5, "PE": 0}, abs=0.05
    )
    for row in rows:
        assert row.high_mean - row.low_mean == pytest.approx(
            2 * 1.645 / 400**0.5, rel=0.1
        )
