"""Tests for market analytics on small datasets with hand-computed expected results."""

from datetime import date

from pyspark.sql import functions as F

from forecourt.analytics.markets import (
    matched_price_index,
    compute_retail_margins,
    uniform_pricing_spells,
)
from forecourt.analytics.outlets import outlet_turnover
from forecourt.plans import markets, sql
from forecourt.sources.prices import clean_price_records, filter_valid_dates
from tests.support import assert_same_rows, create_input_df, make_record, run_sql


def create_dated_prices_df(spark, records):
    return filter_valid_dates(
        clean_price_records(create_input_df(spark, "price_rows", records))
    )


def make_monthly_records(tax_id, prices_by_month):
    return [
        make_record(price, tax_id=tax_id, collected_on=f"15/{month:02}/2024")
        for month, price in prices_by_month.items()
    ]


def test_margins_require_both_sale_and_purchase_price(spark):
    price_pairs = [
        ("5,50", "5,00"),
        ("6", "R$ 5.00"),
        ("4.75", "5"),
        ("9", None),
        ("9", "n/d"),
        (None, "1"),
    ]
    margins_df = compute_retail_margins(
        create_dated_prices_df(
            spark,
            [
                make_record(sale, purchase_price=purchase)
                for sale, purchase in price_pairs
            ],
        )
    )
    assert_same_rows(margins_df, [("SP", "DIESEL", 2024, 3, 1, 5.0, 1.25 / 3, 0.5)])


def test_price_index_ignores_new_outlets_gaps_and_optionally_outliers(spark):
    records = [
        *make_monthly_records("steady", {1: "5.00", 2: "5.50", 3: "6.60", 5: "1.00"}),
        *make_monthly_records("newcomer", {2: "9.00", 3: "10.80"}),
        *make_monthly_records("mistyped", {1: "5.00", 2: "55.0", 3: "0"}),
        *make_monthly_records(None, {1: "1", 2: "2"}),
    ]
    trimmed_df = matched_price_index(
        create_dated_prices_df(spark, records), max_ratio=2
    ).withColumn("month", F.month("month_start"))
    assert_same_rows(
        trimmed_df.select(
            "month",
            "n_outlets",
            "n_matched",
            "n_excluded",
            "monthly_change",
            "price_index",
        ),
        [
            (1, 2, 0, 0, None, 100.0),
            (2, 3, 1, 1, 0.1, 110.0),
            (3, 2, 2, 0, 0.2, 132.0),
            (5, 1, 0, 0, None, 132.0),
        ],
    )
    untrimmed_df = matched_price_index(create_dated_prices_df(spark, records)).filter(
        "month(month_start) = 2"
    )
    assert_same_rows(
        untrimmed_df.select("n_matched", "price_index"), [(2, 100 * (1.1 * 11) ** 0.5)]
    )


def test_uniform_pricing_period_ends_on_price_dispersion_or_too_few_outlets(spark):
    weekly_prices = {1: "555", 8: "6666", 15: "567", 22: "555", 29: "55"}
    records = [
        make_record(
            price, city="SANTOS", tax_id=str(outlet), collected_on=f"{day:02}/01/2024"
        )
        for day, prices in weekly_prices.items()
        for outlet, price in enumerate(prices)
    ]
    periods_df = uniform_pricing_spells(create_dated_prices_df(spark, records * 2))
    assert_same_rows(
        periods_df.drop("state", "city", "product"),
        [
            (date(2024, 1, 1), date(2024, 1, 8), 2, 3, 0.0),
            (date(2024, 1, 22), date(2024, 1, 22), 1, 3, 0.0),
        ],
    )


def test_uniform_pricing_periods_match_sql_for_cities_with_many_outlets(
    spark, larger_sample_dir
):
    expected = run_sql(larger_sample_dir, sql.load_statement("uniform_pricing_spells"))
    assert expected.num_rows > 100
    assert_same_rows(markets.uniform_pricing_spells(spark, larger_sample_dir), expected)


def test_turnover_counts_outlets_regardless_of_price_validity(spark):
    records = [
        *make_monthly_records("a", {1: "5", 2: None, 3: "x"}),
        *make_monthly_records("b", {1: "5", 3: "5"}),
        *make_monthly_records("", {2: "5"}),
    ]
    turnover_df = outlet_turnover(
        create_input_df(spark, "price_rows", records * 2)
    ).orderBy("month_start")
    assert [row[2:] for row in turnover_df.collect()] == [
        (2, 2, 0, 0, 0),
        (1, 0, 1, 0, 0),
        (2, 0, 1, 1, 2),
    ]
