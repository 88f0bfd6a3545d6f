"""Rankings that extend the standard queries to every state, city and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, when

from forecourt.analytics.questions import TOP_K
from forecourt.functions import exact
from forecourt.functions.display import format_currency, coalesce_label
from forecourt.functions.ordering import by_name, name_sort_fields
from forecourt.operators.joins import join_lookup, join_on
from forecourt.operators.ranking import (
    rank_price_extremes,
    rank_highest_prices,
    aggregate_price_totals,
)
from forecourt.operators.sequences import add_row_number
from forecourt.sources.prices import with_standard_and_dot_prices


def top_stations_by_state(prices: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` stations by mean price per state and product, with the mean over all rows in that group."""
    market_keys = ["state", "product"]
    station_totals = aggregate_price_totals(prices, [*market_keys, "station"])
    state_means = station_totals.groupBy(*market_keys).agg(
        exact.pooled_mean().alias("state_mean")
    )
    ranked = join_on(
        rank_highest_prices(station_totals, market_keys, "station", k),
        state_means,
        market_keys,
    )
    return ranked.select(
        *market_keys, "rank", "station", "n", "mean_price", "state_mean"
    )


def state_ranking(prices: DataFrame) -> DataFrame:
    """Rank states per product by mean price rounded to cents, in both directions. Both break ties by state name."""
    rounded_mean = col("rounded_mean")
    product_window = Window.partitionBy("product")
    state_means = aggregate_price_totals(prices, ["product", "state"]).withColumn(
        "rounded_mean", exact.mean_in_cents()
    )
    return state_means.drop("total").withColumns(
        {
            "rank_dearest": row_number().over(
                product_window.orderBy(rounded_mean.desc(), *by_name("state"))
            ),
            "rank_cheapest": row_number().over(
                product_window.orderBy(rounded_mean, *by_name("state"))
            ),
            "price_text": format_currency(rounded_mean),
        }
    )


def city_extremes_by_state(prices: DataFrame) -> DataFrame:
    """Return the most and least expensive city per state and product. Same-named cities are kept separate by state."""
    city_means = aggregate_price_totals(
        prices, ["state", "product", "city"]
    ).withColumns({"score": exact.mean_sort_key(), "mean_price": exact.mean()})
    extremes = city_means.groupBy("state", "product").agg(
        count("*").alias("n_cities"),
        F.min(struct(-col("score"), *name_sort_fields("city"), "mean_price")).alias(
            "dearest"
        ),
        F.min(struct("score", *name_sort_fields("city"), "mean_price")).alias(
            "cheapest"
        ),
    )
    return extremes.selectExpr(
        "state",
        "product",
        "n_cities",
        "dearest.city AS dearest_city",
        "dearest.mean_price AS dearest_mean",
        "cheapest.city AS cheapest_city",
        "cheapest.mean_price AS cheapest_mean",
    )


def top_neighborhoods_by_city(prices: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most and least expensive neighborhoods for each city and product."""
    market_keys = ["state", "city", "product"]
    ranked = rank_price_extremes(
        aggregate_price_totals(prices, [*market_keys, "neighborhood"]),
        market_keys,
        "neighborhood",
        k,
    )
    neighborhood_label = coalesce_label(col("neighborhood")).alias("neighborhood")
    return ranked.select(
        *market_keys, "extreme", "rank", neighborhood_label, "n", "mean_price"
    )


def brand_peaks_by_state(prices: DataFrame) -> DataFrame:
    """Return each brand's maximum price per state, the number of rows at that price, and one example row.

    Selecting the example by name requires a sort. A first pass finds the maximums, so only matching rows are sorted.
    """
    join_keys = ["state", "brand", "max_price"]
    branded_prices = prices.filter("brand IS NOT NULL")
    max_prices = branded_prices.groupBy("state", "brand").agg(
        F.max("price").alias("max_price")
    )
    candidates = branded_prices.selectExpr(
        "state", "brand", "price AS max_price", "product", "city", "station"
    )
    example_row = F.min(struct(*name_sort_fields("product", "city", "station"))).alias(
        "witness"
    )
    peaks = (
        join_lookup(candidates, max_prices, join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("n_at_max"), example_row)
    )
    return peaks.select(
        "state",
        "brand",
        "max_price",
        "n_at_max",
        "witness.product",
        "witness.city",
        "witness.station",
    )


def station_ranking(prices: DataFrame) -> DataFrame:
    """Rank every station by mean price for each product, nationally and within its city."""
    station_keys = ["state", "city", "station"]
    station_totals = aggregate_price_totals(
        prices, ["product", *station_keys]
    ).withColumn("score", exact.mean_sort_key())
    with_national_rank = add_row_number(
        station_totals,
        ["product"],
        [desc("score"), *by_name(*station_keys)],
        "national_rank",
    )
    with_city_rank = add_row_number(
        with_national_rank, ["product", "state", "city"], ["national_rank"], "city_rank"
    )
    return with_city_rank.select(
        "product",
        *station_keys,
        "n",
        exact.mean().alias("mean_price"),
        "national_rank",
        "city_rank",
    )


def compare_ranking_rules(records: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compare the top stations per state and product under the compact and detailed reports' ranking rules.

    The compact report parses decimal commas and ranks by exact mean. The detailed report drops prices with decimal
    commas and ranks by the mean rounded to cents.
    """
    market_keys = ["state", "product"]
    parsed_prices = with_standard_and_dot_prices(records).selectExpr(
        *market_keys,
        "station",
        "stack(2, true, standard_price, false, dot_price) AS (is_compact, price)",
    )
    totals = aggregate_price_totals(
        parsed_prices.filter("price IS NOT NULL"),
        [*market_keys, "is_compact", "station"],
    )
    totals = totals.withColumn("cents", exact.mean_in_cents())
    is_compact = col("is_compact")
    score = when(is_compact, exact.mean_sort_key()).otherwise(col("cents"))
    ranked = rank_highest_prices(
        totals, [*market_keys, "is_compact"], "station", k, score
    )
    comparison = ranked.groupBy(*market_keys, "rank").agg(
        F.max(when(is_compact, struct("station", "mean_price"))).alias("compact"),
        F.max(when(~is_compact, struct("station", "cents"))).alias("detailed"),
    )
    return comparison.selectExpr(
        *market_keys,
        "rank",
        "compact.station AS compact_station",
        "compact.mean_price AS compact_mean",
        "detailed.station AS detailed_station",
        "detailed.cents AS detailed_mean",
        "compact IS NOT NULL AND detailed IS NOT NULL AND compact.station <=> detailed.station AS same_station",
    )
