"""Histories of individual outlets, keyed by company registration number (``tax_id``).

Rows are aggregated per outlet and day before windowing, so the number of days bounds partition size even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lag,
    lead,
    months_between,
    struct,
    to_json,
    when,
)

from forecourt.functions.calendar import month_start
from forecourt.operators.components import connected_components
from forecourt.operators.joins import join_lookup
from forecourt.sources.prices import filter_valid_dates, empty_to_null
from forecourt.workspace import materialize

ADDRESS_COLUMNS = ("state", "city", "street", "street_number")
# Placeholder used in the source files for an address without a street number.
NO_STREET_NUMBER = "S/N"


def latest_price(product: str | None = None) -> Column:
    """Return an aggregate for the most recently loaded price, so corrections apply. Ties use the highest price."""
    version = struct("loaded_at", "price")
    return F.max(
        version if product is None else when(col("product") == product, version)
    )["price"]


def find_station_price_changes(dated_prices: DataFrame) -> DataFrame:
    """Find visits where an outlet's price for a product differs from the previous visit."""
    visit_window = Window.partitionBy("tax_id", "product").orderBy("collected_date")
    return (
        dated_prices.dropna(subset=["tax_id", "product"])
        .groupBy("tax_id", "product", "collected_date")
        .agg(latest_price().alias("price"))
        .withColumn("previous_date", lag("collected_date").over(visit_window))
        .withColumn("previous_price", lag("price").over(visit_window))
        .filter("price <> previous_price")
        .withColumn("price_change", expr("price - previous_price"))
    )


def build_station_brand_history(records: DataFrame) -> DataFrame:
    """Build each outlet's brand history (SCD Type 2), using its most frequent brand on each day."""
    # Null brands have a count of zero, so null is selected only when no row has a brand that day.
    daily_brands = (
        filter_valid_dates(empty_to_null(records).filter("tax_id IS NOT NULL"))
        .groupBy("tax_id", "collected_date", "brand")
        .agg(count("brand").alias("votes"))
        .groupBy("tax_id", col("collected_date").alias("day"))
        .agg(expr("min(struct(-votes, brand)).brand AS brand"))
    )
    outlet_window = "OVER (PARTITION BY tax_id)"
    ordered_window = "OVER (PARTITION BY tax_id ORDER BY day)"
    # Keep only the first day of each period. Its end date and day count are derived from the next period's start.
    period_starts = daily_brands.selectExpr(
        "*",
        f"row_number() {ordered_window} AS day_no",
        f"lag(day) {ordered_window} AS day_before",
        f"lag(brand) {ordered_window} AS brand_before",
        f"max(day) {outlet_window} AS last_day",
        f"count(*) {outlet_window} AS last_day_no",
    ).filter("day_no = 1 OR brand IS DISTINCT FROM brand_before")
    return period_starts.selectExpr(
        "tax_id",
        "day AS valid_from",
        "brand",
        f"coalesce(lead(day_before) {ordered_window}, last_day) AS last_seen",
        f"lead(day) {ordered_window} AS valid_to",
        f"coalesce(lead(day_no) {ordered_window}, last_day_no + 1) - day_no AS n_days",
    )


def outlet_turnover(records: DataFrame) -> DataFrame:
    """Compute monthly turnover in each state's outlet sample, which can shift means even when prices are unchanged.

    Each outlet in a month is new, continuing from the previous month, or returning after a gap. ``n_last_seen`` counts
    outlets that do not appear in any later month.
    """
    visits = filter_valid_dates(empty_to_null(records).filter("tax_id IS NOT NULL"))
    outlet_window = Window.partitionBy("state", "tax_id").orderBy("month_start")
    return (
        visits.select("state", "tax_id", month_start())
        .distinct()
        .withColumn(
            "months_since",
            months_between("month_start", lag("month_start").over(outlet_window)),
        )
        .withColumn("next_month", lead("month_start").over(outlet_window))
        .groupBy("state", "month_start")
        .agg(
            expr("count(*) AS n_outlets"),
            expr("count_if(months_since IS NULL) AS n_new"),
            expr("count_if(months_since = 1) AS n_continuing"),
            expr("count_if(months_since > 1) AS n_returning"),
            expr("count_if(next_month IS NULL) AS n_last_seen"),
        )
    )


def link_station_identities(records: DataFrame) -> DataFrame:
    """Group outlets into stations by finding connected components of outlets that ever shared an address.

    Each outlet is linked only to the smallest ``tax_id`` at its address, avoiding a quadratic number of edges.
    """
    has_address = expr(
        " AND ".join(f"{column} <> ''" for column in ADDRESS_COLUMNS)
    ) & (col("street_number") != NO_STREET_NUMBER)
    address = when(has_address, to_json(array(*ADDRESS_COLUMNS))).alias("address")
    distinct_records = (
        records.filter("tax_id <> ''").select("tax_id", *ADDRESS_COLUMNS).distinct()
    )
    outlet_addresses = materialize(distinct_records.select("tax_id", address))

    valid_addresses = outlet_addresses.filter("address IS NOT NULL")
    shared_addresses = (
        valid_addresses.groupBy("address")
        .agg(F.min("tax_id").alias("other"), count("*").alias("n"))
        .filter("n > 1")
    )
    edges = join_lookup(
        valid_addresses, shared_addresses.drop("n"), ["address"]
    ).selectExpr("tax_id AS node", "other")
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "tax_id")
    )

    stations = components.groupBy("component").agg(
        F.min("tax_id").alias("station_key"), count("*").alias("n_tax_ids")
    )
    members = join_lookup(components, stations, ["component"])
    outlets = (
        outlet_addresses.select("tax_id").distinct().join(members, "tax_id", "left")
    )
    return outlets.selectExpr(
        "tax_id",
        "coalesce(station_key, tax_id) AS station_key",
        "coalesce(n_tax_ids, 1) AS n_tax_ids",
    )
