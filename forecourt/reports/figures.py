"""Compute all report metrics in a single pass over the prices.

Each price is exploded into one row per matching section and partially aggregated before the shuffle. The small summary
is checkpointed and used for every section, so the price table is neither rescanned nor cached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    row_number,
    when,
)

from forecourt.analytics import questions
from forecourt.analytics.questions import TOP_K, Scope
from forecourt.functions import exact
from forecourt.functions.ordering import by_name
from forecourt.layout import CENTS_TYPE
from forecourt.operators.quantiles import summarize_histogram
from forecourt.operators.ranking import rank_highest_prices
from forecourt.workspace import materialize

DIESEL_MEAN, STATS, STATIONS, STATES, BRANDS, CITIES, NEIGHBORHOODS = range(7)
SECTION_LABEL_COLUMNS = {
    DIESEL_MEAN: "state",
    STATIONS: "station",
    STATES: "state",
    BRANDS: "brand",
    CITIES: "city",
    NEIGHBORHOODS: "neighborhood",
}

Sections = Mapping[int, Scope]

NATIONAL_SECTIONS = {
    STATS: questions.FUELS,
    STATIONS: questions.SP_STATIONS,
    STATES: questions.BOTH_DIESELS,
    BRANDS: questions.SP_BRANDS,
    CITIES: questions.PLAIN_DIESEL,
    NEIGHBORHOODS: questions.RECIFE_DIESELS,
}
STATE_SECTIONS = {
    STATS: questions.FUELS,
    BRANDS: Scope(),
    CITIES: questions.PLAIN_DIESEL,
}


@dataclass(frozen=True)
class ReportRules:
    """Options that control how a report deviates from the exact metrics."""

    observed_median: bool = False
    sample_deviation: bool = False
    rank_by_cents: bool = False
    skip_missing_brand: bool = False


EXACT_RULES = ReportRules()
DETAILED_RULES = ReportRules(
    observed_median=True,
    sample_deviation=True,
    rank_by_cents=True,
    skip_missing_brand=True,
)


def compute_report_figures(
    prices: DataFrame,
    rules: ReportRules = EXACT_RULES,
    sections: Sections = NATIONAL_SECTIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per report entry, keyed by ``section_no``, ``product`` and ``item_no``, for each ``by`` group.

    ``amount``, ``median_price`` and ``stddev_price`` are doubles. The corresponding ``_cents`` columns are rounded
    from the exact values for display. Entries that appear in the report without data have ``is_missing`` set.
    """
    summary = materialize(summarize_sections(prices, sections, by))
    report_keys = (
        summary.select(*by).distinct()
        if by
        else summary.sparkSession.range(1, numPartitions=1).select()
    )
    return compute_figures_from_summary(summary, report_keys, rules, sections)


def compute_figures_from_summary(
    summary: DataFrame,
    report_keys: DataFrame,
    rules: ReportRules = EXACT_RULES,
    sections: Sections = NATIONAL_SECTIONS,
) -> DataFrame:
    """Like ``compute_report_figures``, but for pre-aggregated prices. ``report_keys`` has one row per report."""
    by = report_keys.columns
    summary = _with_placeholders(summary, report_keys, sections)
    entries = (
        _compute_statistics(summary, rules, by)
        .unionByName(_compute_rankings(summary, rules, by), allowMissingColumns=True)
        .unionByName(
            _compute_brand_maxima(summary, rules, by), allowMissingColumns=True
        )
    )
    return materialize(entries.withColumn("is_missing", isnull("amount")))


def build_figure_table(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the metrics table, filling undefined statistics with 0 and dropping other missing entries."""
    amount_exprs = [
        f"IF(section_no = {STATS}, coalesce({column}, 0), {column}) AS {column}"
        for column in ("amount", "median_price", "stddev_price")
    ]
    filtered_df = metrics.filter(f"section_no = {STATS} OR NOT is_missing")
    return filtered_df.selectExpr(
        *by, "section_no", "product", "item_no", "label", *amount_exprs
    )


def summarize_sections(
    prices: DataFrame, sections: Sections, by: Sequence[str]
) -> DataFrame:
    """Aggregate each section's prices by ``label``; for the statistics section, count them by ``counted_price``."""
    matching_sections = array(
        *[when(scope.condition(), section_no) for section_no, scope in sections.items()]
    )
    label_cases = " ".join(
        f"WHEN {section_no} THEN {column}"
        for section_no, column in SECTION_LABEL_COLUMNS.items()
        if section_no in sections
    )
    return (
        prices.withColumn("section_no", explode(matching_sections))
        .filter("section_no IS NOT NULL")
        .groupBy(
            *by,
            "section_no",
            expr(f"IF(section_no = {BRANDS}, NULL, product) AS product"),
            expr(f"CASE section_no {label_cases} END AS label"),
            expr(f"IF(section_no = {STATS}, price, NULL) AS counted_price"),
        )
        .agg(*exact.count_and_total(), expr("max(price) AS max_price"))
    )


def _with_placeholders(
    summary: DataFrame, report_keys: DataFrame, sections: Sections
) -> DataFrame:
    """Add a row with null metrics for each product listed in a section, so it appears even without data."""
    products = array(
        *[
            lit(list(sections.get(section_no, Scope()).products))
            for section_no in range(max(sections) + 1)
        ]
    )
    sections_df = report_keys.select(
        *report_keys.columns, posexplode(products).alias("section_no", "product")
    )
    return summary.unionByName(
        sections_df.withColumn("product", explode("product")), allowMissingColumns=True
    )


def _compute_statistics(
    summary: DataFrame, rules: ReportRules, by: Sequence[str]
) -> DataFrame:
    keys = [*by, "section_no", "product"]
    histogram = summary.filter(f"section_no = {STATS}").selectExpr(
        *keys, "counted_price AS price", "n AS weight"
    )
    median = col("median_below" if rules.observed_median else "median")
    return summarize_histogram(histogram, keys).select(
        *keys,
        lit(1).alias("item_no"),
        exact.mean().alias("amount"),
        exact.mean_in_cents().alias("amount_cents"),
        median.cast("double").alias("median_price"),
        median.cast(CENTS_TYPE).alias("median_cents"),
        exact.stddev(rules.sample_deviation).alias("stddev_price"),
        exact.stddev_in_cents(rules.sample_deviation).alias("stddev_cents"),
    )


def _compute_rankings(
    summary: DataFrame, rules: ReportRules, by: Sequence[str]
) -> DataFrame:
    """Compute all rankings in one top-k pass. Cities are ranked twice; ``sign`` -1 puts the cheapest first.

    Placeholders rank last and are kept only when their group has no other rows.
    """
    keys = [*by, "section_no", "product"]
    candidates = summary.filter(f"section_no NOT IN ({STATS}, {BRANDS})").select(
        "*",
        (exact.mean_in_cents() if rules.rank_by_cents else exact.mean_sort_key()).alias(
            "score"
        ),
        expr(f"explode(IF(section_no = {CITIES}, array(1, -1), array(1))) AS sign"),
    )
    ranked_df = rank_highest_prices(
        candidates, [*keys, "sign"], "label", TOP_K, expr("IF(sign = 1, score, -score)")
    )
    return ranked_df.filter(
        f"rank = 1 OR (section_no IN ({STATIONS}, {NEIGHBORHOODS}) AND n IS NOT NULL)"
    ).select(
        *keys,
        expr("IF(sign = 1, rank, 2) AS item_no"),
        "label",
        col("score" if rules.rank_by_cents else "mean_price")
        .cast("double")
        .alias("amount"),
        exact.mean_in_cents().alias("amount_cents"),
    )


def _compute_brand_maxima(
    summary: DataFrame, rules: ReportRules, by: Sequence[str]
) -> DataFrame:
    brands = summary.filter(f"section_no = {BRANDS}")
    return (
        brands.filter("label IS NOT NULL") if rules.skip_missing_brand else brands
    ).select(
        *by,
        "section_no",
        row_number()
        .over(Window.partitionBy(*by, "section_no").orderBy(*by_name("label")))
        .alias("item_no"),
        "label",
        expr("double(max_price) AS amount"),
        expr(f"CAST(max_price AS {CENTS_TYPE}) AS amount_cents"),
    )
