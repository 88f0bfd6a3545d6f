"""Test physical plan structure and the behavior of every query on empty tables."""

import re

import pytest

from forecourt.plans.registry import QUERIES
from forecourt.sources.csv_files import NoCsvFilesError
from tests.support import get_physical_plan, settings

SINGLE_SCAN_QUERIES = [
    "product_stats",
    "top_stations_sp",
    "top_state_diesel",
    "brand_max_sp",
    "city_extremes_diesel",
    "top_neighborhoods_recife",
    "top_stations_by_state",
    "top_neighborhoods_by_city",
    "brand_peaks_by_state",
    "compare_ranking_rules",
    "city_product_stats",
    "monthly_state_prices",
    "weekly_city_moving_mean",
    "diesel_s10_premium",
    "brand_price_index",
    "profile_price_columns",
    "matched_price_index",
    "outlet_turnover",
    "top_state_confidence",
]
EMPTY_INPUT_ROW_COUNTS = {
    "product_stats": 4,
    "product_stats_approx": 4,
    "profile_price_columns": 16,
    "catalog_coverage": 18,
    "compact_report": 4,
    "detailed_report": 4,
    "compact_report_text": 13,
    "detailed_report_text": 25,
}
FILE_BASED_QUERIES = {
    "load_price_files",
    "import_raw_records",
    "diesel_mean_sp",
    "full_refresh",
}


def get_final_plan(spark, data_dir, query_name):
    result = QUERIES[query_name](spark, data_dir)
    result.collect()
    return get_physical_plan(result)


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_prices_are_scanned_and_parsed_once_on_jvm(spark, sample_dir, name):
    plan = get_final_plan(spark, sample_dir, name)
    assert plan.count("FileScan") == 1
    assert not re.search(
        r"Python|Arrow|Cartesian|NestedLoop|SinglePartition|Filter [^\n]*RLIKE", plan
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [("top_stations_sp", "state,SP"), ("top_neighborhoods_recife", "city,RECIFE")],
)
def test_rankings_push_down_filters_and_limit_before_shuffle(
    spark, sample_dir, name, pushed
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(spark, sample_dir, name)
    assert f"EqualTo({pushed})" in plan and "tax_id" not in plan
    assert re.search(r"WindowGroupLimit [^\n]*Partial", plan)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - FILE_BASED_QUERIES))
def test_queries_handle_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", sorted(FILE_BASED_QUERIES))
def test_file_based_queries_raise_without_csv_files(spark, empty_dir, name):
    with pytest.raises(NoCsvFilesError):
        QUERIES[name](spark, empty_dir)
