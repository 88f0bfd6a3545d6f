"""Maintain tables from a stream of raw price records. Each job returns its table as of the end of the run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, desc, to_date, trunc

from forecourt.analytics.questions import (
    SP_STATIONS,
    TOP_K,
    Scope,
    product_stats_of_histogram,
)
from forecourt.functions import exact
from forecourt.functions.calendar import week_start
from forecourt.functions.ordering import by_name
from forecourt.operators.quantiles import build_price_histogram
from forecourt.operators.ranking import rank_highest_prices, aggregate_price_totals
from forecourt.operators.spreading import choose_task_count
from forecourt.sinks.tables import (
    KeyedTable,
    LayeredTable,
    partition_by_month,
    partition_by_year,
)
from forecourt.sources.prices import clean_price_records, filter_valid_dates, with_date
from forecourt.streaming.runner import StreamRunner
from forecourt.streaming.tables import maintain_derived_table, upsert_stream

LATENESS_THRESHOLD_DAYS = 60
OBSERVATION_KEYS = (
    "state",
    "city",
    "station",
    "tax_id",
    "neighborhood",
    "product",
    "brand",
    "collected_date",
    "price",
)


def keep_product_stats(records: DataFrame, table: str, run: StreamRunner) -> DataFrame:
    """Maintain each product's mean, exact median and standard deviation. State is a count per product and price."""
    return maintain_derived_table(
        build_price_histogram(clean_price_records(records), ["product"]),
        product_stats_of_histogram,
        table,
        run,
    )


def keep_top_stations(
    records: DataFrame,
    table: str,
    run: StreamRunner,
    scope: Scope = SP_STATIONS,
    k: int = TOP_K,
) -> DataFrame:
    """Maintain the most expensive stations per product. State covers all stations, so any can enter the top ``k``."""

    def rank_stations(station_totals: DataFrame) -> DataFrame:
        return rank_highest_prices(station_totals, ["product"], "station", k).select(
            "product", "rank", "station", "n", "mean_price"
        )

    totals = aggregate_price_totals(
        clean_price_records(records.filter(scope.condition())), ["product", "station"]
    )
    return maintain_derived_table(
        totals, rank_stations, table, run, reads_groups_once=True
    )


def keep_weekly_state_prices(
    records: DataFrame, table: str, run: StreamRunner
) -> DataFrame:
    """Maintain weekly price aggregates per state and product. Late rows update the week they were collected in."""
    weekly_stats = (
        filter_valid_dates(clean_price_records(records))
        .groupBy("state", "product", week_start())
        .agg(
            count("*").alias("n"),
            exact.mean_of().alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            count_if(
                datediff(to_date("loaded_at"), "collected_date")
                > LATENESS_THRESHOLD_DAYS
            ).alias("n_late"),
        )
    )
    keys = ["state", "product", "week_start"]
    return upsert_stream(
        weekly_stats,
        KeyedTable(
            weekly_stats.sparkSession,
            table,
            weekly_stats.schema,
            keys,
            partition_by_year("week_start"),
        ),
        run,
    )


def keep_latest_station_prices(
    records: DataFrame, table: str, run: StreamRunner
) -> DataFrame:
    """Maintain the latest price per outlet and product, along with its ``loaded_at`` timestamp.

    Each batch is merged with the existing rows using a total ordering. Late rows for earlier dates and replayed
    batches therefore have no effect, and the stream needs no state other than the table.
    """
    keys = ["tax_id", "product"]
    columns = [*keys, "collected_date", "price", "station", "brand", "loaded_at"]
    precedence = [
        desc("collected_date"),
        desc("loaded_at"),
        desc("price"),
        *by_name("station", "brand"),
    ]

    def select_valid_prices(batch: DataFrame) -> DataFrame:
        return (
            filter_valid_dates(clean_price_records(batch))
            .dropna(subset=keys)
            .select(*columns)
        )

    def upsert_batch(batch: DataFrame, _batch_no: int) -> None:
        # Repartition to bound each task's deduplication sort. Including the month reduces skew from hot outlets.
        n_tasks = choose_task_count(batch.sparkSession, batch.count())
        target.upsert(
            select_valid_prices(batch).repartition(
                n_tasks, "tax_id", trunc("collected_date", "month")
            )
        )

    target = LayeredTable(
        records.sparkSession,
        table,
        select_valid_prices(records).schema,
        keys,
        precedence,
    )
    run.for_each_batch(
        records.select(
            *keys, "collected_on", "sale_price", "station", "brand", "loaded_at"
        ),
        upsert_batch,
    )
    return target.read()


def keep_distinct_observations(
    records: DataFrame, table: str, run: StreamRunner
) -> DataFrame:
    """Append each distinct observation once, regardless of how often or how late it is redelivered.

    Streaming state that never expires would duplicate the table, so each batch is instead deduplicated against the
    table's affected month partitions. This also makes batch replays idempotent.
    """
    observations = with_date(clean_price_records(records)).select(*OBSERVATION_KEYS)
    partitioning = partition_by_month("collected_date")
    outlet_keys = ["tax_id", "station", "city"]
    target = KeyedTable(
        records.sparkSession,
        table,
        observations.schema,
        OBSERVATION_KEYS,
        partitioning,
        together=outlet_keys,
    )
    run.for_each_batch(
        observations, lambda batch, _batch_no: target.insert_unseen(batch)
    )
    return target.read()
