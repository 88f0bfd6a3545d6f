"""Daily snapshots of the national report figures, as of the end of each load day.

Each upload is read and aggregated once, along with the interval of load days during which it was current. An entry's
figures change only at interval boundaries, so they are computed there and forward-filled over the days in between.
Window partition sizes are bounded by the number of load days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, when

from forecourt.analytics.questions import SP_DIESEL
from forecourt.functions import exact
from forecourt.functions.paths import CSV
from forecourt.operators.joins import Lookup
from forecourt.operators.sequences import add_row_number
from forecourt.reports.figures import (
    BRANDS,
    DIESEL_MEAN,
    NATIONAL_SECTIONS,
    build_figure_table,
    compute_figures_from_summary,
    summarize_sections,
)
from forecourt.sources.csv_files import parse_valid_prices
from forecourt.sources.uploads import UploadedFiles, arrival_sort_key
from forecourt.workspace import materialize

_SECTIONS = {DIESEL_MEAN: SP_DIESEL, **NATIONAL_SECTIONS}
_ENTRY_KEYS = ["section_no", "product", "label", "counted_price"]


def answer_history(uploads: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Return the national report figures for each ``load_day``, with SP's mean diesel price as section 0.

    A load day is a day on which a CSV file was uploaded. Its figures use the file versions current at the end of the day.
    """
    csv_uploads = uploads.filter(col("file_name").endswith(CSV)).withColumn(
        "load_day", col("uploaded_at").cast("date")
    )
    days = Lookup(
        add_row_number(
            csv_uploads.select("load_day").distinct(), [], ["load_day"], "day_no"
        ),
        n_days=count("*"),
    )
    versions = _build_upload_intervals(
        days.join(csv_uploads, ["load_day"]), days.measured["n_days"]
    )
    prices = parse_valid_prices(UploadedFiles(versions, upload_lines).lines())
    by_interval = materialize(
        summarize_sections(prices, _SECTIONS, ["first_day", "end_day"])
    )

    daily_sums = _compute_daily_sums(by_interval.filter(col("section_no") != BRANDS))
    summary = daily_sums.unionByName(
        _compute_daily_maxima(by_interval.filter(col("section_no") == BRANDS)),
        allowMissingColumns=True,
    )
    figures = compute_figures_from_summary(
        summary, days.rows.select("day_no"), sections=_SECTIONS
    ).withColumns(
        {
            "label": when(col("section_no") == DIESEL_MEAN, SP_DIESEL.state).otherwise(
                col("label")
            ),
            "is_missing": col("is_missing") & (col("section_no") != DIESEL_MEAN),
        }
    )
    return build_figure_table(days.join(figures, ["day_no"]), by=["load_day"])


def _build_upload_intervals(uploads: DataFrame, n_days: int) -> DataFrame:
    """Return the latest upload per file and day, with its validity interval ``[first_day, end_day)``."""
    latest_per_day = uploads.groupBy("file_name", col("day_no").alias("first_day")).agg(
        F.max(arrival_sort_key()).alias("upload")
    )
    end_day = lead("first_day", 1, n_days + 1).over(
        Window.partitionBy("file_name").orderBy("first_day")
    )
    return latest_per_day.select(
        "file_name", "upload.*", "first_day", end_day.alias("end_day")
    )


def _compute_daily_sums(by_interval: DataFrame) -> DataFrame:
    deltas = by_interval.selectExpr(
        *_ENTRY_KEYS,
        "stack(2, first_day, n, total, end_day, -n, -total) AS (first_day, n, total)"
    )
    daily_deltas = deltas.groupBy(*_ENTRY_KEYS, "first_day").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    window = Window.partitionBy(*_ENTRY_KEYS).orderBy("first_day")
    running_totals = daily_deltas.withColumns(
        {
            "n": F.sum("n").over(window),
            "total": F.sum("total").over(window).cast(exact.TOTAL_TYPE),
            "end_day": lead("first_day").over(window),
        }
    )
    return _explode_days(running_totals.filter("n > 0"))


def _compute_daily_maxima(by_interval: DataFrame) -> DataFrame:
    """Compute daily maxima from a running max per ``end_day``, since expired values cannot be subtracted from a max."""
    window = Window.partitionBy(*_ENTRY_KEYS, "end_day").orderBy("first_day")
    running_max = by_interval.withColumns(
        {
            "max_price": F.max("max_price").over(window),
            "end_day": coalesce(lead("first_day").over(window), "end_day"),
        }
    )
    return (
        _explode_days(running_max)
        .groupBy(*_ENTRY_KEYS, "day_no")
        .agg(F.max("max_price").alias("max_price"))
    )


def _explode_days(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn(
        "day_no", expr("explode(sequence(first_day, end_day - 1))")
    ).drop("first_day", "end_day")
