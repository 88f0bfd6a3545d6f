"""Publish results as text: the diesel mean, the two national reports and the state reports."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics.questions import SP_DIESEL, mean_price
from forecourt.functions.parsing import parse_price_dot_only
from forecourt.jobs.loading import REJECTED_FILES_TABLE, report_rejected_files
from forecourt.locations import Location
from forecourt.reports import layouts
from forecourt.reports.figures import (
    DETAILED_RULES,
    STATE_SECTIONS,
    build_figure_table,
    compute_report_figures,
)
from forecourt.reports.layouts import LINE_ORDER
from forecourt.sinks.files import copy_csv_files
from forecourt.sinks.text import (
    merge_part_files,
    write_text_by_key,
    write_text_file,
    write_text_folder,
)
from forecourt.sinks.writers import overwrite_output
from forecourt.sources.csv_files import (
    CsvFiles,
    parse_prices_by_header,
    parse_records_by_position,
)
from forecourt.sources.folders import CsvFolder

RESULT_FOLDER = "diesel_mean"
RESULT_FILE = "resultado.txt"
REJECTED_SUFFIX = ".refused"


def publish_diesel_mean(prices: DataFrame, output: str) -> DataFrame:
    """Write the count and mean of SP diesel prices as tab-separated text, and return the result read back.

    The result folder is overwritten and marked ``_SUCCESS`` before its part files are merged into a single file.
    """
    spark = prices.sparkSession
    result_folder = f"{output}/{RESULT_FOLDER}"
    result_file = f"{output}/{RESULT_FILE}"
    result = mean_price(prices)
    overwrite_output(
        result, result_folder, lambda writer, path: writer.csv(path, sep="\t")
    )
    merge_part_files(spark, result_folder, result_file)
    return spark.read.csv(
        Location.of(spark, result_file).literal_glob, schema=result.schema, sep="\t"
    )


def publish_diesel_mean_of_files(source: CsvFiles, output: str) -> DataFrame:
    """Run ``publish_diesel_mean`` directly on price files. At least one file is required.

    Files that are empty or lack a valid header are listed in ``<output>/_refused/files``.
    """
    source.require_any()
    report_rejected_files(source, f"{output}/{REJECTED_FILES_TABLE}")
    return publish_diesel_mean(
        parse_prices_by_header(
            source, mentioning=[*SP_DIESEL.products, SP_DIESEL.state]
        ),
        output,
    )


def put_and_publish_diesel_mean(
    spark: SparkSession, source_folder: str, input_folder: str, output: str
) -> DataFrame:
    """Copy CSV files into ``input_folder``, overwriting same-named files, and publish the mean over all its files."""
    copy_csv_files(spark, source_folder, input_folder)
    return publish_diesel_mean_of_files(CsvFolder(spark, input_folder), output)


def publish_compact_report(
    source: CsvFiles, folder: str, replace: bool = False
) -> DataFrame:
    """Parse files by column position, write the compact report as one text file in ``folder``, and return its figures.

    If the folder exists and ``replace`` is false, raise ``FileExistsError`` without modifying it.
    """
    if not replace and Location.of(source.spark, folder).exists():
        raise FileExistsError(f"{folder} exists already.")
    figures = compute_report_figures(
        parse_records_by_position(source).filter("price IS NOT NULL")
    )
    write_text_folder(
        layouts.render_compact_document(layouts.render_compact_lines(figures)),
        LINE_ORDER,
        folder,
        replace,
    )
    return build_figure_table(figures)


def publish_detailed_report(source: CsvFiles, path: str) -> DataFrame:
    """Parse files by header, overwrite the file at ``path`` with the detailed report, and return its figures.

    This report uses its own rules; notably, it drops all prices written with a decimal comma. Files that are empty or
    lack a valid header are listed in the table ``<path>.refused``, which is not created until a file is rejected.
    """
    rejection_report = Location.of(source.spark, path + REJECTED_SUFFIX)
    if source.totals()["n_refused"] or rejection_report.exists():
        report_rejected_files(source, rejection_report.uri)
    figures = compute_report_figures(
        parse_prices_by_header(source, parse_price_dot_only), DETAILED_RULES
    )
    write_text_file(
        layouts.render_detailed_document(layouts.render_detailed_lines(figures)),
        LINE_ORDER,
        path,
    )
    return build_figure_table(figures)


def publish_compact_text(prices: DataFrame, path: str) -> DataFrame:
    """Write a price table's exact results in the compact layout, and return the report lines without headings."""
    lines = layouts.render_compact_lines(compute_report_figures(prices))
    write_text_file(layouts.render_compact_document(lines), LINE_ORDER, path)
    return lines


def publish_detailed_text(prices: DataFrame, path: str) -> DataFrame:
    """Write a price table's exact results in the detailed layout, and return the report lines without headings."""
    lines = layouts.render_detailed_lines(compute_report_figures(prices))
    write_text_file(layouts.render_detailed_document(lines), LINE_ORDER, path)
    return lines


def publish_state_reports(prices: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with one text report per state, and return the report lines."""
    figures = compute_report_figures(
        prices.filter("state IS NOT NULL"), sections=STATE_SECTIONS, by=["state"]
    )
    lines = layouts.render_state_lines(figures)
    write_text_by_key(lines, "state", ["line_no"], folder)
    return lines
