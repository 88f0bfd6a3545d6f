"""Export prices as CSV files for tools that expect the portal's format."""

from pyspark.sql import DataFrame

from forecourt.layout import FIELDS, HEADERS, PRICE_COLUMNS
from forecourt.sinks.writers import overwrite_output
from forecourt.sources.folders import read_uniform_csv
from forecourt.sources.prices import clean_price_records


def export_price_files(records: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with CSV files of the records with a parseable price, and return the prices read back.

    Every file has a valid header and one record per line; line breaks within fields are replaced with spaces. Prices
    are written with a decimal point so that both reports can parse all of them.
    """
    prices = clean_price_records(records)
    formatted = prices.withColumn(
        "sale_price", prices["price"].cast("string")
    ).selectExpr(
        *[
            rf"replace(replace({name}, '\r', ' '), '\n', ' ') AS `{HEADERS.get(name, name)}`"
            for name in FIELDS
        ]
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    overwrite_output(
        formatted,
        folder,
        lambda writer, path: writer.csv(
            path, sep=";", header=True, escape='"', **whitespace_options
        ),
    )
    return clean_price_records(read_uniform_csv(records.sparkSession, folder)).select(
        *PRICE_COLUMNS
    )
