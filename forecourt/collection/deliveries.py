"""Data quality checks for delivered price files: upload validation, rejected lines and reload diffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from forecourt.functions.paths import CSV
from forecourt.functions.text import is_blank
from forecourt.layout import FIELDS, HEADERS
from forecourt.operators.joins import join_lookup
from forecourt.operators.sequences import pair_consecutive_versions
from forecourt.sources.csv_files import BAD_HEADER, EMPTY, CsvFiles
from forecourt.sources.prices import parse_lines
from forecourt.sources.uploads import (
    get_latest_uploads,
    aggregate_header_status,
    line_text_without_bom,
)


def validate_uploads(uploads: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Return each upload's ``status``, ``n_lines`` and count of parseable prices, excluding the first line."""
    first_line_has_price = expr(
        "min(line_no) <=> min(line_no) FILTER (WHERE price IS NOT NULL)"
    ).cast("int")
    upload_stats = (
        parse_lines(upload_lines)
        .groupBy("upload_id")
        .agg(
            aggregate_header_status().alias("header"),
            count("*").alias("n_lines"),
            (count("price") - first_line_has_price).alias("n_priced"),
        )
    )
    latest_uploads = get_latest_uploads(uploads).selectExpr(
        "upload_id", "true AS is_current"
    )
    status = (
        when(~col("file_name").endswith(CSV), "not_csv")
        .when(isnull("is_current"), "replaced")
        .otherwise(coalesce("header", lit(EMPTY)))
    )
    uploads_with_stats = uploads.join(latest_uploads, "upload_id", "left").join(
        upload_stats, "upload_id", "left"
    )
    return uploads_with_stats.select(
        "upload_id", "file_name", status.alias("status"), "n_lines", "n_priced"
    ).fillna(0)


def find_rejected_lines(source: CsvFiles) -> DataFrame:
    """Return the raw lines a load rejects, each with the first matching ``reason``. Valid headers are excluded."""
    price_text = col("sale_price")
    reason = (
        when(col("status") == BAD_HEADER, BAD_HEADER)
        .when(is_blank(col("line_text")), "blank")
        .when(col("n_fields") <= FIELDS.index("sale_price"), "short")
        .when(price_text == HEADERS["sale_price"], "repeated_header")
        .when(price_text.isNull() | is_blank(price_text), "no_price")
        .otherwise("bad_price")
    )
    lines = parse_lines(source.numbered_lines())
    rejected_lines = lines.filter(
        f"status = '{BAD_HEADER}' OR (price IS NULL AND NOT is_first)"
    )
    return rejected_lines.select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        col("stored_text").alias("line_text"),
    )


def diff_reloaded_uploads(uploads: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Return lines whose occurrence count differs between an upload and its previous version, ignoring line order."""
    csv_uploads = uploads.filter(col("file_name").endswith(CSV))
    first_lines = upload_lines.groupBy("upload_id").agg(
        F.min("line_no").alias("first_line_no")
    )
    version_pairs = pair_consecutive_versions(
        csv_uploads, "file_name", "uploaded_at", "upload_id"
    ).join(first_lines, "upload_id")
    return (
        join_lookup(upload_lines, version_pairs, ["upload_id"])
        .groupBy(
            col("later_id").alias("upload_id"),
            line_text_without_bom().alias("line_text"),
            "file_name",
            "previous_id",
        )
        .agg(
            count_if(~col("is_later")).alias("n_before"),
            count_if("is_later").alias("n_after"),
        )
        .filter("n_before <> n_after")
    )
