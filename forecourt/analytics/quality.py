"""Data quality checks for issues in the raw records that would silently distort results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    struct,
    xxhash64,
)

from forecourt.functions import exact
from forecourt.functions.calendar import month_start
from forecourt.functions.text import is_padded, slug
from forecourt.layout import FIELDS, NAME_COLUMNS
from forecourt.operators.joins import Lookup, join_lookup
from forecourt.operators.quantiles import (
    QUARTILES,
    summarize_histogram,
    build_price_histogram,
)
from forecourt.operators.spreading import choose_task_count
from forecourt.sources.prices import empty_to_null, with_standard_and_dot_prices
from forecourt.sources.tables import literal_table
from forecourt.workspace import materialize

OUTLIER_IQR_MULTIPLIER = 3


def _value_counts(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each ``column_name`` and raw ``value``, covering all columns in a single scan."""
    unpivoted = records.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each raw field for missing values, padding, cardinality and skew.

    Nulls and empty strings are counted separately and excluded from the other metrics.
    """
    value_counts = _value_counts(records, FIELDS).withColumns(
        {"filled": expr("nullif(value, '')"), "is_padded": is_padded(col("value"))}
    )
    profile = value_counts.groupBy("column_name").agg(
        expr("sum(n_rows) FILTER (WHERE value IS NULL) AS n_null"),
        expr("sum(n_rows) FILTER (WHERE value = '') AS n_empty"),
        expr("sum(n_rows) FILTER (WHERE is_padded) AS n_padded"),
        expr("count(filled) AS n_distinct"),
        expr("max(length(filled)) AS max_length"),
        expr("min(struct(-n_rows, filled)) FILTER (WHERE filled IS NOT NULL)")[
            "filled"
        ].alias("top_value"),
        expr("max(n_rows) FILTER (WHERE filled IS NOT NULL) AS top_count"),
    )
    full_profile = literal_table(records.sparkSession, column_name=FIELDS).join(
        profile, "column_name", "left"
    )
    return full_profile.fillna(
        0, ["n_null", "n_empty", "n_padded", "n_distinct", "top_count"]
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Map name variants that differ only in case, accents, spacing or punctuation to the most frequent spelling."""
    keys = ["column_name", "slug"]
    counts = _value_counts(records, NAME_COLUMNS).withColumnRenamed("value", "spelling")
    spellings = materialize(counts.withColumn("slug", slug(col("spelling")))).filter(
        "slug <> ''"
    )
    canonical = (
        spellings.groupBy(*keys)
        .agg(
            expr("min(struct(-n_rows, spelling)).spelling AS usual_spelling"),
            count("*").alias("n_spellings"),
        )
        .filter("n_spellings > 1")
    )
    return join_lookup(spellings, canonical, keys).select(
        "column_name", "spelling", "slug", "n_rows", "usual_spelling"
    )


def normalize_spellings(df: DataFrame, records: DataFrame) -> DataFrame:
    """Replace each name in ``df`` with its canonical (most frequent) spelling in the raw ``records``.

    Most columns have few variants, so their lookups are broadcast. All remaining columns share a single join.
    """
    corrections = Lookup(
        find_spelling_variants(records)
        .filter("spelling <> usual_spelling")
        .drop("slug", "n_rows")
    )
    lookups_by_column = {
        column: Lookup(
            corrections.rows.filter(f"column_name = '{column}'").selectExpr(
                f"spelling AS {column}", f"usual_spelling AS usual_{column}"
            )
        )
        for column in NAME_COLUMNS
    }
    joined = df
    if non_broadcast_columns := [
        column
        for column, lookup in lookups_by_column.items()
        if not lookup.fits_broadcast
    ]:
        joined = join_lookup(
            df,
            _build_spelling_lookup(records, non_broadcast_columns, corrections),
            non_broadcast_columns,
            "left",
        )
    for column, lookup in lookups_by_column.items():
        if column not in non_broadcast_columns:
            joined = lookup.join(joined, [column], "left")
    return joined.withColumns(
        {column: coalesce(f"usual_{column}", column) for column in NAME_COLUMNS}
    ).select(*df.columns)


def _build_spelling_lookup(
    records: DataFrame, columns: list[str], corrections: Lookup
) -> DataFrame:
    """Map value combinations of ``columns`` that need correction to their canonical spellings in ``usual_<column>``."""
    combinations = materialize(empty_to_null(records).select(*columns).distinct())
    unpivoted = combinations.withColumn("names", struct(*columns)).unpivot(
        ["names"], columns, "column_name", "spelling"
    )
    canonical_exprs = [
        f"max(usual_spelling) FILTER (WHERE column_name = '{column}') AS usual_{column}"
        for column in columns
    ]
    replacements = (
        corrections.join(unpivoted, ["column_name", "spelling"])
        .groupBy("names")
        .agg(*map(expr, canonical_exprs))
    )
    return replacements.select("*", "names.*").drop("names")


def compare_price_readings(records: DataFrame) -> DataFrame:
    """Compare the standard and dot-decimal parsers by valid price count and mean price, per file and product."""
    return (
        with_standard_and_dot_prices(records)
        .groupBy("source_file", "product")
        .agg(
            expr(
                "count_if(standard_price IS NOT NULL AND dot_price IS NOT NULL) AS n_both"
            ),
            expr(
                "count_if(standard_price IS NOT NULL AND dot_price IS NULL) AS n_only_standard"
            ),
            expr(
                "count_if(standard_price IS NULL AND dot_price IS NOT NULL) AS n_only_dot"
            ),
            expr("count_if(standard_price IS NULL AND dot_price IS NULL) AS n_neither"),
            exact.mean_of("standard_price").alias("mean_standard"),
            exact.mean_of("dot_price").alias("mean_dot"),
        )
    )


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Flag files that contain the same records as an earlier file, with the same counts, in any order.

    A file's fingerprint is its row count and the sums of two independent 64-bit record hashes. The sums ignore order
    but count duplicates, and they are partially aggregated map-side, so individual records are never shuffled.
    """
    hashes = _record_hashes()
    fingerprint_columns = ["n_rows", *hashes]
    fingerprints = materialize(
        records.groupBy("source_file").agg(
            count("*").alias("n_rows"),
            F.min("loaded_at").alias("loaded_at"),
            *[
                F.sum(hash_expr.cast("decimal(28,0)")).alias(column)
                for column, hash_expr in hashes.items()
            ],
        )
    )
    return join_lookup(
        fingerprints,
        _find_first_file_for_duplicates(fingerprints, fingerprint_columns),
        fingerprint_columns,
        "left",
    ).selectExpr(
        "source_file",
        "n_rows",
        "coalesce(first_file, source_file) AS original_file",
        "coalesce(first_file <> source_file, false) AS is_repeat",
    )


def overlapping_files(records: DataFrame) -> DataFrame:
    """Find files that overlap earlier files, such as a half-year file that repeats its monthly files.

    ``n_shared`` counts how many of a file's ``n_rows`` first appeared in ``earlier_file``. Each record is attributed
    only to its first file, avoiding a quadratic number of file pairs. Record hashes are shuffled once, and duplicates
    within a file are aggregated right after the shuffle, so the window sorts only one row per record and file.
    """
    hashes = _record_hashes()
    file_row_counts = Lookup(
        records.groupBy("source_file").agg(count("*").alias("n_rows")),
        n_rows=F.sum("n_rows"),
    )
    hash_counts = (
        records.withColumns(hashes)
        .repartition(
            choose_task_count(records.sparkSession, file_row_counts.measured["n_rows"]),
            *hashes,
        )
        .groupBy(*hashes, "source_file")
        .agg(count("*").alias("n_rows"), F.min("loaded_at").alias("loaded_at"))
    )
    running_window = (
        Window.partitionBy(*hashes)
        .orderBy("loaded_at", "source_file")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    overlaps = (
        hash_counts.withColumn(
            "earlier_file", first("source_file").over(running_window)
        )
        .filter("earlier_file <> source_file")
        .groupBy("source_file", "earlier_file")
        .agg(F.sum("n_rows").alias("n_shared"))
    )
    return file_row_counts.join(materialize(overlaps), ["source_file"])


def _record_hashes() -> dict[str, Column]:
    """Return two 64-bit hashes of a record's raw fields. Spark's hash skips nulls, so a null bitmask is included."""
    null_mask = expr(
        " + ".join(
            f"IF({column} IS NULL, {1 << i}, 0)" for i, column in enumerate(FIELDS)
        )
    )
    return {f"hash_{seed}": xxhash64(lit(seed), null_mask, *FIELDS) for seed in (1, 2)}


def _find_first_file_for_duplicates(
    fingerprints: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``first_file``, by load time and then name, for each group of files with duplicate ``keys``."""
    file_groups = fingerprints.groupBy(*keys).agg(
        expr("min(struct(loaded_at, source_file)).source_file AS first_file"),
        expr("count(*) AS n_files"),
    )
    return file_groups.filter("n_files > 1").drop("n_files")


def find_price_outliers(dated_prices: DataFrame) -> DataFrame:
    """Find prices more than three interquartile ranges outside the quartiles of their state, product and month."""
    columns = [
        "source_file",
        "state",
        "city",
        "station",
        "product",
        "collected_date",
        "price",
    ]
    outliers = flag_outliers(dated_prices.select(*columns)).filter("is_outlier")
    return outliers.select(*columns, *[col(name).cast("double") for name in QUARTILES])


def flag_outliers(dated_prices: DataFrame) -> DataFrame:
    """Add the lower and upper quartiles for each row's state, product and month, plus an ``is_outlier`` flag."""
    keys = ["state", "product", "month_start"]
    with_month = dated_prices.select("*", month_start())
    quartiles = summarize_histogram(
        build_price_histogram(with_month, keys), keys, QUARTILES
    ).select(*keys, *[col(name).cast("decimal(14,6)") for name in QUARTILES])
    scaled_iqr = f"{OUTLIER_IQR_MULTIPLIER} * (upper_quartile - lower_quartile)"
    bounds = quartiles.selectExpr(
        "*",
        f"lower_quartile - {scaled_iqr} AS low",
        f"upper_quartile + {scaled_iqr} AS high",
    )
    with_bounds = join_lookup(with_month, bounds, keys)
    return with_bounds.selectExpr(
        *dated_prices.columns, *QUARTILES, "price < low OR price > high AS is_outlier"
    )
