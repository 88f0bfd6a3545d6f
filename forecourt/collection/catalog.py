"""Parse the portal catalog from stored page snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
)

from forecourt.collection.landing import get_existing_file_names
from forecourt.functions import markup
from forecourt.functions.evaluation import evaluate_once
from forecourt.functions.text import slug
from forecourt.operators.joins import join_lookup
from forecourt.operators.naming import assign_unique_file_names
from forecourt.operators.per_file import repartition_files
from forecourt.operators.sequences import pair_consecutive_versions
from forecourt.sources.archives import (
    list_csv_members,
    get_latest_downloads,
    filter_downloads_by_id,
)
from forecourt.sources.tables import literal_table
from forecourt.workspace import materialize


@dataclass(frozen=True)
class ResourceFilter:
    """Selects resources whose title contains a keyword and a year (case- and accent-sensitive substring match)."""

    keywords: Sequence[str]
    years: Sequence[int]

    def keywords_in(self, title: Column) -> Column:
        """Return an array of the keywords found in the title."""
        return F.filter(lit(list(self.keywords)), title.contains)

    def years_in(self, title: Column) -> Column:
        """Return an array of the years found in the title."""
        return F.filter(
            lit(list(self.years)), lambda year: title.contains(year.cast("string"))
        )

    def matches(self, title: Column) -> Column:
        """Return whether the title contains at least one keyword and one year."""
        return (size(self.keywords_in(title)) > 0) & (size(self.years_in(title)) > 0)


# Default fuels and years to collect.
MOTOR_FUELS = ResourceFilter(
    ("Álcool", "Diesel", "Combustíveis Automotivos"), range(2020, 2026)
)


def extract_headings(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract one row per heading from the catalog pages.

    Returns ``page_id``, ``heading_no``, ``title``, ``has_download``, ``download_url`` and ``extra_cols``. Each
    download button is matched to the preceding heading, so duplicate titles keep their own buttons.
    """
    numbered_blocks = posexplode(markup.split_heading_blocks(col("html"))).alias(
        "heading_no", "block"
    )
    blocks = repartition_files(pages, "page_id").select(
        "page_id", *extra_cols, numbered_blocks
    )
    with_buttons = blocks.filter("heading_no > 0").withColumn(
        "button", evaluate_once(markup.extract_block_button(col("block")))
    )
    heading = struct(
        markup.extract_block_title(col("block")).alias("title"),
        (col("button") != "").alias("has_download"),
        markup.extract_button_url(col("button")).alias("download_url"),
    )
    return with_buttons.withColumn("heading", evaluate_once(heading)).select(
        "page_id", "heading_no", "heading.*", *extra_cols
    )


def get_latest_visits(pages: DataFrame) -> DataFrame:
    """Return the latest successful snapshot of each page, representing the current catalog."""
    latest_visits = (
        pages.filter("html IS NOT NULL")
        .groupBy("url")
        .agg(F.max(struct("fetched_at", "page_id")).alias("visit"))
    )
    return join_lookup(
        pages, latest_visits.select("visit.page_id"), ["page_id"], "left_semi"
    )


def select_titles(
    pages: DataFrame, selection: ResourceFilter = MOTOR_FUELS
) -> DataFrame:
    """Return every heading with a ``selected`` flag and the ``slug`` used to name its files."""
    title = col("title")
    return extract_headings(pages).select(
        "page_id",
        "heading_no",
        "title",
        selection.matches(title).alias("selected"),
        slug(title).alias("slug"),
    )


def plan_file_names(pages: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Assign each heading with a download button a ``file_name`` unique in its page's folder. Writes no files."""
    requests = extract_headings(pages, "folder").filter("has_download")
    requests = requests.select(
        "page_id", "heading_no", "folder", slug(col("title")).alias("slug")
    )
    return assign_unique_file_names(
        requests, get_existing_file_names(landing_files), ["page_id", "heading_no"]
    )


def find_catalog_changes(pages: DataFrame) -> DataFrame:
    """Find resources ``added``, ``removed`` or ``retitled`` between consecutive successful snapshots of a page."""
    fetched_pages = pages.filter("html IS NOT NULL")
    version_pairs = pair_consecutive_versions(
        fetched_pages, "url", "fetched_at", "page_id"
    ).drop("url")

    def first_title_where(condition: str) -> Column:
        return expr(f"min_by(title, heading_no) FILTER (WHERE {condition})")

    return (
        join_lookup(
            extract_headings(fetched_pages).filter("download_url IS NOT NULL"),
            version_pairs,
            ["page_id"],
        )
        .groupBy(col("later_id").alias("page_id"), "download_url", "previous_id")
        .agg(
            first_title_where("NOT is_later").alias("old_title"),
            first_title_where("is_later").alias("new_title"),
        )
        .filter("old_title IS DISTINCT FROM new_title")
        .selectExpr(
            "page_id",
            "download_url",
            "previous_id",
            "CASE WHEN old_title IS NULL THEN 'added' WHEN new_title IS NULL THEN 'removed' ELSE 'retitled' END"
            " AS change_kind",
            "old_title",
            "new_title",
        )
    )


def compute_coverage(
    pages: DataFrame, downloads: DataFrame, selection: ResourceFilter = MOTOR_FUELS
) -> DataFrame:
    """Count titles in the latest snapshots per keyword and year: total, with a download button, and fetched."""
    group_cols = ["keyword", "title_year"]
    link_counts = (
        extract_headings(get_latest_visits(pages))
        .withColumn("keyword", explode(selection.keywords_in(col("title"))))
        .withColumn("title_year", explode(selection.years_in(col("title"))))
        .groupBy(*group_cols, "has_download", "download_url")
        .agg(count("*").alias("n"))
    )
    fetched_urls = (
        downloads.filter("payload IS NOT NULL")
        .selectExpr("url AS download_url", "true AS is_fetched")
        .distinct()
    )
    counts = (
        link_counts.join(fetched_urls, "download_url", "left")
        .groupBy(*group_cols)
        .agg(
            expr("sum(n) AS n_titles"),
            expr("sum(n) FILTER (WHERE has_download) AS n_with_button"),
            expr("sum(n) FILTER (WHERE is_fetched) AS n_fetched"),
        )
    )
    keywords, years = zip(*product(selection.keywords, selection.years))
    combinations = literal_table(pages.sparkSession, keyword=keywords, title_year=years)
    return (
        combinations.withColumn("title_year", col("title_year").cast("int"))
        .join(counts, group_cols, "left")
        .fillna(0)
    )


def find_pending_downloads(
    pages: DataFrame, downloads: DataFrame, selection: ResourceFilter = MOTOR_FUELS
) -> DataFrame:
    """Find selected resources in the latest snapshots that have no CSV file yet and should be fetched on the next run.

    ``reason`` is ``never_fetched`` or the error for the latest download: ``no_download`` (the fetch failed),
    ``bad_archive`` or ``no_csv``. ``title`` is the lexicographic minimum of the resource's ``n_titles`` titles.
    """
    selected_headings = extract_headings(get_latest_visits(pages)).filter(
        selection.matches(col("title")) & isnotnull("download_url")
    )
    resources = selected_headings.groupBy("download_url").agg(
        F.min("title").alias("title"), count("*").alias("n_titles")
    )
    latest_downloads = get_latest_downloads(downloads).withColumnRenamed(
        "url", "download_url"
    )
    attempts = materialize(resources.join(latest_downloads, "download_url", "left"))

    fetched = attempts.filter("download_id IS NOT NULL")
    csv_members = list_csv_members(filter_downloads_by_id(downloads, fetched))
    failures = csv_members.filter("problem IS NOT NULL").selectExpr(
        "download_id", "problem AS reason"
    )
    never_fetched = attempts.filter("download_id IS NULL").withColumn(
        "reason", lit("never_fetched")
    )
    return never_fetched.unionByName(fetched.join(failures, "download_id")).drop(
        "download_id"
    )
