"""Collect the price files listed in the catalog, saving each under a unique name derived from its title."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt.collection.catalog import MOTOR_FUELS, ResourceFilter, extract_headings
from forecourt.collection.landing import get_existing_file_names
from forecourt.functions.text import slug
from forecourt.jobs.saving import save_under_free_names
from forecourt.locations import Location
from forecourt.operators.joins import join_lookup
from forecourt.sinks.tables import overwrite_table
from forecourt.sources.archives import (
    list_csv_members,
    get_latest_downloads,
    filter_downloads_by_id,
)
from forecourt.workspace import materialize, materialize_with_metric

NAMES_TABLE = "_collection/names"
REPORT_TABLE = "_collection/report"

_FILE_KEY = ["page_id", "heading_no", "download_id", "file_no"]

log = logging.getLogger(__name__)


def acquire(
    pages: DataFrame,
    downloads: DataFrame,
    output_root: str,
    landing_files: DataFrame | None = None,
    selection: ResourceFilter = MOTOR_FUELS,
) -> DataFrame:
    """Save each selected title's CSV files to its page's folder under ``output_root``.

    Returns a report with one row per file: ``status`` set to ``saved``, its ``saved_name`` and its actual ``path``
    under the root. A title with no files gets one row with ``file_no`` 0 and status ``no_button``, ``no_download``,
    ``bad_archive`` or ``no_csv``. Names never collide with those in the target folder or ``landing_files``, and reruns
    do not duplicate files. The report is also written under the root.
    """
    root = Location.of(pages.sparkSession, output_root)
    selected_headings = extract_headings(pages, "folder").filter(
        selection.matches(col("title"))
    )
    latest_downloads = get_latest_downloads(downloads).withColumnRenamed(
        "url", "download_url"
    )
    titles = materialize(
        join_lookup(
            selected_headings, latest_downloads, ["download_url"], "left"
        ).withColumn("slug", slug(col("title")))
    )

    csv_members = list_csv_members(filter_downloads_by_id(downloads, titles)).drop(
        "member_no", "header"
    )
    planned_files, n_failed = materialize_with_metric(
        join_lookup(titles, csv_members, ["download_id"], "left").fillna(0, "file_no"),
        expr("count_if(file_no = 0)"),
    )
    existing_names = (
        None if landing_files is None else get_existing_file_names(landing_files)
    )
    files_to_save = planned_files.filter("file_no > 0")
    saved_files = save_under_free_names(
        files_to_save,
        _FILE_KEY,
        downloads,
        root,
        (root / NAMES_TABLE).uri,
        existing_names,
    )

    report = planned_files.join(saved_files, _FILE_KEY, "left").selectExpr(
        "page_id",
        "heading_no",
        "file_no",
        "title",
        "CASE WHEN file_no > 0 THEN 'saved' WHEN NOT has_download THEN 'no_button'"
        " ELSE coalesce(problem, 'no_download') END AS status",
        "folder",
        "file_name AS saved_name",
        "size_bytes",
        "path",
    )
    if n_failed:
        log.warning(
            "%d titles gave no file; see %s", n_failed, (root / REPORT_TABLE).uri
        )
    return overwrite_table(report, (root / REPORT_TABLE).uri)
