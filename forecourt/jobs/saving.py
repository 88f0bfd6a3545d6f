"""Save downloaded CSV files under unique names.

Name reservations are persisted before any file is written. A restarted run therefore reuses the same names, regardless
of the current folder contents, and writes only the missing files.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    struct,
)

from forecourt.locations import Location
from forecourt.operators.joins import Lookup
from forecourt.operators.naming import assign_unique_file_names
from forecourt.operators.per_file import map_files
from forecourt.operators.ranking import first_row_per_group
from forecourt.operators.sequences import add_row_number
from forecourt.sinks.files import (
    resolve_folder_under_root,
    sanitize_file_name,
    save_new_file,
)
from forecourt.sinks.writers import appending
from forecourt.sources.archives import get_csv_members
from forecourt.sources.tables import read_table_or_empty
from forecourt.workspace import materialize, materialize_with_metric

# A download that needs more copies than this is split across multiple tasks.
COPIES_PER_TASK = 64


def save_under_free_names(
    files: DataFrame,
    key: Sequence[str],
    downloads: DataFrame,
    root: Location,
    names_table: str,
    excluded_names: DataFrame | None = None,
) -> DataFrame:
    """Save each file to its ``folder`` under ``root``, using the first available name derived from its ``slug``.

    Names are assigned in ``key`` order; the key must include ``download_id`` and ``file_no``. A name is available
    unless it exists in the target folder, is reserved in ``names_table``, or is listed in ``excluded_names``. If
    another writer takes it first, the file is retried with the next available name. Returns the ``key`` columns,
    ``file_name`` and ``path`` relative to ``root``. The path differs from the folder and name if they had to be
    sanitized for the file system.
    """
    spark = files.sparkSession
    requests = files.select(*key, "folder", "slug")
    schema = requests.selectExpr(
        *key, "folder", "1 AS attempt", "slug AS file_name"
    ).schema
    reservations = read_table_or_empty(spark, names_table, schema)
    pending = requests.join(reservations, list(key), "left_anti").withColumn(
        "attempt", lit(1)
    )
    while True:
        used_names = reservations.select("folder", "file_name").union(
            _list_existing_file_names(pending, root)
        )
        used_names = (
            used_names
            if excluded_names is None
            else used_names.unionByName(excluded_names)
        )
        appending(
            assign_unique_file_names(pending, used_names, key).drop("slug")
        ).parquet(names_table)

        reservations = read_table_or_empty(spark, names_table, schema)
        named_files = requests.join(
            first_row_per_group(reservations, key, [desc("attempt")]).drop("folder"),
            list(key),
        )
        results, n_conflicts = materialize_with_metric(
            _save(named_files, downloads, root), count_if(isnull("path"))
        )
        if not n_conflicts:
            return results.select(*key, "file_name", "path")
        pending = results.filter("path IS NULL").selectExpr(
            *requests.columns, "attempt + 1 AS attempt"
        )


def _list_existing_file_names(files: DataFrame, root: Location) -> DataFrame:
    def list_names(folder: str) -> Iterator[dict]:
        return (
            {"folder": folder, "file_name": entry.base_name}
            for entry in resolve_folder_under_root(root, folder).scan()
        )

    folders = (
        files.select("folder")
        .distinct()
        .repartition(files.sparkSession.sparkContext.defaultParallelism)
    )
    return materialize(
        map_files(folders, list_names, "folder string, file_name string")
    )


def _save(files: DataFrame, downloads: DataFrame, root: Location) -> DataFrame:
    """Save each file and add its ``path``, which is null if the target already exists with different content.

    Files are written as a side effect of evaluating the result. As long as the names are small enough to broadcast,
    payloads are saved by the tasks that read them. Only copies beyond ``COPIES_PER_TASK`` are shuffled to other tasks.
    """

    def save_members(
        wanted: list[dict], file_name: str, payload: bytes
    ) -> Iterator[dict]:
        members = get_csv_members(file_name, payload, verify=False)
        for file in wanted:
            target = resolve_folder_under_root(
                root, file["folder"]
            ) / sanitize_file_name(file["file_name"])
            is_saved = save_new_file(target, members[file["file_no"] - 1].open)
            yield {
                **file,
                "path": target.path.removeprefix(f"{root.path}/") if is_saved else None,
            }

    copies = add_row_number(
        files, ["download_id", "file_no"], ["folder", "file_name"], "copy_no"
    )
    by_shard = copies.groupBy(
        "download_id", expr(f"(copy_no - 1) DIV {COPIES_PER_TASK} AS share")
    )
    shards = Lookup(
        by_shard.agg(collect_list(struct(*files.columns)).alias("wanted")),
        last_share=F.max("share"),
    )
    writes = shards.join_unsalted(
        downloads.select("download_id", "file_name", "payload"), ["download_id"]
    )
    if shards.measured["last_share"]:
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        writes = writes.filter("share = 0").union(
            writes.filter("share > 0").repartition(parallelism, "download_id", "share")
        )
    schema = ", ".join([*map(" ".join, files.dtypes), "path string"])
    return map_files(
        writes.select("wanted", "file_name", "payload"), save_members, schema
    )
