"""Monitor the download folders and process each download as it completes."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.collection.landing import get_folder_status
from forecourt.functions.paths import CSV, ZIP
from forecourt.locations import Location
from forecourt.operators.per_file import map_files
from forecourt.sinks.files import sanitize_file_name, save_new_file
from forecourt.sinks.tables import LayeredTable
from forecourt.sources.archives import get_csv_members
from forecourt.sources.tables import read_table_or_empty
from forecourt.streaming.ingest import ingest_folder
from forecourt.streaming.runner import StreamRunner
from forecourt.streaming.tables import upsert_stream

FILES_FOLDER = "files"
LOG_TABLE = "log"
PRICE_TABLE = "prices"

_LOG_SCHEMA = "download_id bigint, status string, n_files int, total_bytes bigint"


def maintain_folder_status(
    landing_files: DataFrame, table: str, runner: StreamRunner
) -> DataFrame:
    """Maintain each folder's status (busy, ready or idle) and next file to process from a stream of file arrivals."""
    status = (
        get_folder_status(landing_files)
        .withColumn("latest_path", col("latest.file_path"))
        .drop("latest")
    )
    return upsert_stream(
        status,
        LayeredTable(status.sparkSession, table, status.schema, ["folder"]),
        runner,
    )


def unpack_downloads(
    downloads: DataFrame, output_dir: str, runner: StreamRunner
) -> DataFrame:
    """Extract CSV files from a download stream into ``<output_dir>/files``, and return the ``<output_dir>/log`` table.

    File names are prefixed with the download ID and member number, which prevents collisions and makes batch replays
    idempotent. ``status`` is ``skipped``, ``failed``, ``bad_archive`` or ``saved``, or ``name_taken`` if an unrelated
    file already exists at a target path.
    """
    spark = downloads.sparkSession
    folder = Location.of(spark, output_dir) / FILES_FOLDER
    log_path = f"{output_dir}/{LOG_TABLE}"
    folder.make_folder()

    def unpack(
        download_id: int, file_name: str, payload: bytes | None
    ) -> Iterator[dict]:
        saved_sizes = []
        if not file_name.endswith((CSV, ZIP)):
            status = "skipped"
        elif payload is None:
            status = "failed"
        elif (members := get_csv_members(file_name, payload)) is None:
            status = "bad_archive"
        else:
            for member in members:
                target_name = sanitize_file_name(
                    f"{download_id}_{member.number}_{member.name.rpartition('/')[2]}"
                )
                if save_new_file(folder / target_name, member.open):
                    saved_sizes.append(member.size)
            status = "saved" if len(saved_sizes) == len(members) else "name_taken"
        yield {
            "download_id": download_id,
            "status": status,
            "n_files": len(saved_sizes),
            "total_bytes": sum(saved_sizes),
        }

    log_entries = map_files(
        downloads.select("download_id", "file_name", "payload"), unpack, _LOG_SCHEMA
    )
    runner.write(
        spark, log_entries.writeStream.format("parquet").option("path", log_path)
    )
    return read_table_or_empty(spark, log_path, _LOG_SCHEMA)


def unpack_and_ingest(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Ingest prices from downloads added since the last run into ``<output_dir>/prices``, and return that table.

    Two streams run sequentially and share only the folder of extracted files. Files added externally are ingested too.
    """
    unpack_downloads(
        downloads, output_dir, StreamRunner(f"{output_dir}/checkpoint/unpack")
    )
    folder = f"{output_dir}/{FILES_FOLDER}"
    table = f"{output_dir}/{PRICE_TABLE}"
    return ingest_folder(
        downloads.sparkSession,
        folder,
        table,
        StreamRunner(f"{output_dir}/checkpoint/ingest"),
    )
