"""Track the portal's catalog from a stream of fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.collection.catalog import extract_headings
from forecourt.sinks.tables import LayeredTable
from forecourt.streaming.runner import StreamRunner
from forecourt.streaming.tables import upsert_stream


def maintain_resource_table(
    pages: DataFrame, table: str, runner: StreamRunner
) -> DataFrame:
    """Maintain one row per ``download_url`` ever listed, and return the table when the run ends.

    Each row holds the resource's first and last seen timestamps, its total heading count, and the ``title`` of its
    first heading in the latest fetch that lists it. Each page is processed once, and fetches may arrive out of order.
    """
    listings = extract_headings(pages, "fetched_at").filter("download_url IS NOT NULL")
    resources = listings.groupBy("download_url").agg(
        expr("max_by(title, struct(fetched_at, page_id, -heading_no)) AS title"),
        expr("min(fetched_at) AS first_seen_at"),
        expr("max(fetched_at) AS last_seen_at"),
        expr("count(*) AS n_listings"),
    )
    return upsert_stream(
        resources,
        LayeredTable(pages.sparkSession, table, resources.schema, ["download_url"]),
        runner,
    )
