"""Helpers for building small test inputs and comparing results."""

import io
import math
import os
import zipfile
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.layout import FIELDS, HEADERS

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us")
SCHEMAS = {
    "price_rows": pa.schema(
        {"source_file": TEXT, **dict.fromkeys(FIELDS, TEXT), "loaded_at": TIME}
    ),
    "uploads": pa.schema({"upload_id": NUMBER, "file_name": TEXT, "uploaded_at": TIME}),
    "upload_lines": pa.schema(
        {"upload_id": NUMBER, "line_no": NUMBER, "line_text": TEXT}
    ),
    "catalog_pages": pa.schema(
        {
            "page_id": NUMBER,
            "url": TEXT,
            "fetched_at": TIME,
            "folder": TEXT,
            "html": TEXT,
        }
    ),
    "downloads": pa.schema(
        {
            "download_id": NUMBER,
            "url": TEXT,
            "file_name": TEXT,
            "modified_at": TIME,
            "payload": pa.binary(),
        }
    ),
    "landing_files": pa.schema(
        {"file_path": TEXT, "modified_at": TIME, "size_bytes": NUMBER}
    ),
}
HEADER = ";".join(
    HEADERS.get(name, f"c{position}") for position, name in enumerate(FIELDS)
)
BASE_TIMESTAMP = datetime(2026, 1, 1, 12)


def make_record(sale_price="5,00", **overrides):
    """Build a raw price record, defaulting to a diesel price in SP."""
    defaults = {
        "source_file": "a.csv",
        "state": "SP",
        "product": "DIESEL",
        "collected_on": "01/01/2024",
    }
    return {
        **defaults,
        "sale_price": sale_price,
        "loaded_at": BASE_TIMESTAMP,
        **overrides,
    }


def make_csv_line(sale_price="5,00", **overrides):
    """Build a record with ``make_record`` and format it as a line of a price CSV file."""
    record = make_record(sale_price, **overrides)
    return ";".join(record.get(name) or "" for name in FIELDS)


def csv_bytes(*lines, header=HEADER, end="\n"):
    return "".join(line + end for line in (header, *lines)).encode()


def zip_bytes(*members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_catalog_entry(title, url=None):
    """Build the HTML for a catalog entry, with a download button if ``url`` is given."""
    button = (
        f'<button id="btnDownloadUrl" data-url="{url}">Baixar</button>' if url else ""
    )
    return f"<section><h4>{title}</h4><div>{button}</div></section>"


def create_arrow_table(table_name, rows):
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dicts or tuples using the schema of the given input table."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_part_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_part_file(folder, table_name, rows):
    """Append rows to a table in ``folder`` as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_files(folder, files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def read_csv_files(folder):
    """Return the bytes of every CSV file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*.csv")
    }


def get_folder_size(folder):
    """Return the total size in bytes of the files under ``folder``. Spark may delete some during the scan."""
    total_bytes = 0
    for parent, _, names in os.walk(folder):
        with suppress(FileNotFoundError):
            total_bytes += sum(Path(parent, name).stat().st_size for name in names)
    return total_bytes


def list_part_files(folder):
    return set(folder.rglob("part-*"))


def stop(*_args, **_kwargs):
    """Simulate a job interruption when patched in for one of its steps."""
    raise ConnectionError("stopped")


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(statement).to_arrow_table()


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan. After an action, this is the final plan chosen by adaptive query execution."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list of tuples to a sorted list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row):
    non_float_key = [
        (0,) if value is None else (1, 0 if isinstance(value, float) else value)
        for value in row
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that two results match, ignoring row order. Doubles use a 1e-9 tolerance; other values must be equal."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
