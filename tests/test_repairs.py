"""Test rejected file recovery, price curation and export. The malformed input here is synthetic."""

from collections import Counter
from decimal import Decimal
from statistics import quantiles

from forecourt.analytics.filling import fill_missing_names
from forecourt.analytics.quality import normalize_spellings
from forecourt.collection.recovery import recover_prices
from forecourt.jobs.exporting import export_price_files
from forecourt.layout import NAME_COLUMNS
from forecourt.plans import loading
from forecourt.sources.csv_files import parse_prices_by_header
from forecourt.sources.folders import CsvFolder
from forecourt.sources.prices import clean_price_records, read_records
from tests import brute_force
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_bytes,
    create_input_df,
    make_csv_line,
    get_physical_plan,
    make_record,
    write_files,
)


def test_recovers_files_with_nonstandard_layouts(spark, tmp_path, as_on_a_cluster):
    def reverse_fields(text):
        return ";".join(reversed(text.split(";")))

    line = make_csv_line("5,25", city="RECIFE", station="POSTO", brand="ALFA")
    files = {
        "valid.csv": csv_bytes(line),
        "swapped.csv": csv_bytes(
            reverse_fields(line), "", "short", header=reverse_fields(HEADER)
        ),
        "respelled.csv": csv_bytes(
            line,
            make_csv_line("x"),
            header=HEADER.upper().replace("MUNICIPIO", '" Município"'),
        ),
        "tabs.csv": csv_bytes(line).replace(b";", b"\t"),
        "headless.csv": csv_bytes(line, header=line),
        "unknown.csv": csv_bytes(line, header=HEADER.replace("Bairro", "Distrito")),
        "empty.csv": b"",
    }
    recovered = [
        ("swapped.csv", 2, "by_name"),
        ("respelled.csv", 2, "by_name"),
        ("tabs.csv", 2, "by_name"),
    ]
    recovered += [
        ("headless.csv", 1, "by_position"),
        ("headless.csv", 2, "by_position"),
    ]
    assert_same_rows(
        recover_prices(CsvFolder(spark, write_files(tmp_path, files))),
        [
            (*source, "SP", "RECIFE", "POSTO", None, "DIESEL", Decimal("5.25"), "ALFA")
            for source in recovered
        ],
    )


def test_recovers_most_lines_from_rejected_uploads(spark, larger_sample_dir):
    quarantined = loading.quarantine_bad_lines(spark, larger_sample_dir).filter(
        "reason = 'bad_header'"
    )
    rejected = {row[:2] for row in quarantined.collect()}
    recovered = [
        row[:2]
        for row in loading.recover_refused_files(spark, larger_sample_dir).collect()
    ]
    assert set(recovered) <= rejected
    assert len(set(recovered)) == len(recovered) > 0.9 * len(rejected)


def normalize_spelling(rows, column):
    counts = Counter(
        row[column] for row in rows if row[column] and brute_force.slug(row[column])
    )
    canonical_by_slug = {}
    for spelling in sorted(counts, key=lambda spelling: (-counts[spelling], spelling)):
        canonical_by_slug.setdefault(brute_force.slug(spelling), spelling)
    for row in rows:
        if row[column] in counts:
            row[column] = canonical_by_slug[brute_force.slug(row[column])]


def test_curated_prices(spark, data_dir):
    key_cols = ["tax_id", "product", "date"]
    name_cols = ["state", "city", "station", "neighborhood", "brand"]
    rows = brute_force.records(data_dir)
    for column in NAME_COLUMNS:
        normalize_spelling(rows, column)
    rows = [
        row
        for row in rows
        if row["price"] is not None and all(row[key_col] for key_col in key_cols)
    ]
    rows.sort(
        key=lambda row: [
            (row[name_col] is None, row[name_col]) for name_col in name_cols
        ]
    )
    latest_records = [
        max(
            versions,
            key=lambda row: (row["loaded_at"], row["source_file"], row["price"]),
        )
        for versions in brute_force.group_values(rows, key_cols, None).values()
    ]

    expected = []
    for group in brute_force.group_values(
        latest_records, ["state", "product", "month"], None
    ).values():
        prices = [row["price"] for row in group]
        q1, _, q3 = (
            quantiles(prices, method="inclusive") if len(prices) > 1 else prices * 3
        )
        for row in group:
            in_range = q1 - 3 * (q3 - q1) <= row["price"] <= q3 + 3 * (q3 - q1)
            expected.append(
                (
                    *[
                        row[column]
                        for column in (*key_cols, *name_cols, "price", "source_file")
                    ],
                    not in_range,
                )
            )
    assert_same_rows(loading.curate_prices(spark, data_dir), expected)


def test_spelling_normalization_joins_once_even_without_broadcast(
    spark, odd_dir, as_on_a_cluster
):
    records = read_records(spark, odd_dir)
    plan = get_physical_plan(normalize_spellings(clean_price_records(records), records))
    assert plan.count("FileScan") == plan.count("SortMergeJoin") == 1


def test_fills_missing_names_from_nearest_observation(spark):
    def make_observation(day, price=None, **fields):
        return make_record(
            price, collected_on=f"{day:02}/01/2024", **{"tax_id": "1", **fields}
        )

    records = [
        make_observation(1, city="FAR", station="FAR"),
        make_observation(8, city="EARLIER Z"),
        make_observation(8, city="EARLIER A", neighborhood=""),
        make_observation(12, city="LATER", neighborhood=" ", brand="ALFA"),
        make_observation(10, "1", city=""),
        make_observation(11, "2", station="OWN"),
        make_observation(99, "3"),
        make_observation(8, "4", tax_id=None),
        make_observation(8, tax_id=None, city="NO OUTLET"),
    ]
    filled = fill_missing_names(create_input_df(spark, "price_rows", records))
    assert_same_rows(
        filled.select("price", "city", "station", "neighborhood", "brand", "n_filled"),
        [
            (1, "EARLIER A", "OWN", " ", None, 3),
            (2, "LATER", "OWN", " ", None, 2),
            (3, None, None, None, None, 0),
            (4, None, None, None, None, 0),
        ],
    )


def test_exported_files_round_trip(spark, tmp_path):
    stations = [
        "X; Y",
        'the "best"',
        '"',
        " padded ",
        "back\\slash\\",
        "#1",
        "SÃO 😀",
        None,
    ]
    records = [
        make_record("R$ 5,5", station=station) for station in [*stations, "two\nlines"]
    ] + [make_record("x")]
    expected = [(station, Decimal("5.5")) for station in [*stations, "two lines"]]

    export_price_files(
        create_input_df(spark, "price_rows", [make_record(station="earlier")]),
        str(tmp_path),
    )
    exported = export_price_files(
        create_input_df(spark, "price_rows", records), str(tmp_path)
    )
    assert_same_rows(exported.select("station", "price"), expected)
    assert_same_rows(
        parse_prices_by_header(CsvFolder(spark, str(tmp_path))).select(
            "station", "price"
        ),
        expected,
    )
