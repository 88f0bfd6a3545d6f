"""Test report text and the published output files."""

import ast
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest

from forecourt.jobs import publishing
from forecourt.layout import MAIN_FUELS
from forecourt.plans import reports
from forecourt.sinks.text import merge_part_files
from forecourt.sources.folders import CsvFolder
from forecourt.sources.prices import clean_price_records
from tests import brute_force
from tests.support import (
    assert_same_rows,
    csv_bytes,
    create_input_df,
    make_csv_line,
    make_record,
    write_files,
)

OBSERVATIONS = [
    ("SP", "SAO PAULO", "POSTO A", "CENTRO", "GASOLINA", "4.00", "ALFA"),
    ("SP", "SAO PAULO", "POSTO B", "MOOCA", "GASOLINA", "5.00", "BETA"),
    ("SP", "CAMPINAS", "POSTO C", "CENTRO", "GASOLINA", "6.00", "BETA"),
    ("SP", "CAMPINAS", "POSTO D", "CENTRO", "GASOLINA", "R$ 9.00", "ALFA"),
    ("SP", "SAO PAULO", "POSTO A", "CENTRO", "ETANOL", "3,50", "ALFA"),
    ("SP", "SAO PAULO", "POSTO A", "CENTRO", "DIESEL", "5.00", "ALFA"),
    ("SP", "CAMPINAS", "POSTO A", "CENTRO", "DIESEL", "6", "ALFA"),
    ("SP", "SAO PAULO", "POSTO B", "MOOCA", "DIESEL", "5.504", "BETA"),
    ("SP", "CAMPINAS", "POSTO E", "CENTRO", "DIESEL", "5.50", ""),
    ("SP", "CAMPINAS", "POSTO C", "CENTRO", "OUTRO", "9.90", "BETA"),
    ("SP", "CAMPINAS", "POSTO C", "CENTRO", "DIESEL", "", "BETA"),
    ("PE", "RECIFE", "POSTO F", "PINA", "DIESEL", "6.20", "ALFA"),
    ("PE", "RECIFE", "POSTO G", "DERBY", "DIESEL", "6.20", "BETA"),
    ("PE", "RECIFE", "POSTO H", "", "DIESEL", "6.40", "BETA"),
    ("PE", "RECIFE", "POSTO I", "TORRE", "DIESEL", "6.00", "ALFA"),
    ("PE", "RECIFE", "POSTO F", "PINA", "DIESEL S10", "6.50", "ALFA"),
    ("PE", "BONITO", "POSTO J", "CENTRO", "DIESEL", "4.00", "ALFA"),
    ("MS", "BONITO", "POSTO K", "CENTRO", "DIESEL", "8.00", "BETA"),
    ("MS", "BONITO", "POSTO K", "CENTRO", "DIESEL S10", "6.25", "BETA"),
]
COMPACT_REPORT = """
1. Estatísticas por produto:
GASOLINA: Média=6.00, Mediana=5.50, Desvio Padrão=1.87
ETANOL: Média=3.50, Mediana=3.50, Desvio Padrão=0.00
DIESEL: Média=5.88, Mediana=6.00, Desvio Padrão=0.98
DIESEL S10: Média=6.38, Mediana=6.38, Desvio Padrão=0.13

2. Top 3 postos em SP por produto:
Top 3 postos em SP - GASOLINA: [('POSTO D', 9.0), ('POSTO C', 6.0), ('POSTO B', 5.0)]
Top 3 postos em SP - ETANOL: [('POSTO A', 3.5)]
Top 3 postos em SP - DIESEL: [('POSTO B', 5.504), ('POSTO A', 5.5), ('POSTO E', 5.5)]

3. Estado com maior média para:
DIESEL: MS (R$8.00)
DIESEL S10: PE (R$6.50)

4. Maiores preços por bandeira em SP:
ALFA: R$9.00
BETA: R$9.90
SEM BANDEIRA: R$5.50

5. Municípios com maior e menor preço médio do diesel:
Maior preço: RECIFE (R$6.20)
Menor preço: SAO PAULO (R$5.25)

6. Top 3 bairros em Recife:
Top 3 bairros em Recife - DIESEL: [('N/A', 6.4), ('DERBY', 6.2), ('PINA', 6.2)]
Top 3 bairros em Recife - DIESEL S10: [('PINA', 6.5)]
"""
DETAILED_REPORT = """=== ANÁLISE COMPLETA DE PREÇOS DE COMBUSTÍVEIS ===

1. ESTATÍSTICAS POR PRODUTO:
  GASOLINA:
    Média: R$6.00
    Mediana: R$5.00
    Desvio Padrão: R$2.16
  ETANOL:
    Média: R$0.00
    Mediana: R$0.00
    Desvio Padrão: R$0.00
  DIESEL:
    Média: R$5.88
    Mediana: R$6.00
    Desvio Padrão: R$1.03
  DIESEL S10:
    Média: R$6.38
    Mediana: R$6.25
    Desvio Padrão: R$0.18

2. TOP 3 POSTOS EM SÃO PAULO POR PRODUTO:
  GASOLINA:
    1. POSTO D - R$9.00
    2. POSTO C - R$6.00
    3. POSTO B - R$5.00
  ETANOL:
  DIESEL:
    1. POSTO A - R$5.50
    2. POSTO B - R$5.50
    3. POSTO E - R$5.50

3. ESTADOS COM MAIORES MÉDIAS:
  DIESEL: MS - R$8.00
  DIESEL S10: PE - R$6.50

4. MAIORES PREÇOS POR BANDEIRA EM SÃO PAULO:
  ALFA: R$9.00
  BETA: R$9.90

5. MUNICÍPIOS COM MAIOR E MENOR PREÇO MÉDIO DE DIESEL:
  Maior preço: RECIFE - R$6.20
  Menor preço: SAO PAULO - R$5.25

6. TOP 3 BAIRROS EM RECIFE POR PRODUTO:
  DIESEL:
    1. N/A - R$6.40
    2. DERBY - R$6.20
    3. PINA - R$6.20
  DIESEL S10:
    1. PINA - R$6.50
"""


@pytest.fixture
def files(spark, tmp_path):
    columns = (
        "state",
        "city",
        "station",
        "neighborhood",
        "product",
        "sale_price",
        "brand",
    )
    lines = [make_csv_line(**dict(zip(columns, values))) for values in OBSERVATIONS]
    contents = {"a.csv": csv_bytes(*lines[:11]), "b.csv": csv_bytes(*lines[11:])}
    return CsvFolder(spark, write_files(tmp_path / "in", contents))


def read_single_part_file(folder):
    (part_file,) = folder.glob("part-*")
    return part_file.read_text("utf-8")


def test_compact_report_does_not_overwrite_existing_output(files, tmp_path):
    publishing.publish_compact_report(files, str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        publishing.publish_compact_report(files, str(tmp_path / "out"))
    assert read_single_part_file(tmp_path / "out") == COMPACT_REPORT


def test_detailed_report_overwrites_existing_output(spark, files, tmp_path):
    report_path = tmp_path / "out/report.txt"
    empty_input = CsvFolder(
        spark, write_files(tmp_path / "none", {"a.csv": csv_bytes()})
    )
    publishing.publish_detailed_report(empty_input, str(report_path))
    assert "  DIESEL S10: N/A - R$0.00\n" in report_path.read_text("utf-8")
    assert "  Menor preço: N/A - R$0.00\n" in report_path.read_text("utf-8")

    publishing.publish_detailed_report(files, str(report_path))
    assert report_path.read_text("utf-8") == DETAILED_REPORT
    assert list(report_path.parent.iterdir()) == [report_path]


def test_diesel_mean_reflects_replaced_input_files(spark, tmp_path):
    def publish(folder, files):
        source = write_files(tmp_path / folder, files)
        publishing.put_and_publish_diesel_mean(
            spark, source, str(tmp_path / "input"), str(tmp_path / "out")
        )
        return (tmp_path / "out/resultado.txt").read_text()

    assert (
        publish(
            "first",
            {
                "a.csv": csv_bytes(make_csv_line("4")),
                "b.csv": csv_bytes(make_csv_line("5")),
            },
        )
        == "2\t4.5\n"
    )
    assert (
        publish(
            "second",
            {
                "b.csv": csv_bytes(
                    make_csv_line("7"), make_csv_line("9", product="DIESEL S10")
                )
            },
        )
        == "2\t5.5\n"
    )
    assert (tmp_path / "out/diesel_mean/_SUCCESS").exists()


def test_merge_part_files_requires_success_marker(spark, tmp_path):
    folder = write_files(
        tmp_path / "result", {"part-00001": b"b\n", "part-00000": b"a\n"}
    )
    with pytest.raises(FileNotFoundError):
        merge_part_files(spark, folder, str(tmp_path / "joined"))

    write_files(tmp_path / "result", {"_SUCCESS": b""})
    merge_part_files(spark, folder, str(tmp_path / "joined"))
    assert (tmp_path / "joined").read_bytes() == b"a\nb\n"


def test_state_reports_overwrite_all_existing_partitions(spark, tmp_path):
    def publish(*states):
        prices = clean_price_records(
            create_input_df(
                spark, "price_rows", [make_record(state=state) for state in states]
            )
        )
        return publishing.publish_state_reports(prices, str(tmp_path))

    publish("RJ")
    lines = (
        publish("SP", "sp", "../" + "é" * 300)
        .filter("state = 'SP'")
        .orderBy("line_no")
        .collect()
    )
    assert (
        len(list(tmp_path.glob("state=*/part-*"))) == 3
        and not (tmp_path / "state=RJ").exists()
    )
    assert read_single_part_file(tmp_path / "state=SP").splitlines() == [
        row.line_text for row in lines
    ]


def format_amount(amount):
    return str(amount.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0)


def filter_rows(rows, **filters):
    return [row for row in rows if filters.items() <= row.items()]


def compute_price_stats(rows, product):
    prices = [row["price"] for row in filter_rows(rows, product=product)] or [
        Decimal(0)
    ]
    return [
        format_amount(stat_fn(prices))
        for stat_fn in (statistics.mean, statistics.median, statistics.pstdev)
    ]


def rank_by_mean_price(rows, group_col, k, sign=-1, **filters):
    groups = brute_force.group_values(filter_rows(rows, **filters), [group_col])
    means = [(name, statistics.mean(prices)) for (name,), prices in groups.items()]
    means.sort(key=lambda entry: (sign * entry[1], entry[0] is None, entry[0]))
    return [(name or "N/A", mean) for name, mean in means[:k]]


def get_top_ranked(rows, group_col, sign=-1, product="DIESEL"):
    ((name, mean),) = rank_by_mean_price(rows, group_col, 1, sign, product=product) or [
        ("N/A", Decimal(0))
    ]
    return name, format_amount(mean)


def format_city_extremes(rows, fmt):
    return [
        fmt.format(label, *get_top_ranked(rows, "city", sign))
        for label, sign in (("Maior", -1), ("Menor", 1))
    ]


def build_compact_sections(rows, brand_rows):
    prices_by_brand = brute_force.group_values(brand_rows, ["brand"])
    sorted_brands = sorted(
        prices_by_brand.items(), key=lambda entry: (entry[0] == (None,), entry[0])
    )
    return {
        1: [
            "{}: Média={}, Mediana={}, Desvio Padrão={}".format(
                fuel, *compute_price_stats(rows, fuel)
            )
            for fuel in MAIN_FUELS
        ],
        4: [
            f"{brand or 'SEM BANDEIRA'}: R${format_amount(max(prices))}"
            for (brand,), prices in sorted_brands
        ],
        5: format_city_extremes(rows, "{} preço: {} (R${})"),
    }


def build_rankings(rows):
    return {
        2: {
            fuel: rank_by_mean_price(rows, "station", 3, product=fuel, state="SP")
            for fuel in MAIN_FUELS[:3]
        },
        6: {
            fuel: rank_by_mean_price(
                rows, "neighborhood", 3, product=fuel, city="RECIFE"
            )
            for fuel in MAIN_FUELS[2:]
        },
    }


def number_section_lines(sections):
    return [
        (key, line_no, text)
        for key, lines in sections.items()
        for line_no, text in enumerate(lines, start=1)
    ]


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_compact_report_lines(spark, any_dir):
    rows = brute_force.read_priced_records(any_dir)
    sections = build_compact_sections(rows, filter_rows(rows, state="SP")) | {
        2: [f"Top 3 postos em SP - {fuel}:" for fuel in MAIN_FUELS[:3]],
        3: [
            "{}: {} (R${})".format(fuel, *get_top_ranked(rows, "state", product=fuel))
            for fuel in MAIN_FUELS[2:]
        ],
        6: [f"Top 3 bairros em Recife - {fuel}:" for fuel in MAIN_FUELS[2:]],
    }
    lines = reports.compact_report_text(spark, any_dir).collect()
    assert_same_rows([row[:3] for row in lines], number_section_lines(sections))

    expected_rankings = {
        section_no: [
            [(name, float(mean)) for name, mean in ranking]
            for ranking in rankings_by_fuel.values()
        ]
        for section_no, rankings_by_fuel in build_rankings(rows).items()
    }
    actual_rankings = [
        (*row[:2], ast.literal_eval(row.ranking_text))
        for row in lines
        if row.ranking_text
    ]
    assert_same_rows(actual_rankings, number_section_lines(expected_rankings))


def test_detailed_report_lines(spark, any_dir):
    rows = brute_force.read_priced_records(any_dir)
    template = "  {}:\n    Média: R${}\n    Mediana: R${}\n    Desvio Padrão: R${}"
    sections = {
        1: [
            text
            for fuel in MAIN_FUELS
            for text in template.format(fuel, *compute_price_stats(rows, fuel)).split(
                "\n"
            )
        ],
        3: [
            "  {}: {} - R${}".format(fuel, *get_top_ranked(rows, "state", product=fuel))
            for fuel in MAIN_FUELS[2:]
        ],
        4: [
            "  " + text
            for text in build_compact_sections(rows, filter_rows(rows, state="SP"))[4]
        ],
        5: format_city_extremes(rows, "  {} preço: {} - R${}"),
    }
    for section_no, rankings_by_fuel in build_rankings(rows).items():
        for fuel, ranking in rankings_by_fuel.items():
            lines = [
                f"    {rank}. {name} - R${format_amount(mean)}"
                for rank, (name, mean) in enumerate(ranking, start=1)
            ]
            sections.setdefault(section_no, []).extend([f"  {fuel}:", *lines])
    assert_same_rows(
        reports.detailed_report_text(spark, any_dir), number_section_lines(sections)
    )


def test_state_report_lines(spark, any_dir):
    states = brute_force.group_values(
        brute_force.read_priced_records(any_dir), ["state"], None
    )
    expected = {
        state: sum(build_compact_sections(rows, rows).values(), [])
        for (state,), rows in states.items()
        if state
    }
    assert_same_rows(
        reports.state_reports(spark, any_dir), number_section_lines(expected)
    )
