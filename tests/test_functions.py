"""Example-based and property-based tests for column expressions."""

import random
import statistics
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.functions import display, exact, parsing, paths, text
from forecourt.operators.quantiles import build_price_histogram
from forecourt.sources.tables import literal_table
from tests import brute_force
from tests.support import HEADER

property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, values):
    df = literal_table(spark, value=pa.array(values, pa.string()))
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def assert_function_results(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, list(expected)))) == expected


@pytest.mark.parametrize(
    ("raw", "standard", "dot_only"),
    [
        ("5,49", "5.49", None),
        ("5.49", "5.49", "5.49"),
        ("R$ 5,499", "5.499", None),
        ("R$\xa05.49\t", "5.49", None),
        ("5R$.1", "5.1", "5.1"),
        ("R5", None, "5"),
        ("$5", None, "5"),
        ("6.", "6", "6"),
        (",99", "0.99", None),
        ("-1.5", "-1.5", "-1.5"),
        ("1e1", "10", "10"),
        ("-0.00005", "-0.0001", "-0.0001"),
        ("99999999.99994", "99999999.9999", "99999999.9999"),
        ("0e99", "0", "0"),
        ("1e-999999999", "0", "0"),
        (" 5.5 ", "5.5", "5.5"),
        *[
            (raw, None, None)
            for raw in (None, "", "1.234,56", "NaN", "inf", "5d", "1_0", "５")
        ],
        *[(raw, None, None) for raw in ("5 .5", "1e99", "99999999.99995")],
    ],
)
def test_price_parsers(spark, raw, standard, dot_only):
    assert evaluate(spark, parsing.parse_price, [raw]) == [
        standard and Decimal(standard)
    ]
    assert evaluate(spark, parsing.parse_price_dot_only, [raw]) == [
        dot_only and Decimal(dot_only)
    ]


def test_price_parsers_match_reference_on_random_text(spark):
    rng = random.Random(1)
    tokens = [
        *"0001559",
        *".,eE+-R$ _",
        "R$",
        "\xa0",
        "\n",
        "\x00",
        "\x1c",
        "\x85",
        "٣",
        "​",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(30_000)]
    assert evaluate(spark, parsing.parse_price, texts) == list(
        map(brute_force.price, texts)
    )
    assert evaluate(spark, parsing.parse_price_dot_only, texts) == list(
        map(brute_force.dot_price, texts)
    )


def test_parse_date(spark):
    valid = {
        "29/02/2024": date(2024, 2, 29),
        "01/01/1900": date(1900, 1, 1),
        "31/12/2099": date(2099, 12, 31),
    }
    invalid = [
        "29/02/1900",
        "31/04/2024",
        "00/01/2024",
        "01/13/2024",
        "31/12/1899",
        "01/01/2100",
        "1/1/2024",
    ]
    invalid += ["01/01/2024\n", " 01/01/2024", "０1/01/2024", "2024-01-01", "", None]
    assert_function_results(
        spark, parsing.parse_date, {**valid, **dict.fromkeys(invalid)}
    )


def test_split_plain_and_quoted_lines(spark):
    assert_function_results(
        spark, parsing.split_plain, {"": [""], 'a;"b;c";': ["a", '"b', 'c"', ""]}
    )
    assert_function_results(
        spark,
        parsing.split_quoted,
        {
            "": [""],
            ";a;;": ["", "a", "", ""],
            '"a;b";"";c;"d"': ["a;b", "", "c", "d"],
            '"$1\\";': ["$1\\", ""],
            '"say ""hi;"" now";x': ['say "hi;" now', "x"],
            '5" pipe;"open;x': ['5" pipe', '"open', "x"],
            '"' + "long;" * 50_000 + '"': ["long;" * 50_000],
        },
    )


def test_header_validation(spark):
    valid = [
        HEADER,
        HEADER + ";more",
        HEADER.replace("c4", '"x;y"'),
        HEADER.replace("Bairro", '"Bairro"'),
    ]
    invalid = [HEADER + " ", ";" + HEADER, HEADER.replace("c4;c5", '"x;y"')]
    invalid += [HEADER.upper(), HEADER.replace(";", ","), ""]
    assert_function_results(
        spark,
        parsing.is_valid_header,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_slugs(spark):
    assert_function_results(
        spark,
        text.slug,
        {
            "Combustíveis Automotivos - 1º Sem 2020": "combustiveis_automotivos_1o_sem_2020",
            "Álcool + Gasolina 01/2025": "alcool_gasolina_012025",
            "- Diesel_ 2021 -": "_diesel__2021_",
            "Straße ２０２３": "strae_2023",
            "価格": "",
            None: None,
        },
    )


@property_test_settings
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_categories=["Cn"])), min_size=30
    )
)
def test_slug_and_strip_match_reference_on_arbitrary_text(spark, texts):
    slugs = evaluate(spark, text.slug, texts)
    assert slugs == list(map(brute_force.slug, texts))
    assert evaluate(spark, text.slug, slugs) == slugs
    assert evaluate(spark, text.strip, texts) == [
        value.strip(brute_force.UNICODE_WHITESPACE) for value in texts
    ]


def test_path_components(spark):
    assert_function_results(
        spark,
        paths.folder_of,
        {"/a/b/c.csv": "/a/b", "/c": "", "c": "", "a/": "a", "é\n/😀": "é\n", "": ""},
    )
    assert_function_results(
        spark, paths.name_of, {"/a/b/c.csv": "c.csv", "c": "c", "a/": ""}
    )


def test_format_currency(spark):
    expected = {
        "5.125": "R$5.13",
        "-1.505": "R$-1.51",
        "-0.001": "R$0.00",
        "1234567.8": "R$1234567.80",
        None: "R$0.00",
    }
    assert_function_results(
        spark,
        lambda value: display.format_currency(value.cast("decimal(12,4)")),
        expected,
    )


def test_mean_sort_key_and_rounding_are_exact_for_large_groups(spark):
    n = 10**12
    groups = [
        (5 * n + 1, n),
        (5 * (n - 1) + 1, n - 1),
        (5, 1),
        (15, 3),
        (-1, 3),
        (-1, 2),
    ]
    groups += [
        (51250 * n - 1, n),
        (51250, 1),
        ((n - 1) * n - 1, n),
        (n - 1, 1),
        (-51250, 1),
    ]
    totals = [(Decimal(unscaled_total).scaleb(-4), n) for unscaled_total, n in groups]
    totals_df = spark.createDataFrame(totals, "total decimal(38,4), n bigint")
    keys, rounded_means = zip(
        *totals_df.select(exact.mean_sort_key(), exact.mean_in_cents()).collect()
    )

    means = [Fraction(*group) for group in groups]
    assert [sorted(keys).index(key) for key in keys] == [
        sorted(means).index(mean) for mean in means
    ]
    assert [str(value) for value in rounded_means[6:]] == [
        "5.12",
        "5.13",
        "100000000.00",
        "100000000.00",
        "-5.13",
    ]


@pytest.mark.parametrize(
    ("sample", "deviation"), [(False, statistics.pstdev), (True, statistics.stdev)]
)
def test_stddev_is_exact_for_half_cents_and_large_prices(spark, sample, deviation):
    groups = [
        ["5.00", "5.01"],
        ["5.01", "5.02"],
        ["4.995", "5", "5.005"],
        ["5", "5.0099"],
        ["-3.11", "-2.1", "7"],
    ]
    groups += [
        ["99999999.9999", "99999999.9998", "99999999.9998"],
        ["-99999999.9999", "99999999.9999"],
        ["6.1"] * 7,
    ]
    groups = [list(map(Decimal, group)) for group in groups]
    rows = [(i, price) for i, group in enumerate(groups) for price in group]
    prices_df = spark.createDataFrame(rows, "id int, price decimal(12,4)")
    moments_df = (
        build_price_histogram(prices_df, ["id"])
        .groupBy("id")
        .agg(*exact.weighted_moments())
        .orderBy("id")
    )
    stddev_rows = moments_df.select(
        exact.stddev(sample), exact.stddev_in_cents(sample)
    ).collect()

    for group, (stddev, rounded_stddev) in zip(groups, stddev_rows, strict=True):
        assert stddev == pytest.approx(float(deviation(group)), rel=1e-14, abs=0)
        assert rounded_stddev == deviation(group).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
