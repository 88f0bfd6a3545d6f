"""Render report figures as numbered lines of text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    when,
)

from forecourt.analytics.questions import TOP_K
from forecourt.functions.display import (
    NO_BRAND,
    render_template,
    coalesce_label,
    format_two_decimals,
)
from forecourt.layout import MAIN_FUELS
from forecourt.reports.figures import (
    BRANDS,
    CITIES,
    NEIGHBORHOODS,
    STATES,
    STATIONS,
    STATS,
)
from forecourt.sources.tables import literal_table

# Section headings and per-entry line templates for both reports, in the wording their readers expect.
COMPACT_HEADINGS = {
    STATS: "1. Estatísticas por produto:",
    STATIONS: "2. Top 3 postos em SP por produto:",
    STATES: "3. Estado com maior média para:",
    BRANDS: "4. Maiores preços por bandeira em SP:",
    CITIES: "5. Municípios com maior e menor preço médio do diesel:",
    NEIGHBORHOODS: "6. Top 3 bairros em Recife:",
}
COMPACT_LINES = {
    STATS: ["{product}: Média={amount}, Mediana={median}, Desvio Padrão={stddev}"],
    STATIONS: ["Top 3 postos em SP - {new_product}:"],
    STATES: ["{product}: {label} (R${amount})"],
    BRANDS: ["{brand}: R${amount}"],
    CITIES: ["{extreme} preço: {label} (R${amount})"],
    NEIGHBORHOODS: ["Top 3 bairros em Recife - {new_product}:"],
}
DETAILED_TITLE = "=== ANÁLISE COMPLETA DE PREÇOS DE COMBUSTÍVEIS ==="
DETAILED_HEADINGS = {
    STATS: "1. ESTATÍSTICAS POR PRODUTO:",
    STATIONS: "2. TOP 3 POSTOS EM SÃO PAULO POR PRODUTO:",
    STATES: "3. ESTADOS COM MAIORES MÉDIAS:",
    BRANDS: "4. MAIORES PREÇOS POR BANDEIRA EM SÃO PAULO:",
    CITIES: "5. MUNICÍPIOS COM MAIOR E MENOR PREÇO MÉDIO DE DIESEL:",
    NEIGHBORHOODS: "6. TOP 3 BAIRROS EM RECIFE POR PRODUTO:",
}
DETAILED_LINES = {
    STATS: [
        "  {product}:",
        "    Média: R${amount}",
        "    Mediana: R${median}",
        "    Desvio Padrão: R${stddev}",
    ],
    STATIONS: ["  {new_product}:", "    {rank}. {label} - R${amount}"],
    STATES: ["  {product}: {label} - R${amount}"],
    BRANDS: ["  {brand}: R${amount}"],
    CITIES: ["  {extreme} preço: {label} - R${amount}"],
    NEIGHBORHOODS: ["  {new_product}:", "    {rank}. {label} - R${amount}"],
}
DEAREST, CHEAPEST = "Maior", "Menor"

LINE_ORDER = ("section_no", "line_no")


def render_compact_lines(figures: DataFrame) -> DataFrame:
    """Render the compact report lines without headings. Each ranking goes in the ``ranking_text`` of a single line."""
    escaped_label = regexp_replace(coalesce_label(col("label")), r"['\\]", r"\\$0")
    pair = when(
        ~col("is_missing"),
        render_template(
            "('{name}', {mean})", name=escaped_label, mean=col("amount").cast("string")
        ),
    )
    ranking_window = (
        Window.partitionBy("section_no", "product")
        .orderBy("item_no")
        .rowsBetween(0, TOP_K - 1)
    )
    ranking_text = render_template(
        "[{pairs}]", pairs=array_join(collect_list(pair).over(ranking_window), ", ")
    )
    with_rankings = figures.withColumn(
        "ranking_text",
        when(col("section_no").isin(STATIONS, NEIGHBORHOODS), ranking_text),
    )
    return _render_templates(with_rankings, COMPACT_LINES, "section_no").select(
        *LINE_ORDER, "line_text", "ranking_text"
    )


def render_detailed_lines(figures: DataFrame) -> DataFrame:
    """Render the detailed report lines without headings, indented and with numbered ranks."""
    return _render_templates(figures, DETAILED_LINES, "section_no").select(
        *LINE_ORDER, "line_text"
    )


def render_state_lines(figures: DataFrame) -> DataFrame:
    """Render a short report for each state, using the compact templates and no headings."""
    return _render_templates(figures, COMPACT_LINES, "state").select(
        "state", "line_no", "line_text"
    )


def render_compact_document(lines: DataFrame) -> DataFrame:
    """Build the full compact report from the output of ``render_compact_lines``."""
    body_lines = lines.select(
        *LINE_ORDER, concat_ws(" ", "line_text", "ranking_text").alias("line_text")
    )
    return _with_headings(body_lines, COMPACT_HEADINGS)


def render_detailed_document(lines: DataFrame) -> DataFrame:
    """Build the full detailed report from the output of ``render_detailed_lines``."""
    return _with_headings(lines, DETAILED_HEADINGS, DETAILED_TITLE)


def _render_templates(
    figures: DataFrame, templates: Mapping[int, Sequence[str]], partition_column: str
) -> DataFrame:
    """Render each entry with its section's templates, dropping lines that reference a null value."""
    is_first = col("item_no") == 1
    values = {
        "product": col("product"),
        "new_product": when(is_first, col("product")),
        "rank": when(~col("is_missing"), col("item_no").cast("string")),
        "extreme": when(is_first, DEAREST).otherwise(CHEAPEST),
        "label": coalesce_label(col("label")),
        "brand": coalesce_label(col("label"), NO_BRAND),
        **{
            name: format_two_decimals(col(f"{name}_cents"))
            for name in ("amount", "median", "stddev")
        },
    }
    rendered_lines = coalesce(
        *[
            when(
                col("section_no") == section_no,
                array(
                    *[
                        render_template(template, **values)
                        for template in section_templates
                    ]
                ),
            )
            for section_no, section_templates in templates.items()
        ]
    )
    product_order = array_position(lit(list(MAIN_FUELS)), col("product"))
    line_window = Window.partitionBy(partition_column).orderBy(
        "section_no", product_order, "product", "item_no", "offset"
    )
    lines = figures.select(
        "*", posexplode(rendered_lines).alias("offset", "line_text")
    ).filter("line_text IS NOT NULL")
    return lines.withColumn("line_no", row_number().over(line_window))


def _with_headings(
    lines: DataFrame, headings: Mapping[int, str], title: str | None = None
) -> DataFrame:
    """Add the optional title, plus a blank line and heading per section, numbered to sort before the section body."""
    heading_rows = [(0, 0, title)] if title else []
    for section, heading in headings.items():
        heading_rows += [(section, -1, ""), (section, 0, heading)]
    section_no, line_no, line_text = zip(*heading_rows)
    heading_lines = literal_table(
        lines.sparkSession, section_no=section_no, line_no=line_no, line_text=line_text
    )
    return lines.unionByName(heading_lines)
