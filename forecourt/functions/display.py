"""Format numbers and names for reports."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit

from forecourt.layout import CENTS_TYPE

# Report placeholders for a missing brand and for any other missing name.
NO_BRAND = "SEM BANDEIRA"
NO_NAME = "N/A"


def coalesce_label(name: Column, label: str = NO_NAME) -> Column:
    """Replace a null name with ``label``."""
    return coalesce(name, lit(label))


def format_two_decimals(amount: Column) -> Column:
    """Format a decimal to two places (half up), with a dot and no thousands separator. Null becomes ``0.00``."""
    return coalesce(amount.cast(CENTS_TYPE).cast("string"), lit("0.00"))


def format_currency(amount: Column) -> Column:
    """Format a decimal as currency, e.g. ``R$5.49``."""
    return concat(lit("R$"), format_two_decimals(amount))


def render_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder in the template with the matching string column."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(values[name])
    return concat(*parts)
