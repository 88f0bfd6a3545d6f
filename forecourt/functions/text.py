"""Text cleaning functions. Whitespace means Unicode whitespace, including the non-breaking space."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_replace, substr, trim, when
from pyspark.sql.types import StringType

WHITE_SPACE = r"\p{IsWhite_Space}"
ASCII_WHITE_SPACE = r"\s"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, rf"{WHITE_SPACE}++", " "))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A{WHITE_SPACE}*+\z")


def is_padded(text: Column) -> Column:
    """Return whether the text has leading or trailing whitespace."""
    return text.rlike(rf"\A{WHITE_SPACE}|{WHITE_SPACE}\z")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


@arrow_udf(StringType())
def fold(texts: pa.Array) -> pa.Array:
    """Decompose accented characters (Unicode NFKD, which Spark lacks) and lowercase ASCII letters."""
    return pc.ascii_lower(pc.utf8_normalize(texts, "NFKD"))


def slug(text: Column) -> Column:
    """Convert text to a lowercase ASCII slug for file names: ``Álcool - 1º Sem`` becomes ``alcool_1o_sem``."""
    sanitized = regexp_replace(fold(text), r"[^a-z0-9\s_-]+", "")
    return regexp_replace(strip(sanitized), r"[\s-]+", "_")
