"""Extract headings and download buttons from stored HTML.

Portal pages are not well-formed, so Spark's XPath functions cannot parse them. These regexes skip comments, scripts,
styles and quoted attribute values as single tokens, and use possessive quantifiers to run in linear time on any page.
"""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

from forecourt.functions.text import normalize_whitespace

# The portal's tag for resource titles, and the id and URL attribute of its download buttons.
HEADING_TAG = "h4"
BUTTON_ID = "btnDownloadUrl"
URL_ATTRIBUTE = "data-url"

_NAME_END = r"(?=[\s/>])"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
# An attribute's equals sign and value.
_VALUE = rf"\s*+=\s*+(?:{_QUOTED}|[^\s>]*+)"
# A start tag, an end tag or a declaration. A ">" inside a quoted value does not end it.
_TAG = rf"(?:</?[a-z](?:[^>=]++|=\s*+{_QUOTED}?+)*+(?:>|\z)|<[!?][^>]*+>)"
# Non-rendered content. Each pattern matches to the end of the page if its closing delimiter is missing.
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = rf"<script{_NAME_END}.*?(?:</script{_NAME_END}[^>]*+>|\z)"
_STYLE = rf"<style{_NAME_END}.*?(?:</style{_NAME_END}[^>]*+>|\z)"
_HIDDEN = f"{_COMMENT}|{_SCRIPT}|{_STYLE}"


def _pattern_up_to(stop_pattern: str) -> str:
    """Build a regex matching everything before the first visible tag that matches ``stop_pattern``."""
    return rf"(?:[^<]++|(?!{stop_pattern})(?>{_HIDDEN}|{_TAG}|<))*+"


def _button_pattern_up_to(attribute: str) -> str:
    """Build a regex matching a button's start tag up to and including the given attribute name."""
    attribute_pattern = rf"{attribute}(?=[\s/>=])"
    return rf"<button{_NAME_END}(?:[\s/]++|(?!{attribute_pattern})[^\s/>=]++(?:{_VALUE})?+)*+{attribute_pattern}"


_HEADING_START = f"<{HEADING_TAG}{_NAME_END}"
_TITLE = _pattern_up_to(f"</?h[1-6]{_NAME_END}")
_BUTTON_START = rf"""{_button_pattern_up_to("id")}\s*+=\s*+(?-i:"{BUTTON_ID}"|'{BUTTON_ID}'|{BUTTON_ID}(?=[\s>]))"""


@arrow_udf(StringType())
def _decode_entities(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and html.unescape(text) for text in texts.to_pylist()], pa.string()
    )


def split_heading_blocks(page: Column) -> Column:
    """Split a page on its headings. Element 0 precedes the first heading; element n follows the nth start tag."""
    pattern = rf"(?is)(?={_HEADING_START}){_TAG}({_pattern_up_to(_HEADING_START)})"
    return regexp_extract_all(concat(lit(f"<{HEADING_TAG}>"), page), lit(pattern), 1)


def extract_block_title(block: Column) -> Column:
    """Extract the visible text of a block's heading."""
    inner_html = regexp_extract(block, rf"(?is)\A{_TITLE}", 0)
    return normalize_whitespace(
        _decode_entities(regexp_replace(inner_html, f"(?is){_HIDDEN}|{_TAG}", ""))
    )


def extract_block_button(block: Column) -> Column:
    """Extract the start tag of the first download button after a block's heading, or an empty string if absent."""
    return regexp_extract(
        block, rf"(?is)\A(?:{_TITLE}(?=</))?+{_pattern_up_to(_BUTTON_START)}({_TAG})", 1
    )


def extract_button_url(button: Column) -> Column:
    """Extract the URL from a button's start tag, or null if the URL attribute is missing."""
    attribute_pattern = rf"(?is)\A{_button_pattern_up_to(URL_ATTRIBUTE)}"
    raw_url = regexp_replace(
        button,
        rf"""{attribute_pattern}(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?.*""",
        "$1$2$3",
    )
    # Escape query parameter separators so "&region=1" is not decoded as the entity "&reg" without its semicolon.
    escaped_url = regexp_replace(raw_url, "&(?=[A-Za-z][A-Za-z0-9]*+=)", "&amp;")
    return _decode_entities(when(button.rlike(attribute_pattern), escaped_url))
