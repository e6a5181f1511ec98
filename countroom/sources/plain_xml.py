"""Detect snapshots that can be passed to Spark's XML parser unchanged.

That parser is lenient. It may match names case-insensitively, treats ``xmlns:name`` as ``name``,
returns markup nested in a vote count as text, and stops reading at the root's end tag. A *plain*
snapshot contains nothing affected by these behaviors, and no DOCTYPE, CDATA or processing
instruction. Typical feeds are plain, even when truncated.

The check only selects the parsing strategy and never changes the result: snapshots that fail it
are first rewritten by `countroom.sources.flattening`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import greatest, is_valid_utf8

from countroom.sources.layout import ATTRIBUTES, CHILD_TAGS, LEAF_TAGS, TOP_LEVEL_TAGS

_MAX_UNKNOWN_DEPTH = 3

_NAME = r"[A-Za-z][\w.-]{0,99}+"
_PREFIX = r"(?:[A-Za-z]\w{0,99}+:)??"
# Code points that are valid in UTF-8 and forbidden in XML, but that the parser may accept.
_NONCHARACTERS = "￾￿"
# In Java, a greedy quantifier in an atomic group is much faster than its possessive equivalent.
_TEXT = "(?>[^<]*)"
_COMMENT = "<!--(?:[^-]++|-(?!-))*+-->"
_VALUE = "|".join(f"{quote}[^{quote}]{{0,9999}}+{quote}" for quote in "\"'")
_DECLARATION = "|".join(
    rf"<\?xml version={q}1\.0{q}(?: encoding={q}(?i:utf-8){q})?(?: standalone={q}yes{q})? ?\?>"
    for q in "\"'"
)
# Matches an end tag (the parser validates its name) or the end of a truncated document.
_END_TAG = "(?></[^>]+>|[^>]*+(?!>))"


def _build_element_pattern(
    name: str, attributes: Sequence[str], children: Sequence[str], depth: int
) -> str:
    """Build a regex for an element, starting at ``name``, allowing unknown elements to ``depth``."""
    attribute_name = "|".join(
        [*attributes, _PREFIX + _build_name_pattern_excluding(attributes)]
    )
    child_patterns = [_build_known_element_pattern(tag) for tag in children]
    if depth:
        child_patterns.append(
            _build_element_pattern(
                _build_name_pattern_excluding(children), (), (), depth - 1
            )
        )
    child_element = (
        f"<(?!/){_PREFIX}(?:{'|'.join(child_patterns)})|" if child_patterns else ""
    )
    start_tag = rf"{name}(?:\s++(?:{attribute_name})=(?:{_VALUE})){{0,99}}+\s*+"
    return f"{start_tag}(?:>{_TEXT}(?:(?:{child_element}{_COMMENT}){_TEXT})*+{_END_TAG}|/>)"


def _build_known_element_pattern(tag: str) -> str:
    if tag in LEAF_TAGS:
        return f"{tag}(?:>{_TEXT}{_END_TAG}|/>)"
    return _build_element_pattern(
        tag, ATTRIBUTES.get(tag, ()), CHILD_TAGS.get(tag, ()), _MAX_UNKNOWN_DEPTH
    )


def _build_name_pattern_excluding(names: Sequence[str]) -> str:
    return rf"(?!(?i:{'|'.join(names)})[^\w.-]){_NAME}" if names else _NAME


_ROOT = _build_element_pattern(
    f"<{_PREFIX}{_NAME}", (), TOP_LEVEL_TAGS, _MAX_UNKNOWN_DEPTH
)
_PLAIN_XML_PATTERN = (
    rf"\ufeff?(?:{_DECLARATION})?+(?:[ \t\r\n]++|{_COMMENT})*+{_ROOT}[ \t\r\n]*+"
)


def is_plain_xml(document: bytes) -> bool:
    """Return whether a snapshot's bytes are valid UTF-8 and plain XML."""
    try:
        text = document.decode()
    except UnicodeDecodeError:
        return False
    has_forbidden_chars = any(char in text for char in _NONCHARACTERS)
    return (
        not has_forbidden_chars
        and re.fullmatch(_PLAIN_XML_PATTERN, text, re.ASCII) is not None
    )


def is_plain_xml_column(xml_text: Column) -> Column:
    """Apply the `is_plain_xml` check to a column, entirely in the JVM."""
    has_forbidden_chars = greatest(*map(xml_text.contains, _NONCHARACTERS))
    return (
        is_valid_utf8(xml_text)
        & ~has_forbidden_chars
        & xml_text.rlike(rf"\A{_PLAIN_XML_PATTERN}\z")
    )
