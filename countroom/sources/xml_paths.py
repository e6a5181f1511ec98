"""Discover the element and attribute paths in an XML document without a schema."""

from collections import Counter
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from countroom.sources.flattening import create_strict_parser

_PATH_COUNTS_TYPE = pa.map_(pa.string(), pa.int64())


def count_xml_paths(xml_text: Column) -> Column:
    """A map from each path below the root, such as ``parties/party/@code``, to its frequency.

    Names lose their namespace prefix. A malformed document gives null.
    """

    @arrow_udf(from_arrow_type(_PATH_COUNTS_TYPE))
    def count_paths(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_count_paths(document.as_py()) for document in documents],
            _PATH_COUNTS_TYPE,
        )

    return count_paths(xml_text)


def _count_paths(xml_text: str | None) -> list[tuple[str, int]] | None:
    # Count raw (tags, attributes) signatures first, then build paths for the few distinct ones.
    signature_counts, path_stack = Counter(), [()]

    def start_element(tag: str, attributes: dict[str, str]) -> None:
        tags = (*path_stack[-1], tag)
        path_stack.append(tags)
        signature_counts[tags, tuple(attributes)] += 1

    parser = create_strict_parser()
    parser.StartElementHandler = start_element
    parser.EndElementHandler = lambda _: path_stack.pop()
    try:
        parser.Parse(xml_text or "", True)
    except expat.ExpatError:
        return None

    path_counts = Counter()
    for (tags, attributes), count in signature_counts.items():
        segments = [tag.rpartition(":")[2] for tag in tags[1:]]
        if segments:
            path_counts["/".join(segments)] += count
        for name in attributes:
            if name.partition(":")[0] != "xmlns":
                path_counts[
                    "/".join([*segments, f"@{name.rpartition(':')[2]}"])
                ] += count
    return list(path_counts.items())
