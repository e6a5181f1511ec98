"""Archive web pages as WARC transactions, and assemble a crawl's records into captures.

A capture is one fetch: a response, or a revisit that refers to an earlier one, with the request
and metadata records linked to it by ``WARC-Concurrent-To``. Crawlers set that link in either
direction, and a capture may span files, so records are matched by joins and not by their order.
"""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    format_string,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    sha1,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from countroom.llm.corpus import read_table
from countroom.llm.joins import lookup_join
from countroom.llm.warc_files import (
    CRLF,
    TARGET_FILE_BYTES,
    read_records,
    record,
    write_records,
)
from countroom.scratch import materialize, create_scratch_folder
from countroom.sources.folders import Folder

REVISIT_MIN_BYTES = 1000

# The record types that hold the outcome of a fetch, and those that accompany one.
OUTCOME_RECORD_TYPES = ("response", "revisit", "resource")
COMPANION_RECORD_TYPES = ("request", "metadata")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write a request, an outcome and a metadata record per page, and return the file manifest.

    The payload is ``html`` in UTF-8, or empty if null. Payloads of at least ``revisit_min_bytes``
    are deduplicated: the page with the largest ``page_id`` is stored and the others become revisit
    records; null ids sort lowest. A null or empty ``url`` becomes ``about:blank``. Record ids are
    derived from the page, so duplicate rows produce duplicate records. Other columns are ignored,
    and an empty input produces no files.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        _target_uri().alias("url"),
        payload.alias("payload"),
    ).withColumn("digest", sha1("payload"))
    originals = (
        pages.filter(length("payload") >= revisit_min_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("stored"), count("*").alias("copies")
        )
        .filter(col("copies") > 1)
    )
    row_weight = 4 + length("stored.url") / 32
    pages = lookup_join(
        pages, originals, "digest", "left", row_weight, spread_by="page_id"
    )

    is_revisit = col("stored").isNotNull() & ~col("page_id").eqNullSafe(
        col("stored.page_id")
    )
    pages = pages.withColumns(
        {
            "outcome_id": _record_id("outcome"),
            "refers_to": when(
                is_revisit, _record_id("outcome", "stored.page_id", "stored.url")
            ),
        }
    )
    date = (captured_at or datetime.now()).astimezone(timezone.utc)
    transaction = array(*_build_capture_records(f"{date:%Y-%m-%dT%H:%M:%SZ}"))
    records = pages.select(explode_outer(transaction).alias("record"))
    return write_records(
        records, Folder(pages.sparkSession, output_dir).uri, file_bytes
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    The last three nest entire rows of ``records``, so drop unneeded columns first, especially
    ``payload``. Each companion is assigned to the nearest outcome in concurrent-to hops, with ties
    broken by smallest id. An unmatched companion gets its own row with a null ``response``.
    Companions are deduplicated, while duplicate outcomes produce duplicate rows. Records of other
    types, or with a null ``record_id``, are dropped.
    """
    type_col = col("record_type")
    row_struct = struct("*")
    is_capture_record = (
        type_col.isin(*OUTCOME_RECORD_TYPES, *COMPANION_RECORD_TYPES)
        & col("record_id").isNotNull()
    )
    records = materialize(records.filter(is_capture_record))
    outcomes = records.filter(type_col.isin(*OUTCOME_RECORD_TYPES)).select(
        col("record_id").alias("capture_id"), row_struct.alias("response")
    )

    def collect_records(record_type: str) -> Column:
        matching = when(col("record.record_type") == record_type, col("record"))
        return sort_array(collect_list(matching))

    companions = (
        records.filter(type_col.isin(*COMPANION_RECORD_TYPES))
        .select("record_id", row_struct.alias("record"))
        .groupBy("record_id")
        .agg(F.min("record").alias("record"))
        .join(_assign_capture_ids(records, outcomes), "record_id", "left")
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    non_null_arrays = {
        name: coalesce(name, array()) for name in ("requests", "metadata")
    }
    return outcomes.join(companions, "capture_id", "full").withColumns(non_null_arrays)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the capture that a revisit refers to; null if there is none."""
    captures = materialize(captures)
    keyed_captures = captures.withColumn(
        "target", coalesce("response.refers_to", "capture_id")
    )
    referenced_ids = (
        captures.select(col("response.refers_to").alias("capture_id"))
        .dropna()
        .distinct()
    )
    originals = lookup_join(
        captures, referenced_ids, "capture_id", "semi"
    ).dropDuplicates(["capture_id"])
    originals = originals.select("capture_id", struct("*")).toDF("target", "original")
    row_weight = length(to_json("original")) / 32
    resolved = lookup_join(
        keyed_captures, originals, "target", "left", row_weight, spread_by="capture_id"
    )
    is_revisit = col("response.refers_to").isNotNull()
    return resolved.withColumn("original", when(is_revisit, col("original"))).drop(
        "target"
    )


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report how each page was stored."""
    manifest = archive_pages(
        read_table(spark, data_dir, "pages"), create_scratch_folder(spark, "warc")
    )
    records = read_records(manifest).drop(
        "path", "record_no", "date", "http_head", "payload"
    )
    resolved_response = coalesce("original.response", "response")
    return resolve_revisits(assemble_captures(records)).select(
        _extract_page_id(col("metadata")).alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        _extract_page_id(col("original.metadata")).alias("refers_to"),
        size("requests").alias("n_requests"),
    )


def _assign_capture_ids(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Assign a ``capture_id`` to each companion by breadth-first search from the outcomes."""
    links = records.select("record_id", explode("concurrent_to").alias("via"))
    edges = links.union(links.select("via", "record_id"))
    frontier = outcomes.select(
        col("capture_id").alias("record_id"), "capture_id"
    ).distinct()
    assignments = [frontier.limit(0)]
    while not (
        edges := materialize(edges.join(frontier, "record_id", "anti"))
    ).isEmpty():
        candidates = edges.join(frontier.toDF("via", "capture_id"), "via")
        next_frontier = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        frontier = materialize(next_frontier)
        if frontier.isEmpty():
            break
        assignments.append(frontier)
    return reduce(DataFrame.union, assignments)


def _build_capture_records(date: str) -> list[Column]:
    def build_headers(
        record_type: Column | str, record_id: Column, content_type: str
    ) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": col("url"),
            "Content-Type": content_type,
        }

    is_revisit = col("refers_to").isNotNull()
    concurrent_to = {"WARC-Concurrent-To": col("outcome_id")}
    host, path = (
        regexp_extract("url", r"^[^:/]+://([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = format_string(f"GET /%s HTTP/1.1{CRLF}Host: %s{2 * CRLF}", path, host)
    status = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
    response_head = format_string(
        f"{status}Content-Length: %d{2 * CRLF}", length("payload")
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    outcome_type = when(is_revisit, "revisit").otherwise("response")
    outcome_headers = build_headers(
        outcome_type, col("outcome_id"), "application/http; msgtype=response"
    ) | {
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("stored.url")),
    }
    request_headers = build_headers(
        "request", _record_id("request"), "application/http; msgtype=request"
    )
    metadata_headers = build_headers(
        "metadata", _record_id("metadata"), "application/warc-fields"
    )
    return [
        record(request_headers | concurrent_to, request),
        record(outcome_headers, concat(response_head.cast("binary"), body)),
        record(
            metadata_headers | concurrent_to,
            concat_ws("", lit("page-id: "), "page_id", lit(CRLF)),
        ),
    ]


def _record_id(role: str, page_id_col: str = "page_id", url_col: str = "url") -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    name_hash = sha1(concat_ws(" ", lit(role), page_id_col, url_col, "digest"))
    parts = (
        name_hash.substr(*span) for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    )
    return format_string("<urn:uuid:%s-%s-5%s-8%s-%s>", *parts)


def _target_uri() -> Column:
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url


def _extract_page_id(metadata: Column) -> Column:
    return regexp_extract(get(metadata, 0)["fields"], r"page-id: (-?\d+)", 1).try_cast(
        "long"
    )
