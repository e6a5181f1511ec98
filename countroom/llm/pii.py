"""Detect and redact PII by bootstrapping (Agichtein and Gravano, 2000).

Each candidate identifier is an *instance*, and the context words around its mentions are
*patterns*. Seeds are instances with a known format, access keys with a known provider prefix, and
explicitly labelled values such as ``password: ...``. In the bipartite instance-pattern graph, a
pattern's confidence is the fraction of its instances known to be PII, and an instance's confidence
is that of its best pattern. In each round, high-confidence patterns promote new instances, which
in turn raise the confidence of other patterns.

A label or trusted pattern flags an instance only in the text where it appears. The instance is
flagged corpus-wide only if it is flagged in most texts that mention it, so a single false positive
cannot redact a common name or date from the whole corpus.

Only DataFrame operations are used, so no Python runs on the executors. The graph stores hashes, so
no raw identifiers are written to intermediate tables.
"""

import logging
import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    inline_outer,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    right,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from countroom.llm.corpus import read_table, unique_column_name, with_text
from countroom.llm.joins import lookup_join
from countroom.llm.pii_formats import (
    PII_FORMATS,
    SPANS_TYPE,
    check_format,
    find_format_spans,
    find_matches,
    may_contain_identifier,
)
from countroom.llm.spans import remove_overlaps, replace_spans
from countroom.scratch import materialize, materialize_and_clean_up

DISCOVERED_KIND = "identifier"

# Labels that mark the next value as sensitive when followed by a colon or an equals sign.
SEED_LABELS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "ssn",
    "passport",
    "iban",
)

# Published access key formats for AWS, GitHub, Google, Slack and Stripe, keyed by prefix.
SEED_KEY_PATTERNS = {
    "AKIA": r"[A-Z0-9]{16}\b",
    "ASIA": r"[A-Z0-9]{16}\b",
    "ghp_": "[A-Za-z0-9]{36,}+",
    "AIza": "[A-Za-z0-9_-]{35}",
    "xox": "[abprs]-[A-Za-z0-9-]{10,}+",
    "sk_live_": "[A-Za-z0-9]{24,}+",
}
_API_KEY_PATTERN = (
    f"(?<![A-Za-z0-9])(?:{'|'.join(map(''.join, SEED_KEY_PATTERNS.items()))})"
)

# An instance is seven or more optionally grouped digits, a token of six or more characters
# containing a digit or an at sign, an access key, or any value after a seed label.
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9._%+@/-]"
_DIGITS_PATTERN = "[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+"
_INSTANCE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR_PATTERN})(?:{_DIGITS_PATTERN}(?:{_TOKEN_CHAR_PATTERN}*[A-Za-z0-9])?"
    rf"|(?=[A-Za-z._%+/-]*+[0-9@]){_TOKEN_CHAR_PATTERN}{{5,}}[A-Za-z0-9]|{_API_KEY_PATTERN})"
)
# Matches the gap between a separator and its value: the rest of := or =>, then spaces or tabs.
_GAP_PATTERN = r"""(?:[=>](?=[ \t"']))?+[ \t]*+"""
_CONTEXT_CHARACTERS = 48
_WORD = r"[\p{L}\p{N}]+"
_BETWEEN = r"[^\p{L}\p{N}\n]"

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for PII discovery.

    A pattern is trusted if it has at least ``min_support`` distinct known instances and a
    confidence of at least ``min_confidence``. ``rounds`` caps the number of hops from the seeds,
    which limits semantic drift. A warning is logged if the last round still adds new instances.
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    seed_labels: tuple[str, ...] = SEED_LABELS


def find_personal_data(
    docs: DataFrame,
    output_col: str = "spans",
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add or replace ``output_col`` with the PII spans ``(start, end, kind)`` in each ``text``.

    `PII_FORMATS` spans come first, ordered by kind and then start, followed by `DISCOVERED_KIND`
    spans. Spans of different kinds may overlap. A string that matches a known format but fails
    validation counts against its patterns and is never discovered, unless it is a labelled seed
    or an access key.

    Null and empty texts have no spans. Each input row yields one output row, even if its ``doc_id``
    is null. Duplicate texts get the same spans and add no evidence because graph edges are
    deduplicated. Empty input gives empty output.
    """
    join_key = unique_column_name(docs, "row_key")
    discovered_col = unique_column_name(docs, "discovered")
    discovered_df = materialize_and_clean_up(
        lambda: _discover_spans(docs, config)
    ).toDF(join_key, discovered_col)
    keyed_df = docs.withColumn(join_key, _row_key())
    joined_df = lookup_join(
        keyed_df, discovered_df, join_key, "left", entries=size(discovered_col)
    )
    spans = concat(
        find_format_spans(_text()), coalesce(discovered_col, array().cast(SPANS_TYPE))
    )
    return joined_df.withColumn(output_col, spans).drop(join_key, discovered_col)


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Where spans overlap, their union is redacted. All rows are kept, and null texts stay null.
    """
    spans_col = unique_column_name(docs, "spans")
    spans_df = find_personal_data(docs, spans_col, config)
    redacted = replace_spans(
        _text(),
        remove_overlaps(col(spans_col)),
        lambda span: format_string("[%s]", upper(span.kind)),
    )
    return with_text(
        spans_df, when(size(spans_col) > 0, redacted).otherwise(_text())
    ).drop(spans_col)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts by kind, a digest of known-format spans, and all spans."""
    spans_df = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_FORMATS
        ),
        sha2(serialize_spans(filter_spans(*PII_FORMATS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def _text() -> Column:
    return col("text").cast("string")


def _row_key() -> Column:
    """Build a join key from hashes of ``doc_id`` and ``text``.

    The text hash distinguishes null or duplicate IDs. The ID hash avoids skew from duplicate texts.
    """
    return struct(xxhash64("doc_id").alias("id"), xxhash64(_text()).alias("text"))


def _discover_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = materialize(_extract_mentions(docs, config.seed_labels))
    edges = mentions.select("instance", "verdict", explode("patterns").alias("pattern"))
    seed_mentions = mentions.select("row_key", explode("seeds").alias("instance"))
    n_flagged = col("shown")
    n_texts = col("texts")
    seeds = _aggregate_evidence(mentions, seed_mentions).select(
        "instance", (n_flagged / n_texts).alias("confidence")
    )
    trusted_patterns = _learn_trusted_patterns(
        materialize(edges.distinct()), seeds, config
    )

    unclassified_df = mentions.filter(col("verdict").isNull())
    contexts = unclassified_df.select(
        *seed_mentions.columns, explode("patterns").alias("pattern")
    )
    pattern_matches = lookup_join(
        contexts, trusted_patterns, "pattern", "semi", spread_by="row_key"
    )
    flagged_df = materialize(seed_mentions.union(pattern_matches.drop("pattern")))
    # Smooth with one negative pseudocount to avoid overconfidence in rare instances.
    global_instances = _aggregate_evidence(mentions, flagged_df).filter(
        n_flagged / (n_texts + 1) >= config.min_confidence
    )
    pii_mentions = lookup_join(
        mentions, global_instances, "instance", "semi", spread_by="row_key"
    ).unionByName(mentions.join(flagged_df, flagged_df.columns, "semi"))
    span = struct("start", "end", lit(DISCOVERED_KIND).alias("kind"))
    return pii_mentions.groupBy("row_key").agg(
        sort_array(collect_set(span)).alias("spans")
    )


def _aggregate_evidence(mentions: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Count distinct texts that mention (``texts``) and flag (``shown``) each flagged instance."""
    key_cols = ["instance", "row_key.text"]
    occurrences = mentions.select(*key_cols, lit(False).alias("is_marked"))
    return (
        occurrences.union(flagged_df.select(*key_cols, lit(True)))
        .groupBy("instance", "text")
        .agg(bool_or("is_marked").alias("is_marked"))
        .groupBy("instance")
        .agg(count_if("is_marked").alias("shown"), count("*").alias("texts"))
        .filter(col("shown") > 0)
    )


def _label_separator_pattern(seed_labels: tuple[str, ...]) -> str:
    """Build a regex matching a colon or an equals sign preceded by a seed label."""
    labels = "|".join(map(re.escape, seed_labels)) or "(?!)"
    return (
        rf"""[:=](?<=(?<!\w)(?i:{labels})["']?[ \t]{{0,{_CONTEXT_CHARACTERS}}}[:=])"""
    )


def _labelled_value_pattern(separator: str) -> str:
    """Build a regex matching a label's ``separator`` and the arbitrary value that follows it.

    A quoted value ends before its closing quote. An unquoted value ends before whitespace,
    clause-ending punctuation or another label's separator; grouped digits are kept together.
    """
    quoted = "|".join(rf"{quote}(?:[^{quote}\\\n]|\\.)++(?={quote})" for quote in "\"'")
    unquoted = rf"""["']?+(?:{_DIGITS_PATTERN}|[^\s"'])(?:(?![.,;](?!\S)|{separator}[ \t"'])\S)*+"""
    return f"{separator}{_GAP_PATTERN}(?:{quoted}|{unquoted})"


def _find_instances(docs: DataFrame, seed_labels: tuple[str, ...]) -> DataFrame:
    """Return each mention's `find_matches` fields, ``row_key`` and ``is_labelled`` flag."""
    separator = _label_separator_pattern(seed_labels)
    mention = inline_outer(
        find_matches(
            _text(), f"{_labelled_value_pattern(separator)}|{_INSTANCE_PATTERN}"
        )
    )
    prefilters = [
        may_contain_identifier(_text()),
        *map(_text().contains, SEED_KEY_PATTERNS),
        _text().rlike(separator),
    ]
    candidate_docs = docs.filter(reduce(operator.or_, prefilters))
    prefix = regexp_extract("value", rf"""\A[:=]{_GAP_PATTERN}["']?""", 0)
    return candidate_docs.select(_row_key().alias("row_key"), mention).withColumns(
        {
            "start": col("start") + length(prefix),
            "value": substr("value", length(prefix) + 1),
            "before": concat("before", prefix),
            "is_labelled": prefix != "",
        }
    )


def _extract_mentions(docs: DataFrame, seed_labels: tuple[str, ...]) -> DataFrame:
    mentions = _find_instances(docs, seed_labels)
    left_context = lower(right("before", lit(_CONTEXT_CHARACTERS)))
    right_context = lower(left("after", lit(_CONTEXT_CHARACTERS)))

    def extract_words(context: Column, pattern: str) -> Column:
        normalized = regexp_replace(
            regexp_extract(context, pattern, 0), f"{_BETWEEN}+", " "
        )
        return nullif(trim(normalized), lit(""))

    placeholder = lit("\n")
    prev_word = extract_words(left_context, rf"{_WORD}{_BETWEEN}*\z")
    next_word = extract_words(right_context, rf"\A{_BETWEEN}*{_WORD}")
    patterns = array(
        concat(prev_word, placeholder),
        concat(placeholder, next_word),
        concat(prev_word, placeholder, next_word),
        concat(
            extract_words(left_context, rf"{_WORD}{_BETWEEN}+{_WORD}{_BETWEEN}*\z"),
            placeholder,
        ),
        concat(
            placeholder,
            extract_words(right_context, rf"\A{_BETWEEN}*{_WORD}{_BETWEEN}+{_WORD}"),
        ),
    )
    value = col("value")
    is_labelled = col("is_labelled")
    # Where a value appears unlabelled, only the part matching the instance pattern is extracted.
    unlabelled_form = regexp_substr(value, lit(rf"\A{_INSTANCE_PATTERN}"))
    seeds = array(
        when(is_labelled | value.rlike(_API_KEY_PATTERN), value),
        when(is_labelled, unlabelled_form),
    )
    return mentions.dropna(subset="end").select(
        "row_key",
        "start",
        "end",
        xxhash64(lower(value)).alias("instance"),
        check_format(value).alias("verdict"),
        transform(array_compact(seeds), lambda seed: xxhash64(lower(seed))).alias(
            "seeds"
        ),
        transform(array_compact(patterns), lambda pattern: xxhash64(pattern)).alias(
            "patterns"
        ),
    )


def _learn_trusted_patterns(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Alternately score patterns and instances, starting from the ``confidence`` of ``seeds``."""
    unclassified_df = edges.filter(col("verdict").isNull())
    known_instances = materialize(seeds)
    trusted_patterns = edges.select("pattern").limit(0)
    n_known, n_new = known_instances.count(), 0
    for _ in range(config.rounds):
        instance_score = greatest("confidence", col("verdict").cast("double"), lit(0.0))
        # Smooth with one negative pseudocount to avoid overconfidence in rare patterns.
        trusted_patterns = materialize(
            lookup_join(edges, known_instances, "instance", "left", spread_by="pattern")
            .groupBy("pattern")
            .agg(
                (F.sum(instance_score) / (count("*") + 1)).alias("confidence"),
                count_if(instance_score > 0).alias("support"),
            )
            .filter(col("confidence") >= config.min_confidence)
            .filter(col("support") >= config.min_support)
        )
        pattern_matches = lookup_join(
            unclassified_df, trusted_patterns, "pattern", spread_by="instance"
        )
        scores = known_instances.union(pattern_matches.select(known_instances.columns))
        max_scores = scores.groupBy("instance").agg(
            F.max("confidence").alias("confidence")
        )
        known_instances = materialize(max_scores)
        if not (n_new := known_instances.count() - n_known):
            break
        n_known += n_new
    if n_new:
        _LOG.warning(
            "Discovery has not settled: its last round admitted %d instances.", n_new
        )
    return trusted_patterns
