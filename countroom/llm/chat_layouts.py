"""Normalize chat records to a list of turns, detecting each layout by schema fingerprint.

A record is a JSON object. Its *fingerprint* is a hash of its nested field paths, such as
``messages[].role``, so records with the same schema share a fingerprint regardless of their
values, key order or number of turns. Each task caches the layouts that match a fingerprint, and a
`Layout` declares where to find the roles and texts.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, to_json
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import MapType, StructType, VariantType

from countroom.llm.tasks import map_text_batches

TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

_PARSED_RECORD_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "paths": pa.list_(pa.string()),
        "layout": pa.string(),
        "turns": TURNS_TYPE,
    }
)
_NESTED_TYPES = (StructType, MapType, VariantType)
_FINGERPRINT_CACHE_SIZE = 100_000
# Escape dots and brackets in keys so they are not mistaken for path separators.
_KEY_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\.["})


@dataclass(frozen=True)
class Field:
    """A single turn with a fixed ``role``, whose text is at the path ``text``.

    Any text at ``context`` is appended after a blank line. An ``optional`` turn is omitted if the
    record has no value for it.
    """

    role: str
    text: str
    context: str | None = None
    optional: bool = False

    def needs(self) -> set[str]:
        """Return the required field paths."""
        return set() if self.optional else {self.text}

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)``, unless the turn is optional and missing."""
        text = _text_at(record, self.text)
        context = self.context and _text_at(record, self.context)
        if text is not None or not self.optional:
            yield self.role, "\n\n".join(filter(None, (text, context)))


@dataclass(frozen=True)
class Messages:
    """One turn per element of the list at ``items``; ``role`` and ``text`` are relative paths.

    Roles in ``aliases`` are renamed, and all others are unchanged. Each tool call found at the
    ``calls`` paths is appended to the text as one line of JSON.
    """

    items: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    calls: Sequence[str] = ("tool_calls[]", "function_call")

    def needs(self) -> set[str]:
        """Return the required field paths."""
        return {f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each message."""
        for message in _values_at(record, f"{self.items}[]"):
            role = _text_at(message, self.role) or ""
            calls = (
                _as_json(call)
                for path in self.calls
                for call in _values_at(message, path)
            )
            lines = filter(None, (_text_at(message, self.text), *calls))
            yield self.aliases.get(role, role), "\n".join(lines)


# A layout lists the sources of its turns in order.
Layout = Sequence[Field | Messages]

_SYSTEM_FIELD = Field("system", "system", optional=True)
_PROMPTS, _COMPLETIONS = (
    Messages(path, "role", "content") for path in ("prompt", "completion")
)

# Layouts commonly used by public chat and instruction datasets.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM_FIELD, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM_FIELD,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "contents": (
        Field("system", "system_instruction.parts", optional=True),
        Messages("contents", "role", "parts", {"model": "assistant"}),
    ),
    "prompt_messages": (_SYSTEM_FIELD, _PROMPTS, _COMPLETIONS),
    "messages_then_text": (_SYSTEM_FIELD, _PROMPTS, Field("assistant", "completion")),
    "text_then_messages": (_SYSTEM_FIELD, Field("user", "prompt"), _COMPLETIONS),
    "instruction": (
        _SYSTEM_FIELD,
        Field("user", "instruction", "input"),
        Field("assistant", "output"),
    ),
    "instruction_context": (
        _SYSTEM_FIELD,
        Field("user", "instruction", "context"),
        Field("assistant", "response"),
    ),
    "prompt": (
        _SYSTEM_FIELD,
        Field("user", "prompt"),
        Field("assistant", "completion"),
    ),
    "question": (
        _SYSTEM_FIELD,
        Field("user", "question"),
        Field("assistant", "answer"),
    ),
}


def extract_canonical_turns(
    record: Column | str, layouts: Mapping[str, Layout] = LAYOUTS
) -> Column:
    """Parse each JSON record into a struct of ``fingerprint``, ``paths``, ``layout`` and ``turns``.

    A layout matches if the record has its required paths; extra fields are allowed. A row from a
    mixed-source table has the fields of every source, mostly null, and so matches several layouts.
    The one that extracts the most text is chosen, with ties going to the first. A null role or
    text becomes an empty string. If a text is a list of parts, their ``text`` values are joined.

    No records are dropped. An unmatched record has null ``layout`` and ``turns``. If it is null,
    empty or not a JSON object, its fingerprint is also null.
    """
    required_paths = {
        name: set().union(*(source.needs() for source in sources))
        for name, sources in layouts.items()
    }
    layout_cache: dict[str, list[str]] = {}

    def parse_record(text: str) -> dict:
        record = json.loads(text)
        if not isinstance(record, dict):
            return {}
        paths = sorted(set(iter_field_paths(record)))
        fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(paths).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) >= _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            layout_cache[fingerprint] = [
                name
                for name, required in required_paths.items()
                if required.issubset(paths)
            ]
        layout, turns = _select_best_layout(
            record, {name: layouts[name] for name in layout_cache[fingerprint]}
        )
        return {
            "fingerprint": fingerprint,
            "paths": paths,
            "layout": layout,
            "turns": turns,
        }

    def try_parse_record(text: str) -> dict:
        try:
            return parse_record(text)
        except (ValueError, RecursionError):
            return {}

    def parse_records(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(try_parse_record, texts.to_pylist())), _PARSED_RECORD_TYPE
        )

    return map_text_batches(parse_records, record, from_arrow_type(_PARSED_RECORD_TYPE))


def count_records_by_schema(
    records: DataFrame, column: str = "record", layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Count records per schema and layout. A null ``layout`` marks an unsupported schema."""
    turns = extract_canonical_turns(column_as_json(records, column), layouts)
    parsed = records.select(turns.alias("read")).select("read.*")
    return parsed.groupBy("fingerprint", "paths", "layout").agg(
        count("*").alias("records")
    )


def column_as_json(records: DataFrame, column: str) -> Column:
    """Serialize a struct, map or variant column to JSON; return other columns unchanged."""
    is_nested = isinstance(records.select(column).schema[0].dataType, _NESTED_TYPES)
    return to_json(column, {"ignoreNullFields": "false"}) if is_nested else col(column)


def iter_field_paths(value: object, prefix: str = "") -> Iterator[str]:
    """Recursively yield every field path, including duplicates. ``[]`` denotes list elements."""
    if isinstance(value, dict):
        for key, child in value.items():
            path = f"{prefix}." * bool(prefix) + _replace_lone_surrogates(
                key.translate(_KEY_ESCAPES) or '""'
            )
            yield path
            yield from iter_field_paths(child, path)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{prefix}[]")


def _select_best_layout(
    record: dict, layouts: Mapping[str, Layout]
) -> tuple[str | None, list | None]:
    """Return the name and turns of the layout that extracts the most text (the first on a tie)."""
    candidates = (
        (name, [turn for source in sources for turn in source.turns(record)])
        for name, sources in layouts.items()
    )
    return max(
        candidates,
        key=lambda candidate: sum(len(text) for _, text in candidate[1]),
        default=(None, None),
    )


def _values_at(record: object, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return [value for value in values if value is not None]


def _text_at(record: object, path: str) -> str | None:
    values = _values_at(record, path)
    return _replace_lone_surrogates(_as_text(values)) if values else None


def _as_text(value: object) -> str:
    if isinstance(value, list):
        return "".join(map(_as_text, value))
    if isinstance(value, dict):
        return _as_text(value.get("text"))
    return (
        value if isinstance(value, str) else "" if value is None else json.dumps(value)
    )


def _as_json(value: object) -> str:
    return _replace_lone_surrogates(
        json.dumps(value, ensure_ascii=False, sort_keys=True)
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode, with U+FFFD."""
    if text.isascii():
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
