"""Linear-time byte-level BPE encoding, and decoding.

Standard BPE repeatedly merges the adjacent pair of lowest rank. Its result can be found without
merging: it is the only tokenization of the input in which every pair of adjacent tokens is
*compatible*, that is, running BPE on their bytes alone yields those two tokens (Berglund and van
der Merwe, 2023). The encoder takes the longest token at each position, tries shorter ones while
the pair is incompatible, and backtracks when none is left. A failed position is never retried.
"""

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from countroom.llm.arrays import to_list_array, to_struct_array, sizes_to_bounds
from countroom.llm.corpus import read_table
from countroom.llm.pretokenizer import build_character_classes, split_pieces
from countroom.llm.tasks import map_text_batches, share
from countroom.llm.words import concat_utf8

MULTILINGUAL_TOKENIZER = "byte_bpe_multi_50k"

MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_PIECE_LENGTH = 64


class _BoundedCache(dict):
    """Memoizes a function's results for short keys.

    When full, it evicts the newest 25% of entries, since frequent keys tend to be inserted first.
    """

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            while 4 * len(self) > 3 * MAX_CACHE_ENTRIES:
                self.popitem()
        if len(key) <= _MAX_CACHED_PIECE_LENGTH:
            self[key] = value
        return value


class Tokenizer:
    """Byte-level BPE tokenizer whose merge ranks are also the token ids.

    Bytes are stored as Latin-1 strings, one character each, because the matcher requires strings.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self._classes = build_character_classes()
        self._ids = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._shorter = {token: self._longest_prefix(token) for token in self._ids}
        self._matcher = ahocorasick.Automaton()
        for token in self._ids:
            self._matcher.add_word(token, token)
        self._matcher.make_automaton()
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._compatible = _BoundedCache(self._survives_merging)
        self._packed_ids = _BoundedCache(self._pack_piece)

    def __reduce__(self):
        return type(self), (self.ranks,)

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_TOKENIZER, folder: str | None = None
    ) -> "Tokenizer":
        """Read ``<name>.tiktoken`` from a local ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
        entries = (
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize non-null texts, returning dictionary-encoded pieces and per-text offsets."""
        pieces, offsets = split_pieces(texts, self._classes)
        return pieces.dictionary_encode(), offsets

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as lists of token ids. Each distinct piece is encoded once."""
        pieces, piece_offsets = self.split(texts)
        data, byte_offsets = concat_utf8(
            self._pack(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(
            np.frombuffer(data, "<i4"), byte_offsets[piece_offsets] // 4
        )

    def token_counts(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece."""
        return pc.binary_length(self._pack(pieces)).to_numpy() // 4

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes; null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = pc.binary_join(to_list_array(tokens, sizes_to_bounds(sizes)), b"")
        return pc.if_else(ids.is_valid(), decoded, None)

    def _pack(self, pieces: pa.Array) -> pa.Array:
        packed = list(map(self._packed_ids.__getitem__, pieces.to_pylist()))
        return pa.array(packed, pa.large_binary())

    def _pack_piece(self, piece: bytes) -> bytes:
        piece_str = piece.decode("latin-1")
        tokens = [piece_str] if piece_str in self._ids else self._backtrack(piece_str)
        return struct.pack(f"<{len(tokens)}I", *map(self._ids.__getitem__, tokens))

    def _backtrack(self, piece: str) -> list[str]:
        size = len(piece)
        longest_prefix = self._shorter
        compatible = self._compatible
        longest_match = [""] * (size + 1)
        for end_index, token in self._matcher.iter(piece):
            longest_match[end_index + 1 - len(token)] = token

        # A prefix has only one compatible tokenization, so a failed position would fail again.
        failed = bytearray(size + 1)
        tokens = [""]
        position = 0
        token = longest_match[0]
        while position < size:
            if not token:
                failed[position] = True
                position -= len(tokens[-1])
                token = longest_prefix[tokens.pop()]
            elif failed[position + len(token)] or not compatible[tokens[-1], token]:
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position += len(token)
                token = longest_match[position]
        return tokens[1:]

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE on two tokens' bytes yields the same pair. The first may be empty."""
        get_rank = self._ids.get
        sentinel_rank = len(self._spellings)
        parts = list("".join(pair))
        ranks = [
            get_rank(left + right, sentinel_rank) for left, right in pairwise(parts)
        ]
        while (min_rank := min(ranks, default=sentinel_rank)) < sentinel_rank:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], sentinel_rank
                )
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], sentinel_rank)
        return parts == [token for token in pair if token]

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next(filter(self._ids.__contains__, prefixes), "")


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode each text with no truncation or special tokens. Null and empty texts yield no ids."""
    shared_tokenizer = share(tokenizer)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return shared_tokenizer.value.encode(texts)

    return map_text_batches(encode_texts, text, "array<int>")


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode each id array to bytes; null if the array is null or has a null or unknown id."""
    shared_tokenizer = share(tokenizer)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return shared_tokenizer.value.decode(id_lists)

    return arrow_udf(decode_ids, "binary")(ids)


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each ``text`` and decode it again, in one pass without a shuffle.

    Adds ``token_ids``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers)
    and ``decoded_sha256``, which matches the text's digest if the round trip is lossless. Existing
    columns with those names are overwritten. Null is treated as an empty string. Each input row
    produces one output row, so an empty input produces an empty result.
    """
    shared_tokenizer = share(tokenizer)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = shared_tokenizer.value.encode(texts)
        ids_per_text = np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])
        decoded = shared_tokenizer.value.decode(ids).to_pylist()
        return to_struct_array(
            ids=ids,
            of_ids=_sha256_digests(ids_per_text),
            of_bytes=_sha256_digests(decoded),
        )

    result = map_text_batches(
        round_trip, "text", "ids array<int>, of_ids string, of_bytes string"
    )
    return docs.withColumns(
        {
            "token_ids": result["ids"],
            "n_tokens": F.size(result["ids"]).cast("long"),
            "ids_sha256": result["of_ids"],
            "decoded_sha256": result["of_bytes"],
        }
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    tokenized_df = tokenize(read_table(spark, data_dir, "documents"), Tokenizer.load())
    return tokenized_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _sha256_digests(values: list[bytes | np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )
