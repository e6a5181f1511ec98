"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so a batch of changes is aggregated to one delta row per group and added to
the latest totals. The cost of a batch depends on its own size, never on that of the corpus. A
ledger's folder contains::

    tables/<name>/      the deltas of a batch, or the totals after applying one
    commits/<n>.json    the id of the n-th batch, and the names of its two tables

A batch takes effect as soon as its commit file appears. Tables from a batch that failed before
committing are never read. Commits are idempotent: a committed batch id is not applied again.
"""

import json
from collections.abc import Mapping
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, map_from_arrays, zeroifnull

from countroom.llm.arrays import reduce_segments, rows_as_lists
from countroom.llm.bpe import Tokenizer
from countroom.llm.tasks import map_text_batches, share
from countroom.sources.folders import Folder

GROUP_KEY = ["source", "lang", "tokenizer"]

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, Tokenizer]) -> DataFrame:
    """Return ``doc_id``, `GROUP_KEY` and ``n_tokens`` for each row and named tokenizer version.

    Null and empty texts have no tokens. Rows are not deduplicated, and other columns are ignored.
    """
    broadcast = share(list(tokenizers.values()))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pieces, bounds = broadcast.value[0].split(texts)
        tokens_per_piece = np.column_stack(
            [tokenizer.token_counts(pieces.dictionary) for tokenizer in broadcast.value]
        )
        return rows_as_lists(
            reduce_segments(
                tokens_per_piece.take(pieces.indices.to_numpy(), axis=0), bounds
            )
        )

    names = lit(list(tokenizers))
    counts = map_text_batches(count_batch_tokens, "text", "array<bigint>")
    exploded = explode_outer(map_from_arrays(names, counts)).alias(
        "tokenizer", "n_tokens"
    )
    return docs.select("doc_id", "source", "lang", exploded)


class TokenLedger:
    """Token totals stored in the folder ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._commits: list[dict] = []

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for every `GROUP_KEY` that has documents."""
        return self._totals_after(self._refresh())

    def commit(
        self,
        batch_id: str,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. Return False without reading it if its id is already committed.

        Each row represents one document and has the `GROUP_KEY` columns and ``n_tokens``; revised
        rows also have ``previous_tokens``. To move a document to another group, delete and insert
        it. Null is a valid key value, a null count is treated as 0, and other columns are ignored.
        A batch may be empty. Raises ``ValueError`` if it removes more than a group contains.
        """
        tokens = zeroifnull("n_tokens")
        prev_tokens = zeroifnull("previous_tokens")
        changes = (
            (inserted, 1, tokens),
            (deleted, -1, -tokens),
            (revised, 0, tokens - prev_tokens),
        )
        delta_dfs = [
            _to_deltas(df, *deltas) for df, *deltas in changes if df is not None
        ]
        delta_name = None
        while batch_id not in (commit["batch_id"] for commit in self._refresh()):
            delta_name = delta_name or self._write(delta_dfs)
            totals_name = self._write(
                [self._totals_after(self._commits), self._read(delta_name)]
            )
            _validate_totals(self._read(totals_name), batch_id)
            entry = json.dumps(
                {"batch_id": batch_id, "delta": delta_name, "totals": totals_name}
            )
            try:
                self._folder.write_new_text(_commit_path(len(self._commits)), entry)
            except FileExistsError:
                continue  # A concurrent writer committed first; retry the same delta on its totals.
            return True
        return False

    def _refresh(self) -> list[dict]:
        while self._folder.has(path := _commit_path(len(self._commits))):
            self._commits.append(json.loads(self._folder.read_text(path)))
        return self._commits

    def _totals_after(self, commits: list[dict]) -> DataFrame:
        return self._read(commits[-1]["totals"]) if commits else self._nothing()

    def _nothing(self) -> DataFrame:
        return self._spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._folder.uri}/tables/{name}"
        )

    def _write(self, dfs: list[DataFrame]) -> str:
        """Write per-group sums to a new table, omitting all-zero groups, and return its name."""
        name = uuid4().hex
        combined = reduce(DataFrame.union, dfs, self._nothing())
        sums = combined.groupBy(GROUP_KEY).agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        nonzero_sums = sums.filter((col("n_documents") != 0) | (col("n_tokens") != 0))
        nonzero_sums.write.parquet(f"{self._folder.uri}/tables/{name}")
        return name


def _to_deltas(df: DataFrame, document_delta: int, token_delta: Column) -> DataFrame:
    key_cols = (col(name).cast("string") for name in GROUP_KEY)
    return df.select(
        *key_cols, lit(document_delta).cast("long"), token_delta.cast("long")
    )


def _validate_totals(totals: DataFrame, batch_id: str) -> None:
    if invalid_row := totals.filter(
        (col("n_documents") <= 0) | (col("n_tokens") < 0)
    ).first():
        raise ValueError(
            f"Batch {batch_id!r} does not fit the ledger: it would leave {invalid_row}."
        )


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"
