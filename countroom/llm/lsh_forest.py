"""An LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted MinHash labels.

In each tree a set's label is a sequence of MinHash values, and two sets match on each value with
a probability equal to their similarity. Sorting the labels puts every set next to those that share
the longest prefix with it. The sets that share the first `LSHForest.root_depth` values form a
*region*. A small region is one leaf. An oversized region is split on successive values until its
leaves are small enough. The sort is range-partitioned, so even the largest region is distributed
over many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from countroom.llm.arrays import GOLDEN, run_bounds, mix64
from countroom.llm.shingles import ShingleSimilarity
from countroom.operators.skew import task_count
from countroom.scratch import materialize

# After its root, a label has this many more values, of 16 bits each, packed into one integer.
_TAIL_DEPTH = 4
_TAIL_BITS = 16

_SEARCH_RESULT_SCHEMA = "doc_id bigint, size bigint, region bigint, neighbour bigint, depth int, sure boolean"


@dataclass(frozen=True)
class LSHForest:
    """The parameters of an LSH forest.

    Two sets of similarity s share no region with probability (1 - s ** root_depth) ** trees: by
    default 5e-6 at 0.75, and 5e-8 at 0.8.
    """

    trees: int = 32
    root_depth: int = 4
    leaf_size: int = 4

    def labels(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's root and tail in every tree. Labels of empty sets are meaningless."""
        is_nonempty = np.diff(bounds) > 0
        depth = self.root_depth + _TAIL_DEPTH
        starts = bounds[:-1][is_nonempty]
        seeds = mix64(np.arange(1, depth * self.trees + 1, dtype=np.uint64) * GOLDEN)
        values = hashes.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(values)
        minhashes = np.zeros((len(seeds), len(is_nonempty)), np.uint64)
        for minhash, multiplier in zip(
            minhashes, seeds.astype(np.uint32) | np.uint32(1)
        ):
            minhash[is_nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), starts
            )
        levels = mix64(minhashes + seeds[:, None]).reshape(depth, self.trees, -1)

        roots = levels[: self.root_depth].sum(axis=0)
        tails = np.zeros_like(roots)
        for level in levels[self.root_depth :]:
            tails = tails << np.uint64(_TAIL_BITS) | level >> np.uint64(64 - _TAIL_BITS)
        return roots.T.astype(np.int64), tails.T.astype(np.int64)

    def read(
        self, similarity: ShingleSimilarity, root, tail, doc_id, size
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs from a batch of sorted entries.

        Members of oversized regions or regions at a batch boundary are also paired with themselves.
        """
        # prefix_ids[d] identifies the runs of entries that share the root and d tail values.
        tail_prefixes = [
            tail >> _TAIL_BITS * remaining for remaining in reversed(range(_TAIL_DEPTH))
        ]
        runs = [
            run_bounds(root),
            *(run_bounds(root, prefix) for prefix in tail_prefixes),
        ]
        prefix_ids = np.stack(
            [np.repeat(bounds[:-1], np.diff(bounds)) for bounds in runs]
        )
        run_sizes = np.stack(
            [np.repeat(np.diff(bounds), np.diff(bounds)) for bounds in runs]
        )
        leaf_depth = (run_sizes[:-1] > self.leaf_size).sum(axis=0)
        # A region at either end of the batch may continue in another batch.
        is_whole_region = (leaf_depth == 0) & (root != root[0]) & (root != root[-1])

        def build_pairs(
            indices: np.ndarray, offset: int, depth: np.ndarray
        ) -> pa.RecordBatch:
            depth = (self.root_depth + depth[indices]).astype(np.int32)
            columns = [
                doc_id[indices],
                size[indices],
                root[indices],
                doc_id[indices + offset],
                depth,
                is_whole_region[indices],
            ]
            return pa.record_batch(
                columns,
                [field.split()[0] for field in _SEARCH_RESULT_SCHEMA.split(",")],
            )

        yield build_pairs(np.flatnonzero(~is_whole_region), 0, leaf_depth)
        for offset in range(1, self.leaf_size):
            common_depth = (prefix_ids[:, offset:] == prefix_ids[:, :-offset]).sum(
                axis=0
            ) - 1
            is_neighbour = common_depth >= (leaf_depth[offset:] if offset > 1 else 0)
            sizes = size[offset:], size[:-offset]
            is_size_compatible = similarity.reached(np.minimum(*sizes), *sizes)
            yield build_pairs(
                np.flatnonzero(is_neighbour & is_size_compatible), offset, common_depth
            )


def search_forest(
    forest: LSHForest, sketches: DataFrame, similarity: ShingleSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Sort ``sketches`` (``doc_id``, ``size``, ``roots``, ``tails``) and find candidate pairs.

    The first result has a row ``(doc_id, neighbour, depth, sure)`` for each tree in which two
    sets of compatible size share a leaf or are adjacent, with a common prefix of ``depth``
    values. ``sure`` is true if the leaf is a whole region. The second result lists the members
    ``(region, doc_id, size)`` of all other regions, where the leaf search may miss pairs.
    """
    label = arrays_zip(col("roots").alias("root"), col("tails").alias("tail"))
    sort_keys = ["root", "tail", "doc_id"]
    entries = (
        sketches.select(inline(label), "doc_id", "size")
        .repartitionByRange(task_count(sketches.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def scan_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from forest.read(
                similarity, *(column.to_numpy() for column in batch.columns)
            )

    candidates = materialize(entries.mapInArrow(scan_leaves, _SEARCH_RESULT_SCHEMA))
    is_pair = col("neighbour") != col("doc_id")
    return (
        candidates.filter(is_pair).select("doc_id", "neighbour", "depth", "sure"),
        candidates.filter(~is_pair & ~col("sure")).select("region", "doc_id", "size"),
    )
