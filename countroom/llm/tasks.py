"""Run array code inside Spark tasks, on pieces of bounded size."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import DataType

from countroom.llm.arrays import run_bounds
from countroom.operators.skew import task_count

PIECE_BYTES = 2 * 1024 * 1024


class _PickleByValue:
    """Unpickles as the wrapped object, whose class travels with it."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and keeps it."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array], text: Column | str, returns: DataType | str
) -> Column:
    """The column of ``compute``'s values, one per text.

    ``compute`` gets whole texts, about `PIECE_BYTES` at a time. Null arrives as the empty text,
    and bytes that are not UTF-8 as U+FFFD. All other columns stay in the JVM.
    """

    def in_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_text_batches(batch))

    in_pieces.__name__ = compute.__name__
    text = col(text) if isinstance(text, str) else text
    return arrow_udf(in_pieces, returns)(make_valid_utf8(text.cast("string")))


def iter_text_batches(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes, never cutting a text; nulls become empty."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    for start, end in pairwise(run_bounds(ends // size)):
        yield texts[start:end].fill_null("")


def map_groups(
    rows: DataFrame,
    key: list[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    """Call ``compute(batch, bounds)`` on batches of whole groups, which must be of bounded size.

    Group ``i`` is ``batch[bounds[i]:bounds[i + 1]]``, and the key columns are integers. Unlike
    ``applyInArrow`` this does not pay for a call per group, which matters when most are tiny.
    """

    def bounds_of(batch: pa.RecordBatch) -> np.ndarray:
        return run_bounds(*(batch[name].to_numpy() for name in key))

    def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            batch = pa.concat_batches([*unfinished, batch])
            bounds = bounds_of(batch)[:-1]
            if len(bounds) > 1:
                yield from compute(batch[: bounds[-1]], bounds)
            unfinished = [batch[bounds[-1] :]] if len(bounds) else []
        for batch in unfinished:
            yield from compute(batch, bounds_of(batch))

    in_groups.__name__ = compute.__name__
    grouped = rows.repartition(
        task_count(rows.sparkSession), *key
    ).sortWithinPartitions(*key)
    return grouped.mapInArrow(in_groups, returns)
