"""Join a narrow lookup table to a large, wide table, shuffling the wide table only if necessary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from countroom.operators.skew import skew_join
from countroom.scratch import materialize

BROADCAST_ENTRIES = 500_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    entries: Column | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key``, preserving the column order of ``rows``.

    The lookup is materialized and its size measured. Each row counts as one entry of a few dozen
    bytes, or as the number given by ``entries``. Up to `BROADCAST_ENTRIES` the lookup is broadcast;
    above that, both sides are shuffled. If the join key may be skewed, set ``spread_by`` to a
    column that varies within a key, and hot keys are salted in proportion to their row counts.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    lookup = materialize(lookup)
    n_entries = (
        lookup.count()
        if entries is None
        else lookup.agg(F.sum(entries)).first()[0] or 0
    )
    if n_entries <= BROADCAST_ENTRIES:
        joined = rows.join(broadcast(lookup), key, how)
    elif spread_by is None:
        joined = rows.join(lookup, key, how)
    else:
        joined = skew_join(rows, lookup, [key], [spread_by], how)
    column_names = dict.fromkeys([*rows.columns, *joined.columns])
    return joined.select(*(f"`{name.replace('`', '``')}`" for name in column_names))
