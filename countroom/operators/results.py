"""Row schema and upsert logic for the stored results table.

Each row tracks the positions of its key's first and last updates. This makes the upsert
idempotent and independent of batching and input order, so a load can append its rows without
reading the existing ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by, struct, when

from countroom.keys import RESULT_KEY
from countroom.operators.skew import task_count
from countroom.operators.votes import infer_update_sort_key

# Sorts in arrival order. Imported history has no archive, so it sorts before every archive.
SENT_TYPE = "struct<arrived_at timestamp_ntz, archive_id bigint, sync_no bigint, row_pos bigint>"

# A key's latest imported (non-archive) count. Imported counts may be missing from the history, so
# the count is retained when an archive overwrites it, in case that archive is withdrawn.
IMPORT_TYPE = "struct<sync_no bigint, row_pos bigint, votes int>"
LAST_IMPORT = """
    if(last_sent.archive_id IS NULL,
       named_struct('sync_no', last_sent.sync_no, 'row_pos', last_sent.row_pos, 'votes', votes),
       overwritten_import)
"""

# Merge expressions for rows with the same key: last write wins, even if the count is null.
RESULT_MERGE = {
    "votes": "max_by(votes, last_sent)",
    "last_update": "min_by(last_update, first_sent)",
    "first_sent": "min(first_sent)",
    "last_sent": "max(last_sent)",
    "overwritten_import": f"if(count(last_sent.archive_id) > 0, max({LAST_IMPORT}), NULL)",
}

# Columns exposed to readers of the results table.
RESULT_COLUMNS = [*RESULT_KEY, "votes", "last_update"]


def reduce_to_results(
    updates: DataFrame,
    order: Column | None = None,
    dealt_by: Sequence[str] = RESULT_KEY,
) -> DataFrame:
    """Aggregate vote updates into one results table row per key.

    ``last_update`` is the time the key was first loaded; overwrites do not change it.
    Rows read directly from archives have an ``archive_id``. If the sort key is known, pass it as
    ``order`` to skip the check in `infer_update_sort_key`.

    Rows are repartitioned by ``dealt_by``, which should be the table's bucket columns; pass an
    empty sequence if they are already partitioned that way. The shuffle precedes aggregation
    because a partially aggregated row is three times the size of a raw update, and the longer the
    history, the fewer rows of a key share a map task.
    """
    order = infer_update_sort_key(updates) if order is None else order
    has_archive_id = "archive_id" in updates.columns

    def build_update_position(
        agg_fn: Callable[[str, Column], Column], sync_no: Column
    ) -> Column:
        archive_id = lit(None)
        if has_archive_id:
            archive_id = agg_fn("archive_id", order)
            sync_no = agg_fn("sync_no", order)
        arrived_at = when(archive_id.isNotNull(), agg_fn("loaded_at", order))
        return struct(arrived_at, archive_id, sync_no, agg_fn("row_pos", order)).cast(
            SENT_TYPE
        )

    if dealt_by:
        updates = updates.repartition(task_count(updates.sparkSession), *dealt_by)
    return updates.groupBy(RESULT_KEY).agg(
        max_by("votes", order).alias("votes"),
        min_by("loaded_at", order).alias("last_update"),
        build_update_position(min_by, F.min("sync_no")).alias("first_sent"),
        build_update_position(max_by, F.max("sync_no")).alias("last_sent"),
    )
