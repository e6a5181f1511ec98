"""SQL views of the two standard reports, for analysts querying a store or its database copy."""

from typing import NamedTuple

from countroom.functions.parties import MAIN_PARTIES, PartyColumns
from countroom.store.database import Database
from countroom.store.parquet import Store
from countroom.tables import REPORT_TABLES, RESULTS

# There are only two vote types, so a shuffle join on them would skew all rows into two tasks.
BROADCAST_HINT = "/*+ BROADCAST(t) */"

_COUNTS_FROM_SQL = """
FROM `{results}` r
JOIN `{vote_types}` t ON t.`vote_type` = r.`vote_type`
JOIN `{candidates}` c ON c.`election_id` = r.`election_id` AND c.`{area_id}` = r.`{area_id}`
                     AND c.`ballot_position` = r.`candidate_id`
"""

_LOCATION_JOINS_SQL = """
JOIN `{areas}` a ON a.`election_id` = r.`election_id` AND a.`{area_id}` = r.`{area_id}`
JOIN `{booths}` b ON b.`election_id` = r.`election_id` AND b.`{area_id}` = r.`{area_id}`
                 AND b.`booth_id` = r.`booth_id`
"""

_DETAIL_VIEW_SQL = """
SELECT {hint} r.`election_id`, r.`{area_id}`, a.`{area_name}`, r.`booth_id`, b.`booth_name`,
       c.`ballot_position`, c.`ballot_name`, c.`party`, r.`vote_type`, t.`type`, r.`votes`
{counts} {places}
"""

# Some databases cannot group by or compare unbounded text columns. Names are therefore joined after
# aggregation, and a party code too long to match any party column is treated as no party.
_BOOTH_VIEW_SQL = """
SELECT r.`election_id`, r.`{area_id}`, a.`{area_name}`, r.`booth_id`, b.`booth_name`, {totals}
FROM (
    SELECT `election_id`, `{area_id}`, `booth_id`, {sums}
    FROM (
        SELECT {hint} r.`election_id`, r.`{area_id}`, r.`booth_id`, r.`vote_type`, r.`votes`,
               CASE WHEN LENGTH(c.`party`) <= {code_length} THEN UPPER(CAST(c.`party` AS {text}))
                    ELSE '' END AS `party_code`
        {counts}
    ) labelled
    GROUP BY `election_id`, `{area_id}`, `booth_id`
) r
{places}
"""


class ReportViews(NamedTuple):
    """Names of the detailed vote count view and the per-booth party totals view."""

    detail: str
    per_booth: str


def get_view_names(store: Store) -> ReportViews:
    """Return the names of the store's report views."""
    results_name = store.public_name(RESULTS)
    return ReportViews(f"vw_{results_name}", f"vw_{results_name}_booth")


def publish_views(store: Store, parties: PartyColumns = MAIN_PARTIES) -> ReportViews:
    """Create or replace both reports as temporary views in the Spark session.

    The views are stored as SQL text over the store's registered tables, which are refreshed on
    commit, so they reflect later loads without being republished. Loads from another application
    become visible after `Store.refresh`.
    """
    store.register(*REPORT_TABLES)
    for name, query in build_view_queries(
        store, parties, "STRING", hint=BROADCAST_HINT
    ).items():
        store.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
    return get_view_names(store)


def publish_database_views(
    store: Store, database: Database, parties: PartyColumns = MAIN_PARTIES
) -> ReportViews:
    """Create or replace both views over the store's published tables in ``database``."""
    database.replace_views(
        build_view_queries(store, parties, database.dialect.short_text_type)
    )
    return get_view_names(store)


def build_view_queries(
    store: Store,
    parties: PartyColumns,
    text_type: str,
    prefixed: bool = True,
    hint: str = "",
) -> dict[str, str]:
    """Return each view's SQL by name. Table names include the store's prefix if ``prefixed``."""
    views = get_view_names(store)
    template_args = {
        table.name: (
            store.public_name(table) if prefixed else store.stored_name(table.name)
        )
        for table in REPORT_TABLES
    }
    template_args |= {
        column: store.stored_name(column) for column in ("area_id", "area_name")
    }
    template_args |= {
        "counts": _COUNTS_FROM_SQL.format(**template_args),
        "places": _LOCATION_JOINS_SQL.format(**template_args),
        "hint": hint,
    }
    sum_exprs = parties.sums()
    booth_sql = _BOOTH_VIEW_SQL.format(
        **template_args,
        sums=", ".join(sum_exprs),
        totals=", ".join(f"r.{expr.split()[-1]}" for expr in sum_exprs),
        code_length=max(map(len, (*parties.primary, *parties.tcp))),
        text=text_type,
    )
    return {
        views.detail: _DETAIL_VIEW_SQL.format(**template_args),
        views.per_booth: booth_sql,
    }
