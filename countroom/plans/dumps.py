"""Import and export SQL dumps for a database that has one set of tables per election.

That database names its tables ``<prefix>_results`` and so on, has no ``election_id``, and calls
areas districts or wards. The ``elections`` table maps prefixes to elections; a prefix shared by
multiple elections is ignored. All elections are processed in one job.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from countroom.keys import ELECTION_KEY
from countroom.operators.details import BOOTH_DETAIL_COLUMNS
from countroom.operators.results import SENT_TYPE
from countroom.operators.skew import salted_join
from countroom.plans.load import plan_missing_tables, sync_heads
from countroom.scratch import materialize, materialize_with_counts, scratch_scope
from countroom.sources import sql_dump
from countroom.store.parquet import TableChange, Store
from countroom.tables import (
    AREAS,
    BOOTHS,
    CANDIDATES,
    DIMENSIONS,
    PARTIES,
    RESULTS,
    SYNCS,
    Table,
)
from countroom.threads import run_concurrently

REJECTED_STATEMENTS = Table("rejected_statements", "statement string, reason string")

ROWS_PER_STATEMENT = 1_000

# Columns of each dump table, in the order assumed when an INSERT has no column list.
_DUMP_COLUMNS = {
    SYNCS: "sync updated timestamp",
    AREAS: "area_id area_name enrolment counted declared_party declared_name",
    BOOTHS: "area_id booth_id name type in " + " ".join(BOOTH_DETAIL_COLUMNS[1:]),
    CANDIDATES: "area_id ballot_position ballot_name surname givennames party gender sitting",
    PARTIES: "code name",
    RESULTS: "id area_id booth_id candidate_id vote_type votes last_update",
}
# Maps store column names to dump column names where they differ. A dump may use either.
_COLUMN_ALIASES = {
    SYNCS: {"sync_no": "sync", "loaded_at": "timestamp"},
    BOOTHS: {"booth_name": "name", "booth_type": "type", "in_area": "in"},
    PARTIES: {"party_code": "code", "party_name": "name"},
}


def import_dump(store: Store, path: str, elections: DataFrame) -> None:
    """Import the dump files at ``path`` into the store in a single commit.

    Stored rows are newer, so existing keys are skipped, as are the dimensions of any election with
    a logged setup. The import is therefore idempotent. Duplicate keys in a dump are resolved by
    keeping the row that sorts highest. Later loads resume from the imported syncs.

    A statement with any error is written in full to `REJECTED_STATEMENTS` as ``not_an_insert``,
    ``malformed``, ``unknown_table``, ``bad_columns`` or ``bad_value``. Others are unaffected.
    """
    with store.lock, scratch_scope():
        store.refresh()
        raw_statements = sql_dump.read_statements(store.spark, path)
        table_names = _get_dump_table_names(elections)
        unknown_table_error = when(col("election_id").isNull(), "unknown_table")
        statements = materialize(
            salted_join(
                raw_statements, table_names, ["dump_table"], ["statement"], "left"
            )
            .withColumn("reason", coalesce("reason", unknown_table_error))
            .withColumn("statement_no", monotonically_increasing_id())
        )
        well_formed = statements.filter(col("reason").isNull())
        plans = run_concurrently(
            store.spark,
            lambda table: _plan_table_import(store, table, well_formed),
            _DUMP_COLUMNS,
        )
        changes = [change for change, _ in plans if change]

        errors = reduce(DataFrame.union, (table_errors for _, table_errors in plans))
        invalid = well_formed.drop("reason").join(errors, "statement_no")
        already_rejected = store.read(REJECTED_STATEMENTS)
        rejected = (
            statements.dropna(subset="reason")
            .unionByName(invalid)
            .select(already_rejected.columns)
        )
        rejected, counts = materialize_with_counts(
            rejected.subtract(already_rejected), new=lit(True)
        )
        if counts["new"]:
            changes.append(TableChange(REJECTED_STATEMENTS, rejected))
        store.commit(*plan_missing_tables(store), *changes)


def export_dump(
    tables: Mapping[Table, DataFrame], elections: DataFrame, path: str
) -> None:
    """Write the given columns of each table to a new directory as INSERTs of bounded size."""
    table_names = materialize(_get_dump_table_names(elections))

    def build_statements(table: Table, df: DataFrame) -> DataFrame:
        schema = df.drop(*ELECTION_KEY).schema
        batch_counts = df.groupBy(ELECTION_KEY).agg(
            ceil(count("*") / ROWS_PER_STATEMENT).alias("parts")
        )
        targets = table_names.filter(col("table_name") == table.name).join(
            batch_counts, ELECTION_KEY
        )
        literals = (
            sql_dump.to_literal(col(field.name), field.dataType) for field in schema
        )
        statement = sql_dump.build_insert_statement(
            col("dump_table"),
            array(*map(_column_name_by_area_word, schema.names)),
            collect_list(concat_ws(",", *literals)),
        )
        return (
            salted_join(df, targets, ELECTION_KEY, table.key)
            .groupBy("dump_table", "area_word", pmod(xxhash64(*table.key), "parts"))
            .agg(statement.alias("statement"))
            .select("statement")
        )

    reduce(
        DataFrame.union, (build_statements(*item) for item in tables.items())
    ).write.text(path)


def profile_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows, nulls, characters and votes per table and election, for reconciliation."""

    def compute_metrics(table: Table, df: DataFrame) -> DataFrame:
        null_count = sum(col(name).isNull().cast("long") for name in df.columns)
        lengths = (
            zeroifnull(length(name)) for name, dtype in df.dtypes if dtype == "string"
        )
        votes = zeroifnull("votes") if table is RESULTS else lit(None).cast("int")
        return df.groupBy(lit(table.name).alias("table_name"), *ELECTION_KEY).agg(
            count("*").alias("row_count"),
            F.sum(null_count).alias("null_cells"),
            F.sum(sum(lengths, lit(0).cast("long"))).alias("text_length"),
            F.sum(votes).alias("vote_sum"),
        )

    return reduce(DataFrame.union, (compute_metrics(*item) for item in tables.items()))


def _get_dump_table_names(elections: DataFrame) -> DataFrame:
    """Return the ``dump_table`` name for each election and ``table_name``."""
    prefix_count = count("*").over(Window.partitionBy("prefix"))
    table_name = explode(lit([table.name for table in _DUMP_COLUMNS])).alias(
        "table_name"
    )
    election_tables = (
        elections.withColumn("users", prefix_count)
        .filter("users = 1")
        .select("*", table_name)
    )
    area_suffix = when(col("table_name") == AREAS.name, concat("area_word", lit("s")))
    dump_table = concat_ws("_", "prefix", coalesce(area_suffix, "table_name")).alias(
        "dump_table"
    )
    return election_tables.select(dump_table, *ELECTION_KEY, "area_word", "table_name")


def _column_name_by_area_word(column: str) -> Column:
    names = {"area_id": concat("area_word", lit("_id")), "area_name": col("area_word")}
    return names.get(column, lit(column))


def _plan_table_import(
    store: Store, table: Table, statements: DataFrame
) -> tuple[TableChange | None, DataFrame]:
    """Return the change that inserts new rows (or None) and each invalid statement's error."""
    df = _parse_typed_rows(table, statements.filter(col("table_name") == table.name))
    df, counts = materialize_with_counts(df, sound=col("reason").isNull())
    invalid_by_statement = df.dropna(subset="reason").groupBy("statement_no")
    errors = invalid_by_statement.agg(F.min("reason").alias("reason"))
    if not counts["sound"]:
        return None, errors

    df = df.join(errors, "statement_no", "anti")
    key = list(table.key)
    if table in DIMENSIONS and not store.is_blank(SYNCS):
        elections_with_setup = (
            sync_heads(store, df).dropna(subset="last_setup").select(ELECTION_KEY)
        )
        df = salted_join(df, elections_with_setup, ELECTION_KEY, key, "anti")
    if not store.is_blank(table):
        df = df.join(store.read(table, within=df.select(ELECTION_KEY)), key, "anti")
    if store.version and df.isEmpty():
        return None, errors

    values = struct(*df.drop(*key, "statement_no", "reason").columns)
    df = df.groupBy(key).agg(F.max(values).alias("values")).select(*key, "values.*")
    if table is RESULTS:
        initial_position = expr("struct(NULL, NULL, 0, 0)").cast(SENT_TYPE)
        df = df.withColumns(
            {"first_sent": initial_position, "last_sent": initial_position}
        )
    return TableChange(table, df), errors


def _parse_typed_rows(table: Table, statements: DataFrame) -> DataFrame:
    """Parse statements into rows with the table's column types and any rejection ``reason``."""
    aliases = _COLUMN_ALIASES.get(table, {})
    dump_cols = _DUMP_COLUMNS[table].split()
    fields = [
        field
        for field in table.struct
        if aliases.get(field.name, field.name) in dump_cols
    ]
    default_cols = array(*map(_column_name_by_area_word, dump_cols))
    insert_cols = coalesce("columns", default_cols)

    def find_position(name: str) -> Column:
        names = {name, aliases.get(name, name)}
        return greatest(
            lit(0),
            *(array_position(insert_cols, _column_name_by_area_word(n)) for n in names),
        )

    known_cols = array_intersect(
        insert_cols, concat(default_cols, array(*map(lit, aliases)))
    )
    indexed = statements.select(
        *ELECTION_KEY,
        "statement_no",
        "rows",
        when(size(known_cols) == size(insert_cols), size(insert_cols)).alias("width"),
        *(
            (find_position(field.name) - 1).cast("int").alias(field.name)
            for field in fields
        ),
    )
    df = indexed.withColumn("rows", explode_outer(sql_dump.split_rows("rows")))
    df = df.withColumn("literals", sql_dump.split_values("rows"))
    df = df.withColumns({field.name: get("literals", field.name) for field in fields})

    typed_cols = {
        field.name: sql_dump.from_literal(col(field.name), field.dataType)
        for field in fields
    }
    is_null = {
        field.name: sql_dump.is_null_literal(col(field.name), field.dataType)
        for field in fields
    }
    is_invalid = (
        typed_cols[name].isNull() & (~is_null[name] | (name in table.key))
        for name in typed_cols
    )
    reason = when(~size("literals").eqNullSafe(col("width")), "bad_columns")
    reason = reason.when(reduce(operator.or_, is_invalid), "bad_value")
    values = (value.alias(name) for name, value in typed_cols.items())
    return df.select(*ELECTION_KEY, *values, "statement_no", reason.alias("reason"))
