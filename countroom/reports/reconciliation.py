"""Reconcile stored vote counts with the dimension tables, the official totals and each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from countroom.functions.numbers import safe_divide, sums
from countroom.keys import (
    AREA_KEY,
    BOOTH_KEY,
    CANDIDATE_KEY,
    VOTE_TYPE_PRIMARY,
    RESULT_KEY,
    VOTE_TYPE_TCP,
)
from countroom.operators.details import (
    AREA_NAME_KEY,
    get_latest_booth_details,
    with_name_key,
)
from countroom.operators.labels import key_by_candidate_id
from countroom.operators.leaders import get_area_leads
from countroom.operators.votes import sum_votes_by, vote_type_aggregates
from countroom.sources.election_data import ElectionData


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows excluded from reports because their area, booth or candidate is unknown."""
    data = ElectionData(spark, data_dir)
    return find_orphans(data.results, data.areas, data.booths, data.candidates)


def outstanding_booths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booths that have not yet reported primary or TCP votes."""
    data = ElectionData(spark, data_dir)
    return find_outstanding_booths(data.results, data.booths)


def booth_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each booth's primary votes with its TCP votes and official totals."""
    data = ElectionData(spark, data_dir)
    return reconcile_booths(data.results, data.booth_details)


def declared_vs_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each declared winner with the leading candidate in the stored results."""
    data = ElectionData(spark, data_dir)
    return check_declarations(data.results, data.areas, data.candidates)


def turnout_informality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout and the informal ballot rate per area, based on official booth counts."""
    data = ElectionData(spark, data_dir)
    return official_turnout(data.areas, data.booth_details)


def find_orphans(
    results: DataFrame, areas: DataFrame, booths: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return rows with an unmatched dimension key or unknown vote type, with one flag per check."""
    lookups = {
        "candidate_missing": key_by_candidate_id(candidates).select(CANDIDATE_KEY),
        "area_missing": areas.select(AREA_KEY),
        "booth_missing": booths.select(BOOTH_KEY),
    }
    for flag, dimension_keys in lookups.items():
        joined = results.join(
            dimension_keys.withColumn(flag, lit(False)), dimension_keys.columns, "left"
        )
        results = joined.fillna({flag: True})
    flags = ["area_missing", "booth_missing", "candidate_missing", "type_unknown"]
    flagged = results.withColumn(
        "type_unknown", ~col("vote_type").isin(VOTE_TYPE_PRIMARY, VOTE_TYPE_TCP)
    )
    return flagged.filter(greatest(*flags)).select(*RESULT_KEY, "votes", *flags)


def find_outstanding_booths(results: DataFrame, booths: DataFrame) -> DataFrame:
    """Return known booths with missing results, marked ``no_rows``, ``no_primary`` or ``no_tcp``."""
    status = (
        when(col("primary_votes").isNull(), "no_rows")
        .when(col("primary_votes") <= 0, "no_primary")
        .when(col("tcp_votes") <= 0, "no_tcp")
    )
    return (
        booths.join(sum_votes_by(results, BOOTH_KEY), BOOTH_KEY, "left")
        .select(*BOOTH_KEY, "booth_name", status.alias("status"), "primary_votes")
        .dropna(subset="status")
        .fillna({"primary_votes": 0})
    )


def reconcile_booths(results: DataFrame, booth_details: DataFrame) -> DataFrame:
    """List failed checks in ``problems`` for each booth with results. Checks on null values pass."""
    has_tcp = (col("vote_type") == VOTE_TYPE_TCP) & col("votes").isNotNull()
    totals = results.groupBy(BOOTH_KEY).agg(
        *vote_type_aggregates(), count_if(has_tcp).alias("tcp_candidates")
    )
    formal_gap = col("primary_votes") - col("formal")
    failure_conditions = {
        "tcp_over_primary": col("tcp_votes") > col("primary_votes"),
        "not_a_pair": ~col("tcp_candidates").isin(0, 2),
        "formal_differs": formal_gap != 0,
        "bad_total": col("formal").cast("bigint") + col("informal") != col("total"),
    }
    problems = array_compact(
        array(
            *(when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    official_totals = get_latest_booth_details(
        booth_details, "formal", "informal", "total"
    )
    return totals.join(official_totals, BOOTH_KEY, "left").select(
        *totals.columns, formal_gap.alias("formal_gap"), problems.alias("problems")
    )


def match_declared_candidates(areas: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count candidates matching each area's declared name; set ``declared_id`` if exactly one does."""
    declared = with_name_key(areas, "declared_name").select(AREA_NAME_KEY).dropna()
    match_count = count("ballot_position")
    return (
        declared.join(with_name_key(candidates), AREA_NAME_KEY, "left")
        .groupBy(AREA_NAME_KEY)
        .agg(
            match_count.alias("namesakes"),
            when(match_count == 1, F.min("ballot_position")).alias("declared_id"),
        )
        .drop("name_key")
    )


def check_declarations(
    results: DataFrame, areas: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return a ``verdict`` per declared area on whether the declared winner leads the count."""
    verdict = (
        when(col("namesakes") == 0, "unknown_name")
        .when(col("namesakes") > 1, "ambiguous_name")
        .when(col("leader_id").isNull(), "no_count")
        .when(col("leader_id") == col("declared_id"), "agrees")
        .otherwise("differs")
    )
    joined = match_declared_candidates(areas, candidates).join(
        get_area_leads(results), AREA_KEY, "left"
    )
    return joined.select(
        *AREA_KEY, "declared_id", "leader_id", verdict.alias("verdict")
    )


def official_turnout(areas: DataFrame, booth_details: DataFrame) -> DataFrame:
    """Compute turnout and informal rate per area from booths with both formal and informal counts."""
    count_columns = ["booth_count", "formal", "informal"]
    totals = (
        get_latest_booth_details(booth_details, "formal", "informal")
        .dropna()
        .groupBy(AREA_KEY)
        .agg(count("*").alias("booth_count"), *sums("formal", "informal"))
    )
    total_ballots = col("formal") + col("informal")
    return (
        areas.join(totals, AREA_KEY, "left")
        .fillna(0, count_columns)
        .select(
            *AREA_KEY,
            *count_columns,
            safe_divide(total_ballots, "enrolment").alias("turnout"),
            safe_divide("informal", total_ballots).alias("informal_rate"),
        )
    )
