"""The standard detail and booth summary reports, plus point-in-time election night results."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from countroom.functions.parties import MAIN_PARTIES, PartyColumns
from countroom.operators.labels import label_results, summarize_booths
from countroom.operators.votes import ELECTION_NIGHT_CUT_OFF, votes_on_polling_day
from countroom.sources.election_data import ElectionData


def results_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current vote counts labelled with area, booth, candidate, party and vote type."""
    data = ElectionData(spark, data_dir)
    return label_results(data.results, data.areas, data.booths, data.candidates)


def booth_summary(
    spark: SparkSession, data_dir: str, parties: PartyColumns = MAIN_PARTIES
) -> DataFrame:
    """Return primary and two-candidate-preferred totals by party for each booth."""
    data = ElectionData(spark, data_dir)
    return summarize_booths(
        data.results, data.areas, data.booths, data.candidates, parties
    )


def results_as_of(
    spark: SparkSession, data_dir: str, cut_off: time = ELECTION_NIGHT_CUT_OFF
) -> DataFrame:
    """Return the results table as of ``cut_off`` on each election's polling day."""
    data = ElectionData(spark, data_dir)
    return votes_on_polling_day(data.vote_updates, data.elections, cut_off)
