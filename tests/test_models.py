"""Evaluate models on holdout rows, or against reference implementations on small synthetic data."""

import random
from collections import defaultdict
from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    substring,
    when,
    zeroifnull,
)

from countroom.models import transitions
from countroom.models.anomalies import (
    count_anomaly_scores,
    assign_holdout_elections,
    score_reports,
)
from countroom.models.distribution import (
    distribute_preferences,
    preference_distribution,
)
from countroom.models.final_count import final_count_forecast
from countroom.models.fitting import fit_logistic_regression, is_holdout
from countroom.models.identities import candidate_identity_resolution, resolve_people
from countroom.models.preference_flows import fit_preference_flows, preference_flow_fit
from countroom.models.profiles import booth_profile_clusters, cluster_booths
from countroom.models.seats import (
    predict_seat_probabilities,
    seat_total_forecast,
    forecast_seat_totals,
)
from countroom.models.tcp_share import predict_tcp_shares, tcp_share_model
from countroom.models.winners import early_winner_model
from countroom.operators.leaders import get_leading_parties
from countroom.plain_sql import statement
from countroom.reports.candidates import build_candidacies
from countroom.reports.standings import area_margins
from countroom.sources.election_data import ElectionData
from countroom.streaming.counts import BOOTH_REPORT
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

AREA = ["election_id", "area_id"]
GROUPS = ["ALP", "LNP", "GRN", "ONP", "OTH"]
SHARES = [f"fp_{group.lower()}" for group in GROUPS]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=4)


def make_summary_row(election, booth, primaries, tcp_alp=0, tcp_lnp=0):
    votes = [
        int(n)
        for n in (*primaries, sum(primaries), tcp_alp, tcp_lnp, tcp_alp + tcp_lnp)
    ]
    return (election, 1, "Area", booth, f"Booth {booth}", *votes)


def summary(spark, rows):
    return spark.createDataFrame(rows, BOOTH_REPORT.schema)


def mean_error(predicted, actual, power=1):
    return ((predicted - actual).abs() ** power).mean(skipna=False)


def test_tcp_share_beats_primary_share_baseline(spark, large_sample_dir):
    booths = ElectionData(spark, large_sample_dir).booth_summary
    pdf = (
        tcp_share_model(spark, large_sample_dir)
        .join(booths, [*AREA, "booth_id"])
        .toPandas()
    )
    assert (
        len(pdf) == booths.where("fp_votes > 0 AND fp_alp > 0 AND fp_lnp > 0").count()
    )
    holdout = pdf[pdf.held_out & pdf.actual.notna()]
    baseline = holdout.fp_alp / (holdout.fp_alp + holdout.fp_lnp)
    assert mean_error(holdout.predicted, holdout.actual) <= 0.8 * mean_error(
        baseline, holdout.actual
    )


def test_tcp_share_ignores_holdout_counts(spark, sample_dir):
    booths = ElectionData(spark, sample_dir).booth_summary
    corrupted = booths.withColumn(
        "tcp_alp", when(is_holdout(), 1).otherwise(col("tcp_alp"))
    )
    expected, actual = (
        predict_tcp_shares(df).drop("actual") for df in (booths, corrupted)
    )
    assert_same_rows(actual, expected)


def test_early_winner_beats_early_share_baseline(spark, large_sample_dir):
    pdf = early_winner_model(spark, large_sample_dir).toPandas()
    assert np.allclose(
        pdf.groupby(AREA)[["probability", "early_share", "won"]].sum(), 1
    )
    holdout = pdf[pdf.held_out]
    baseline_error = mean_error(holdout.early_share, holdout.won, power=2)
    assert mean_error(holdout.probability, holdout.won, power=2) <= 0.9 * baseline_error


def test_final_count_beats_scaled_early_count_baseline(spark, large_sample_dir):
    pdf = final_count_forecast(spark, large_sample_dir).toPandas()
    train = pdf[~pdf.held_out]
    holdout = pdf[pdf.held_out]
    baseline = holdout.early_votes * train.final_votes.sum() / train.early_votes.sum()
    baseline_error = mean_error(baseline, holdout.final_votes)
    assert mean_error(holdout.predicted, holdout.final_votes) <= 0.7 * baseline_error


def test_seat_forecast_intervals_cover_outcome_and_error_decreases(
    spark, large_sample_dir
):
    data = ElectionData(spark, large_sample_dir)
    seats_won = (
        get_leading_parties(data.results, data.candidates)
        .groupBy("election_id", "party")
        .count()
    )
    forecast = seat_total_forecast(spark, large_sample_dir).where("held_out")
    pdf = (
        forecast.join(seats_won, ["election_id", "party"], "left")
        .fillna({"count": 0})
        .toPandas()
    )
    assert pdf["count"].between(pdf.low_seats, pdf.high_seats).mean() >= 0.9

    error = (pdf.expected_seats - pdf["count"]).abs()
    syncs = pdf.groupby("election_id").sync_no
    first_mae, last_mae = (
        error[pdf.sync_no == syncs.transform(agg)].mean() for agg in ("min", "max")
    )
    has_majority = 2 * pdf["count"] > pdf.total_seats
    assert last_mae < 0.7 * first_mae
    assert (
        (pdf.majority_probability - has_majority) ** 2
    ).mean() < 0.5 * has_majority.var()


def test_area_is_scored_before_counting_and_rescored_only_on_change(spark, sample_dir):
    data = ElectionData(spark, sample_dir)
    candidate = data.candidates.join(data.areas, ["election_id", "area_id"]).first()
    update_rows = [
        (
            candidate.election_id,
            sync_no,
            0,
            candidate.area_id,
            1,
            candidate.ballot_position,
            1,
            votes,
            None,
        )
        for sync_no, votes in enumerate([0, 4, 4, 4, 9, 9], start=1)
    ]
    updates = spark.createDataFrame(update_rows, data.vote_updates.schema)
    probabilities = predict_seat_probabilities(
        updates, data.areas, data.booths, data.candidates, data.elections
    )
    assert collect_sorted_rows(probabilities.select("sync_no").distinct()) == [
        (None,),
        (2,),
        (5,),
    ]


def test_seat_probabilities_are_forward_filled_across_syncs(spark):
    probability_rows = [
        (1, None, 0.5),
        (2, None, 0.3),
        (1, 2, 0.1),
        (1, 4, 1.0),
        (2, 4, 1.0),
    ]
    probabilities = spark.createDataFrame(
        probability_rows, "area_id long, sync_no long, probability double"
    )
    election = {"election_id": lit(1)}
    probabilities = probabilities.withColumns(
        election | {"party": lit("ALP"), "held_out": lit(False)}
    )
    syncs = spark.range(1, 6).toDF("sync_no").withColumns(election)
    areas = spark.range(1, 3).toDF("area_id").withColumns(election)
    rows = forecast_seat_totals(probabilities, syncs, areas).sort("sync_no").collect()
    assert [row.expected_seats for row in rows] == [0.8, 0.4, 0.4, 2.0, 2.0]
    assert {row.contested_seats for row in rows} == {2}
    assert (rows[-1].low_seats, rows[-1].high_seats, rows[-1].majority_probability) == (
        2,
        2,
        1.0,
    )


def test_anomaly_scores_rank_later_corrected_counts_highest(spark, large_sample_dir):
    pdf = count_anomaly_scores(spark, large_sample_dir).toPandas()
    by_rank = pdf.sort_values("recheck_rank").groupby(["election_id", "sync_no"])
    assert by_rank.score.is_monotonic_decreasing.all()
    assert (by_rank.recheck_rank.max() == by_rank.size()).all()

    holdout = pdf[pdf.held_out & pdf.corrected.notna()]
    is_corrected = holdout.corrected.astype(bool)
    is_flagged = holdout.score >= holdout.score.quantile(0.95)
    assert is_corrected[is_flagged].sum() >= 0.5 * is_corrected.sum() > 25


def test_reports_are_labelled_from_later_counts_and_holdout_is_chronological(
    spark, sample_dir
):
    data = ElectionData(spark, sample_dir)
    counts = [0, 400, 40, 0, 40, None, 40, 90, 90]
    update_rows = [
        (1, sync_no, 0, 1, 1, 1, 1, votes, None) for sync_no, votes in enumerate(counts)
    ]
    updates = spark.createDataFrame(update_rows, data.vote_updates.schema)
    scored = score_reports(updates, data.booths, data.candidates, data.elections)
    expected_labels = [True, False, True, False, True, False, False]
    assert collect_sorted_rows(scored, "sync_no", "corrected") == list(
        enumerate(expected_labels, start=1)
    )

    splits = assign_holdout_elections(data.elections, data.vote_updates).join(
        data.elections, "election_id"
    )
    polling_days = (
        splits.dropna(subset="polling_day").toPandas().groupby("held_out").polling_day
    )
    assert polling_days.max()[False] < polling_days.min()[True]


def test_logistic_regression_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("countroom.models.fitting.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="converge"):
        fit_logistic_regression(spark.range(50), [col("id")], col("id") > 30)


def test_distributed_preferences_beat_primary_share_baseline(spark, large_sample_dir):
    pdf = preference_distribution(spark, large_sample_dir).toPandas()
    for _, area in pdf.sort_values("candidate_id", ascending=False).groupby(AREA):
        rounds = pd.DataFrame(area.round_votes.tolist(), index=area.excluded_round)
        assert rounds[0].tolist() == area.primary_votes.tolist()
        assert (
            not (rounds.diff(axis=1) < 0).any(axis=None)
            and rounds.sum().is_monotonic_decreasing
        )
        assert rounds.idxmin().tolist()[:-1] == list(range(1, len(area) - 1))

    finalists = pdf[pdf.held_out & pdf.excluded_round.isna()]
    finalists = finalists.assign(final_votes=finalists.round_votes.str[-1])
    pairs = area_margins(spark, large_sample_dir).toPandas()
    for id_col in ("leader_id", "runner_up_id"):
        pairs = pairs.merge(
            finalists.rename(columns={"candidate_id": id_col}), on=[*AREA, id_col]
        )

    def compute_share_mae(votes_col):
        share = pairs[f"{votes_col}_x"] / (
            pairs[f"{votes_col}_x"] + pairs[f"{votes_col}_y"]
        )
        return (share - pairs.leader_share).abs().mean()

    assert len(pairs) >= 100 and compute_share_mae(
        "final_votes"
    ) <= 0.7 * compute_share_mae("primary_votes")


def test_preference_distribution_ignores_holdout_tcp_counts(spark, sample_dir):
    data = ElectionData(spark, sample_dir)
    without_holdout_tcp = data.results.where(~is_holdout() | (col("vote_type") == 1))
    expected = distribute_preferences(data.results, data.candidates)
    assert_same_rows(
        distribute_preferences(without_holdout_tcp, data.candidates), expected
    )


def test_anomaly_scores_detect_injected_typos(spark, sample_dir):
    # Inject synthetic errors: an extra zero in some holdout counts, never corrected.
    data = ElectionData(spark, sample_dir)
    is_sampled = (
        pmod(F.hash(*AREA, "booth_id", "candidate_id", "vote_type"), lit(50)) == 0
    )
    holdout_elections = assign_holdout_elections(
        data.elections, data.vote_updates
    ).where("held_out")
    in_holdout = col("election_id").isin(
        [row.election_id for row in holdout_elections.collect()]
    )
    should_inject = in_holdout & is_sampled & (col("votes") >= 30)
    corrupted_votes = when(should_inject, 10 * col("votes")).otherwise(col("votes"))
    updates = data.vote_updates.withColumn("votes", corrupted_votes)
    scored = score_reports(updates, data.booths, data.candidates, data.elections).where(
        "held_out"
    )
    pdf = scored.withColumn(
        "planted", is_sampled & (zeroifnull("votes") >= 300)
    ).toPandas()
    is_flagged = pdf.score >= pdf.score.quantile(0.95)
    assert pdf.planted.sum() > 20 and is_flagged[pdf.planted].mean() >= 0.8


@pytest.mark.parametrize(
    ("model", "estimate", "highest"),
    [
        (tcp_share_model, "predicted", 1),
        (early_winner_model, "probability", 1),
        (final_count_forecast, "predicted", np.inf),
        (seat_total_forecast, "majority_probability", 1),
        (count_anomaly_scores, "score", 1),
        (booth_profile_clusters, "cluster_id", 3),
        (candidate_identity_resolution, "election_count", 7),
    ],
)
def test_estimates_stay_in_range_on_edge_case_tables(
    spark, odd_dir, model, estimate, highest
):
    values = model(spark, odd_dir).toPandas()[estimate]
    assert len(values) and values.between(0, highest).all()


def assert_valid_clusters(clustered, booths):
    pdf = clustered.join(booths.drop("fp_votes"), [*AREA, "booth_id"]).toPandas()
    profiles = pdf[SHARES].to_numpy() / pdf[["fp_votes"]].to_numpy()
    centroids = np.stack(pdf.groupby("cluster_id").centre.first())
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert np.allclose(
        distances[np.arange(len(pdf)), pdf.cluster_id], distances.min(axis=1)
    )
    for cluster_id, centroid in enumerate(centroids):
        assert np.allclose(
            profiles[pdf.cluster_id == cluster_id].mean(axis=0), centroid, atol=0.002
        )
    assert (
        distances.min(axis=1).sum()
        <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_clusters_are_compact_and_independent_of_partitioning(spark, sample_dir):
    booths = ElectionData(spark, sample_dir).booth_summary
    clustered = booth_profile_clusters(spark, sample_dir)
    assert_valid_clusters(clustered, booths)
    assert collect_sorted_rows(
        cluster_booths(booths.repartition(5))
    ) == collect_sorted_rows(clustered)


def test_clustering_separates_near_identical_booth_profiles(spark):
    rows = [
        make_summary_row(1, booth, [51_000 + booth, 41_000, 8_000, 0, 0])
        for booth in range(120)
    ]
    assert_valid_clusters(cluster_booths(summary(spark, rows)), summary(spark, rows))


def assert_minimal_error(fits, booths):
    """Check the fits against coordinate descent, which is slow but reliable on a convex problem."""
    valid_booths = booths.where(
        "least(fp_votes, tcp_alp, tcp_lnp) > 0 AND tcp_votes = tcp_alp + tcp_lnp"
    )
    by_election = valid_booths.toPandas().groupby("election_id")
    elections = {key: pdf for key, pdf in by_election if len(pdf) >= 10}
    assert sorted(fit.election_id for fit in fits) == sorted(elections)
    for election, booth_count, *flows, squared_error in fits:
        pdf = elections[election]
        minor_votes = pdf[SHARES[2:]].to_numpy(float)
        alp_gain = (pdf.tcp_alp - pdf.fp_alp).to_numpy()
        reference_flows = np.zeros(3)
        for column in np.tile(np.flatnonzero(minor_votes.any(axis=0)), 2000):
            step = (
                minor_votes[:, column]
                @ (alp_gain - minor_votes @ reference_flows)
                / (minor_votes[:, column] ** 2).sum()
            )
            reference_flows[column] = min(max(reference_flows[column] + step, 0), 1)
        fitted_flows = np.array([flow or 0.0 for flow in flows])
        assert (
            booth_count == len(pdf)
            and ((0 <= fitted_flows) & (fitted_flows <= 1)).all()
        )
        assert [flow is not None for flow in flows] == list(minor_votes.any(axis=0))
        residuals = alp_gain.astype(object) - pdf[SHARES[2:]].to_numpy(object) @ [
            *map(Fraction, fitted_flows)
        ]
        assert squared_error == float(residuals @ residuals)
        assert (
            squared_error
            <= ((alp_gain - minor_votes @ reference_flows) ** 2).sum() * (1 + 1e-9)
            + 1e-7
        )


def test_preference_flows_on_sample_tables(spark, sample_dir):
    booths = ElectionData(spark, sample_dir).booth_summary
    assert_minimal_error(preference_flow_fit(spark, sample_dir).collect(), booths)


def test_preference_flows_on_exact_missing_collinear_and_out_of_bounds_cases(spark):
    rng, rows = random.Random(5), []
    for booth in range(12):
        grn, onp, oth = (rng.randrange(1, 10**5) * 20 for _ in range(3))
        rows += [
            make_summary_row(
                1, booth, [9, 9, grn, onp, oth], 9 + grn * 4 // 5 + onp // 4, 1
            ),
            make_summary_row(2, booth, [9, 9, grn, 0, oth], 9 + 2 * grn, 1),
            make_summary_row(
                3, booth, [9, 9, grn, 3 * grn, oth], 9 + grn * 39 // 10, 1
            ),
            make_summary_row(4, booth, [9, 9, 0, 0, 0], 5, 1),
            make_summary_row(5, booth, [9, 9, grn, onp, oth], 5, booth % 2),
        ]
    fits = fit_preference_flows(summary(spark, rows)).orderBy("election_id").collect()
    assert fits[0][2:5] == pytest.approx((0.8, 0.25, 0), abs=1e-9)
    assert_minimal_error(fits, summary(spark, rows))


def reference_transitions(election, previous_votes, current_votes):
    x, matrix = (
        previous_votes / previous_votes.sum(axis=1, keepdims=True),
        np.eye(5) * 0.5 + 0.1,
    )
    for _ in range(20):
        p = x @ matrix
        for i, j in np.ndindex(5, 5):
            matrix[i, j] *= sum(
                x[b, i] * current_votes[b, j] / p[b, j]
                for b in range(len(x))
                if p[b, j]
            )
        matrix = np.array([row / (row.sum() or 1) for row in matrix])
    return [
        (election, GROUPS[i], GROUPS[j], value)
        for (i, j), value in np.ndenumerate(matrix)
    ]


def test_transitions_match_reference_on_sample_tables(spark, sample_dir):
    def build_ordered_list_sql(votes_col):
        return f"list({votes_col} ORDER BY list_position({GROUPS}, party_group))"

    places_sql = f"""
        SELECT election_id, {build_ordered_list_sql("previous_votes")} AS earlier, {build_ordered_list_sql("votes")} AS later
        FROM ({statement("matched_places")}) GROUP BY election_id, area_id, place_name
    """
    sql = (
        f"SELECT election_id, list(earlier), list(later) FROM ({places_sql}) GROUP BY 1"
    )
    expected = [
        cell
        for election, previous_votes, current_votes in run_sql(
            sample_dir, f"{sql} HAVING count(*) >= 10"
        )[1]
        for cell in reference_transitions(
            election, np.array(previous_votes), np.array(current_votes)
        )
    ]
    assert expected
    assert_same_rows(transitions.voter_transitions(spark, sample_dir), expected)


def test_transitions_match_reference_with_and_without_chunking(spark, monkeypatch):
    rng = np.random.default_rng(6)
    booth_counts = {2: 40, 4: 12, 6: 9}
    rows, expected = [], []
    for election, booth_count in booth_counts.items():
        previous_votes, current_votes = rng.integers(1, 500, (2, booth_count, 5))
        previous_votes[:, 3] = current_votes[:, 2] = 0
        for booth in range(booth_count):
            rows += [make_summary_row(election - 1, booth, previous_votes[booth])]
            rows += [make_summary_row(election, booth, current_votes[booth])]
        if booth_count >= 10:
            expected += reference_transitions(election, previous_votes, current_votes)

    election_pairs = [(election, election - 1) for election in booth_counts]
    elections = spark.createDataFrame(
        election_pairs, "election_id long, previous_election_id long"
    )
    monkeypatch.setattr(transitions, "PLACES_PER_CHUNK", 15)
    assert_same_rows(
        transitions.fit_transitions(summary(spark, rows), elections), expected
    )


def test_identity_resolution_links_candidacies_without_merging_namesakes(spark):
    # Synthetic candidacies: true identity, election, area, surname, given names, party and gender.
    candidacies = [
        ("ana", 1, 1, "O'NÉIL", "ANA MAY", "ALP", "F"),
        ("ana", 2, 1, "ONEIL", "A.", "ALP", ""),
        ("ana", 3, 2, "O'NEIL", "ANA", "GRN", "f"),
        ("ana", 4, 2, "O'NEIL", None, "", None),
        ("abe", 1, 5, "O'NEIL", "ABE", "LNP", "M"),
        ("abe", 2, 6, "O'NEIL", "A.", "LNP", "M"),
        ("either", 5, 9, "O'NEIL", "A.", "ONP", ""),
        ("not ana", 5, 1, "O'NEIL", "Z.", "ALP", "F"),
        ("north jo", 1, 1, "LEE", "JO", "ALP", "F"),
        ("north jo", 2, 1, "LEE", "JO", "ALP", "F"),
        ("south jo", 1, 2, "LEE", "JO", "LNP", "F"),
        ("rival", 2, 1, "LEE", "J.", "GRN", "F"),
        ("elder", 1, 3, "ROSS", "SAM ADAM", "ALP", "M"),
        ("younger", 2, 3, "ROSS", "SAM BEN", "ALP", "M"),
        ("red pat", 1, 8, "NG", "PAT", "ALP", "F"),
        ("green pat", 1, 8, "NG", "PAT", "GRN", "F"),
        ("green pat", 2, 8, "NG", "PAT", "GRN", "F"),
        ("red pat", 2, 8, "NG", "PAT", "ALP", "F"),
        ("kay", 1, 4, "WU", "K.", "ALP", "F"),
        ("kay", 2, 4, "WU", None, "ALP", "F"),
        ("blank", 1, 7, None, None, "", ""),
        ("other blank", 2, 7, None, None, "", ""),
    ]
    df = spark.createDataFrame(
        [
            (n, 1, date(2000 + row[1], 1, 1), None, *row[1:])
            for n, row in enumerate(candidacies)
        ],
        "ballot_position long, jurisdiction_id long, polling_day date, ballot_name string, "
        "election_id long, area_id long, surname string, givennames string, party string, "
        "gender string",
    )
    labels_by_person = defaultdict(list)
    for row in resolve_people(df).collect():
        labels_by_person[row.person_id].append(candidacies[row.ballot_position][0])
    labels = [row[0] for row in candidacies]
    assert sorted(labels_by_person.values()) == sorted(
        [label] * labels.count(label) for label in set(labels)
    )


def test_identity_resolution_handles_given_names_truncated_to_initials(
    spark, large_sample_dir
):
    data = ElectionData(spark, large_sample_dir)
    candidacies = build_candidacies(
        data.candidates, data.candidate_details, data.elections
    )
    candidacies = candidacies.where(
        "length(givennames) > 2 AND jurisdiction_id IS NOT NULL"
    ).withColumn("truth", concat_ws("/", "jurisdiction_id", "surname", "givennames"))
    key_cols = [*AREA, "ballot_position"]
    initial = when(pmod(F.hash(*key_cols), lit(3)) == 0, substring("givennames", 1, 1))
    resolved = resolve_people(
        candidacies.withColumn("givennames", coalesce(initial, "givennames"))
    )
    pdf = resolved.join(
        candidacies.dropna(subset="surname").select(*key_cols, "truth"), key_cols
    ).toPandas()
    # A full name that appears twice in one election is two people, so disambiguate by party.
    is_ambiguous = pdf.truth.isin(pdf.truth[pdf.duplicated(["truth", "election_id"])])
    pdf.loc[is_ambiguous, "truth"] += "/" + pdf.party[is_ambiguous]

    def count_pairs(*columns):
        sizes = pdf.groupby(list(columns)).size()
        return (sizes * (sizes - 1)).sum()

    assert not pdf.duplicated(["person_id", "election_id"]).any()
    assert count_pairs("truth", "person_id") >= 0.98 * max(
        count_pairs("truth"), count_pairs("person_id")
    )
