"""Test undecided seat detection against manually calculated results."""

from countroom import tables
from countroom.reports.outlook import find_undecided_seats
from tests.support import assert_same_rows


def test_seat_is_undecided_only_if_outstanding_ballots_can_change_result(spark):
    # In each area, one booth has 700 formal and 50 informal votes, and a TCP count of 330 to 310.
    # Area 1 has no other booth. The rest have one unreported, but area 4 has only 10 voters left.
    def make_df(table, rows):
        return spark.createDataFrame(
            [{"election_id": 1} | row for row in rows], table.schema
        )

    counts = {(1, 1): 300, (2, 1): 290, (3, 1): 110, (1, 2): 330, (2, 2): 310}
    booths = [{"area_id": area, "booth_id": 1} for area in (1, 2, 3, 4)]
    results = [
        booth | {"candidate_id": candidate, "vote_type": vote_type, "votes": votes}
        for booth in booths
        for (candidate, vote_type), votes in counts.items()
    ]
    areas = [
        {"area_id": area, "enrolment": enrolment, "declared_name": name}
        for area, enrolment, name in [
            (1, 1000, ""),
            (2, 1000, None),
            (3, 1000, "ADAMS"),
            (4, 760, ""),
        ]
    ]
    seats_df = find_undecided_seats(
        make_df(tables.VOTE_UPDATES, results),
        make_df(tables.AREAS, areas),
        make_df(
            tables.BOOTHS, booths + [booth | {"booth_id": 2} for booth in booths[1:]]
        ),
        make_df(
            tables.BOOTH_DETAILS,
            [booth | {"formal": 700, "informal": 50} for booth in booths],
        ),
    )
    assert_same_rows(
        seats_df, [(1, area, 1, 2, 20, 250, 0.54, 1, area == 3) for area in (2, 3)]
    )
