"""Generate synthetic low-cardinality store tables with frequent ties, gaps and duplicates."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

from countroom import tables
from tests.support import write_table

# Daylight saving time starts in the test time zone on the night after this date.
POLLING_DAY = date(2023, 9, 30)
POLLS_CLOSE = datetime(2023, 9, 30, 18)

# Election 4 points into the cycle 1, 2, 3. Election 5 references itself, and 7 is not configured.
PREVIOUS_ELECTION_IDS = {1: 2, 2: 3, 3: 1, 4: 1, 5: 5, 6: 7, 8: None}
ELECTION_IDS = range(1, 8)
AREA_IDS = (-1, 1, 2, 3)
BOOTH_IDS = range(1, 8)
POSITIONS = (1, 2, 3, 4)
# Most areas in elections 1 to 3 count preferences for these two candidates only.
FINAL_PAIR = {1: "alp", 2: "LNP"}

BOOTH_NAMES = (
    None,
    "",
    " ",
    "Hall",
    " hall ",
    "Hill",
    "Ō館",
    "Ō会館",
    "West School",
    "Wst Schol",
)
PERSON_NAMES = (None, "", "  ", "ADA", " ada ", "ÉLAN", "élan", "ELAN", "O'NEIL")
PARTIES = (
    None,
    "",
    "ALP",
    "ALP",
    "alp",
    "alp",
    "ALP ",
    "LNP",
    "Lnp",
    "GRN",
    "ONP",
    "XYZ",
)
VOTES = (None, None, 0, 0, -7, 1, 40, 40, 50, 60, 100, 105, 1230)
# Totals tie in elections 2 and 3, are rarely positive in 4 and overflow an int in 6.
VOTES_BY_ELECTION = {
    2: (None, 0, 50, 100),
    3: (None, 0, 0, 0, 100),
    4: (None, 0) * 12 + (-7, 5),
    6: (*VOTES, 2**31 - 1),
}
LATITUDES = (
    None,
    "0",
    "-27.01",
    "-27.0103",
    "-27.0106",
    "-27.05",
    "89.9999",
    "90",
    "153.2",
)
LONGITUDES = (None, "0", "153", "153", "153.00041", "179.99991", "-179.9998", "181")
LISTING_LINES = (
    "",
    "total 12",
    "-rw-r--r-- 1 aec aec   900 Sep 30 18:00 aec-a-20230930180000.zip",
    "-rw-r--r-- 1 ftp ftp   950 Sep 30 18:00 aec-a-20230930180000.zip",
    "  -rw-r--r-- 1 ftp ftp 4k Sep 30 18:00 aec-b-20230930180000.zip",
    "-rw-r--r-- 1 ftp ftp 100 Sep 30 19:00 aec-x-12_v2.zip",
    "-rw-r--r-- 1 ftp ftp 100 Sep 30 19:00 aec-x-9.zip",
    "-rw-r--r-- 1 ftp ftp 100 Sep 30 19:00 aec-x-1234567890123456789.zip",
    "-rw-r--r-- 1 ftp ftp 100 Sep 30 19:00 aec-readme.txt",
    "007 with no hyphen",
    "ends in aec",
)


def write_edge_case_tables(
    output_dir: Path, seed: int, sync_numbers=(1, 2, 3, 5, 7, 8, 25)
) -> str:
    """Write all tables except archives and snapshots, and return the output directory."""
    rng = random.Random(seed)

    def sample_keys(fraction: float, **key_values) -> list[dict]:
        keys = (dict(zip(key_values, key)) for key in product(*key_values.values()))
        return [key for key in keys if rng.random() < fraction]

    def fill_and_write(
        table: tables.Table, rows: list[dict], add_duplicates: bool = False, **choices
    ) -> None:
        rows = [
            {column: rng.choice(values) for column, values in choices.items()} | row
            for row in rows
        ]
        rows += rng.sample(rows, len(rows) // 10) if add_duplicates else []
        write_table(output_dir, table, rng.sample(rows, len(rows)))

    def assign_random_ids(rows: list[dict], column: str) -> list[dict]:
        return [row | {column: i} for i, row in enumerate(rng.sample(rows, len(rows)))]

    def to_decimals(texts: tuple) -> list[Decimal | None]:
        return [text and Decimal(text) for text in texts]

    minute_offsets = (0, 14.99, 15, 75, 135.01, 180, 180.001, 470, 510, 560)
    timestamps = [POLLS_CLOSE + timedelta(minutes=offset) for offset in minute_offsets]
    area_keys = {"election_id": ELECTION_IDS, "area_id": AREA_IDS}
    counts = (None, 0, 5, 100, 105, 2**31 - 1)

    elections = [
        {
            "election_id": election_id,
            "previous_election_id": previous_id,
            "prefix": f"e{election_id}",
        }
        | {"polling_day": None if election_id == 6 else POLLING_DAY}
        | {"jurisdiction_id": None if election_id == 5 else 1}
        for election_id, previous_id in PREVIOUS_ELECTION_IDS.items()
    ]
    fill_and_write(tables.ELECTIONS, elections, area_word=("district", "ward"))
    syncs = sample_keys(0.8, election_id=ELECTION_IDS, sync_no=(*sync_numbers, 4))
    fill_and_write(
        tables.SYNCS, syncs, updated=(None, *timestamps), loaded_at=timestamps
    )
    fill_and_write(
        tables.AREAS,
        sample_keys(0.9, **area_keys),
        area_name=(None, "", ' "North" ', "Süd" * 200),
        enrolment=(None, 0, -1, 5000, 5000),
        counted=(None, Decimal("101.50")),
        declared_party=PARTIES,
        declared_name=PERSON_NAMES,
    )
    booths = sample_keys(0.9, **area_keys, booth_id=(*BOOTH_IDS, 99))
    fill_and_write(
        tables.BOOTHS,
        booths,
        booth_name=BOOTH_NAMES,
        booth_type=(None, "", "PB", "pb", "PO "),
    )
    candidates = sample_keys(0.85, **area_keys, ballot_position=(*POSITIONS, 9))
    for row in candidates:
        if row["election_id"] <= 3 and row["ballot_position"] in FINAL_PAIR:
            row["party"] = FINAL_PAIR[row["ballot_position"]]
    fill_and_write(
        tables.CANDIDATES,
        candidates,
        ballot_name=PERSON_NAMES,
        party=PARTIES,
        gender=(None, "", "F", "f", "M"),
        sitting=(None, "true", "True", "false", " true"),
    )

    keys = area_keys | {
        "booth_id": BOOTH_IDS,
        "candidate_id": POSITIONS,
        "sync_no": sync_numbers,
    }
    updates = sample_keys(0.6, **keys, vote_type=(1, 2)) + sample_keys(
        0.05, **keys, vote_type=(1, 2, 3)
    )
    excluded_keys = {
        tuple(key.values())
        for key in sample_keys(0.25, **area_keys, sync_no=sync_numbers)
    }
    updates = [
        row
        for row in updates
        if (row["election_id"], row["area_id"], row["sync_no"]) not in excluded_keys
    ]
    for row in updates:
        has_final_pair = (
            row["election_id"] <= 3 and row["area_id"] > 0 and row["vote_type"] == 2
        )
        is_counted = not has_final_pair or row["candidate_id"] in FINAL_PAIR
        row["votes"] = (
            rng.choice(VOTES_BY_ELECTION.get(row["election_id"], VOTES))
            if is_counted
            else None
        )
    fill_and_write(
        tables.VOTE_UPDATES,
        assign_random_ids(updates, "row_pos"),
        True,
        loaded_at=timestamps,
    )

    booth_details = sample_keys(0.5, **area_keys, booth_id=(*BOOTH_IDS, *BOOTH_IDS, 50))
    # Keep informal counts in election 2 small so they do not exhaust the enrolment.
    booth_details = [
        row | {"informal": 5} if row["election_id"] == 2 else row
        for row in booth_details
    ]
    fill_and_write(
        tables.BOOTH_DETAILS,
        assign_random_ids(booth_details, "detail_id"),
        True,
        fetched_at=timestamps[:2],
        in_area=(None, "Yes", "No"),
        **dict.fromkeys(("formal", "informal", "total", "exhaust"), counts),
        **dict.fromkeys(("orig_name", "description", "address", "suburb"), BOOTH_NAMES),
        latitude=to_decimals(LATITUDES),
        longitude=to_decimals(LONGITUDES),
    )
    fill_and_write(
        tables.CANDIDATE_DETAILS,
        assign_random_ids(
            sample_keys(0.6, **area_keys, ballot_name=PERSON_NAMES), "detail_id"
        ),
        True,
        fetched_at=timestamps[:2],
        surname=PERSON_NAMES,
        givennames=(None, " ", "Jo", " jo", "J."),
    )

    listings = sample_keys(
        0.5, election_id=ELECTION_IDS, listed_at=timestamps[:3], listing_pos=range(6)
    )
    fill_and_write(tables.FEED_LISTINGS, listings, list_line=LISTING_LINES)
    file_names = ("aec-a-20230930180000.zip", "aec-b-20230930180000.zip", "AEC-X-9.ZIP")
    held_files = sample_keys(0.5, election_id=ELECTION_IDS, file_name=file_names)
    fill_and_write(
        tables.HELD_FILES, held_files, size_bytes=(10, 900, 950), fetched_at=timestamps
    )
    return str(output_dir)
