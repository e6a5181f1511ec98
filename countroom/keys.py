"""Key columns and code values shared by all tables.

Area ids and sync numbers are scoped to an election; booth ids and ballot positions are scoped to
an area. Every composite key therefore starts with its parent's key columns.
"""

ELECTION_KEY = ["election_id"]
ARCHIVE_KEY = [*ELECTION_KEY, "archive_id"]
SYNC_KEY = [*ELECTION_KEY, "sync_no"]
FEED_FILE_KEY = [*ELECTION_KEY, "file_name"]
AREA_KEY = [*ELECTION_KEY, "area_id"]
BOOTH_KEY = [*AREA_KEY, "booth_id"]
BALLOT_KEY = [*AREA_KEY, "ballot_position"]
# Vote tables store the ballot position as `candidate_id`.
CANDIDATE_KEY = [*AREA_KEY, "candidate_id"]
RESULT_KEY = [*BOOTH_KEY, "candidate_id", "vote_type"]

# Vote types: first preferences, and the two-candidate-preferred count.
VOTE_TYPE_PRIMARY = 1
VOTE_TYPE_TCP = 2

# Run modes: a setup run overwrites an election's dimensions; a results run loads its votes.
SETUP_MODE = "setup"
RESULTS_MODE = "results"

# Area types used in feeds: districts in state elections, wards in council elections.
AREA_TYPES = ("district", "ward")
