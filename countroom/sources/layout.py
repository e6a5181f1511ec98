"""The XML elements and attributes recognized in a snapshot. All others are ignored."""

from countroom.keys import AREA_TYPES

TIME_TAG = "generationDateTime"

# Direct children of the root element, which can have any name.
TOP_LEVEL_TAGS = (TIME_TAG, "parties", *(f"{area_word}s" for area_word in AREA_TYPES))

# Elements whose text content is a value.
LEAF_TAGS = ("primaryVotes", "n2cpVotes", TIME_TAG)

CHILD_TAGS = {
    "boothCandidate": ("primaryVotes", "n2cpVotes"),
    "boothCandidates": ("boothCandidate",),
    "booth": ("boothCandidates",),
    "booths": ("booth",),
    "candidates": ("candidate",),
    **{area_word: ("candidates", "booths") for area_word in AREA_TYPES},
    **{f"{area_word}s": (area_word,) for area_word in AREA_TYPES},
    "parties": ("party",),
}

_AREA_ATTRIBUTES = (
    "number",
    "name",
    "enrolment",
    "percentRollCounted",
    "declaredPartyCode",
    "declaredBallotName",
)
ATTRIBUTES = {
    "boothCandidate": ("ballotOrderNumber",),
    "booth": ("id", "name", "typeCode"),
    "candidate": ("ballotOrderNumber", "ballotName", "party", "gender", "sitting"),
    **dict.fromkeys(AREA_TYPES, _AREA_ATTRIBUTES),
    "party": ("code", "name"),
}
