"""The party columns of the per-booth report."""

import re
from dataclasses import dataclass

from countroom.keys import VOTE_TYPE_PRIMARY, VOTE_TYPE_TCP

OTHER_PARTY_CODE = "OTH"


@dataclass(frozen=True)
class PartyColumns:
    """Party codes that have a dedicated primary (``fp_``) or TCP (``tcp_``) column."""

    primary: tuple[str, ...] = ("ALP", "LNP", "GRN", "ONP")
    tcp: tuple[str, ...] = ("ALP", "LNP")

    def __post_init__(self) -> None:
        if not self.primary:
            raise ValueError("Name at least one party for the primary columns.")
        for code in (*self.primary, *self.tcp):
            if not re.fullmatch("[A-Z0-9]+", code) or code in (
                OTHER_PARTY_CODE,
                "VOTES",
            ):
                raise ValueError(f"{code!r} cannot name a party column.")

    def sums(self) -> list[str]:
        """Build portable SQL sums over ``vote_type``, ``votes`` and the normalized ``party_code``.

        These are strings so that the published views and the DataFrame report share one definition.
        """
        quoted_codes = ", ".join(f"'{code}'" for code in self.primary)
        columns = [
            *(
                (f"fp_{code}", VOTE_TYPE_PRIMARY, f"`party_code` = '{code}'")
                for code in self.primary
            ),
            (
                f"fp_{OTHER_PARTY_CODE}",
                VOTE_TYPE_PRIMARY,
                f"`party_code` NOT IN ({quoted_codes})",
            ),
            ("fp_votes", VOTE_TYPE_PRIMARY, "1 = 1"),
            *(
                (f"tcp_{code}", VOTE_TYPE_TCP, f"`party_code` = '{code}'")
                for code in self.tcp
            ),
            ("tcp_votes", VOTE_TYPE_TCP, "1 = 1"),
        ]
        return [
            f"COALESCE(SUM(CASE WHEN `vote_type` = {vote_type} AND {predicate} THEN `votes` END), 0) "
            f"AS `{name.lower()}`"
            for name, vote_type, predicate in columns
        ]


MAIN_PARTIES = PartyColumns()

# Report column for each party group. Together the groups cover all of a booth's primary votes.
PARTY_GROUPS = {
    group: f"fp_{group.lower()}" for group in (*MAIN_PARTIES.primary, OTHER_PARTY_CODE)
}
PRIMARY_COLUMNS = (*PARTY_GROUPS.values(), "fp_votes")
