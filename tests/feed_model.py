"""A slow, in-memory reference loader that processes one document at a time, as a test oracle."""

import io
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree


def number(text: str | None) -> int | None:
    digits = (text or "").strip(" ")
    return (
        int(digits)
        if digits.isascii() and digits.isdigit() and len(digits) <= 9
        else None
    )


def parse_percentage(text: str | None) -> Decimal | None:
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", (text or "").strip(" ")):
        return None
    value = Decimal(text)
    return (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if value <= Decimal("999.99")
        else None
    )


def read_zip_files(zip_bytes: bytes | None) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as zip_file:
            if any(
                len(zip_file.read(entry)) != entry.file_size
                for entry in zip_file.infolist()
            ):
                return None
            return {
                name: zip_file.read(name)
                for name in zip_file.namelist()
                if name[-1] != "/"
            }
    except (zipfile.BadZipFile, zlib.error):
        return None


class Snapshot:
    """An XML feed document parsed into lists of tuples."""

    def __init__(self, xml: str | bytes | None, word: str) -> None:
        try:
            self.root = ElementTree.fromstring(xml or "")
            self.well_formed = True
        except ElementTree.ParseError:
            self.root = ElementTree.Element("nothing")
            self.well_formed = False
        for element in self.root.iter():
            element.tag = element.tag.split("}")[-1]
            element.text = "".join(
                filter(None, [element.text, *(child.tail for child in element)])
            )
        self.word = word
        self.area_elements = self.root.findall(f"{word}s/{word}")
        time_text = self.root.findtext("generationDateTime")
        self.time_text = time_text and time_text.strip(" ")

        def get_attrs(element: ElementTree.Element, *names: str) -> tuple:
            return tuple(element.get(name, "") for name in names)

        self.parties = [
            get_attrs(party, "code", "name")
            for party in self.root.findall("parties/party")
        ]
        self.areas = []
        self.booths = []
        self.candidates = []
        self.counts = []
        self.needed = {"setup": [], "results": []}
        for area in self.area_elements:
            area_id = number(area.get("number"))
            enrolment = number(area.get("enrolment"))
            counted = area.get("percentRollCounted")
            declared = get_attrs(area, "declaredPartyCode", "declaredBallotName")
            name = area.get("name", "")
            self.areas.append(
                (area_id, name, enrolment, parse_percentage(counted), *declared)
            )
            self.needed["setup"] += [
                enrolment,
                0 if counted is None else parse_percentage(counted),
            ]
            for candidate in area.findall("candidates/candidate"):
                position = number(candidate.get("ballotOrderNumber"))
                details = get_attrs(
                    candidate, "ballotName", "party", "gender", "sitting"
                )
                self.candidates.append((area_id, position, *details))
                self.needed["setup"].append(position)
            for booth in area.findall("booths/booth"):
                booth_id = number(booth.get("id"))
                self.booths.append(
                    (area_id, booth_id, *get_attrs(booth, "name", "typeCode"))
                )
                for count in booth.findall("boothCandidates/boothCandidate"):
                    position = number(count.get("ballotOrderNumber"))
                    primary = number(count.findtext("primaryVotes"))
                    tcp = count.findtext("n2cpVotes")
                    self.counts.append(
                        (area_id, booth_id, position, primary, number(tcp))
                    )
                    self.needed["results"] += [
                        position,
                        primary,
                        0 if tcp is None else number(tcp),
                    ]

    @property
    def updated(self) -> datetime | None:
        pattern = r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?"
        match = re.fullmatch(pattern, self.time_text or "")
        try:
            return match and datetime.fromisoformat(match[1][:26])
        except ValueError:
            return None

    @property
    def facts(self) -> dict[tuple, int | None]:
        return {
            (*key, vote_type): votes
            for *key, primary, tcp in self.counts
            for vote_type, votes in ((1, primary), (2, tcp))
        }

    def fault(self, mode: str) -> str | None:
        if not self.well_formed:
            return "bad_xml"
        if self.updated is None:
            return "bad_time"
        if mode not in self.needed:
            return None
        containers = [f"{self.word}s", *(["parties"] if mode == "setup" else [])]
        if any(self.root.find(tag) is None for tag in containers):
            return "no_container"
        ids = [area[0] for area in self.areas] + [booth[1] for booth in self.booths]
        if None in ids + self.needed[mode]:
            return "bad_number"
        keys = (
            [area[0] for area in self.areas],
            [area[1].upper() for area in self.areas],
            [party[0].upper() for party in self.parties],
            [booth[:2] for booth in self.booths],
            [candidate[:2] for candidate in self.candidates],
        )
        has_duplicates = any(len(set(values)) < len(values) for values in keys)
        return "duplicate_key" if mode == "setup" and has_duplicates else None


class StoreModel:
    """An in-memory model of a store's expected contents."""

    def __init__(self) -> None:
        self.reasons: dict[int, str | None] = {}
        self.last_sync: dict[int, int] = defaultdict(int)
        self.log: list[tuple] = []
        self.sent: dict[int, dict] = defaultdict(dict)
        self.setups: dict[int, Snapshot] = {}
        self.results: dict[tuple, tuple] = {}

    def load(self, archives: list[dict], **filters: str) -> "StoreModel":
        for row in sorted(
            archives, key=lambda row: (row["arrived_at"], row["archive_id"])
        ):
            if all(row[name] == value for name, value in filters.items()):
                self._load_one(**row)
        return self

    def upsert(
        self, election: int, snapshot: Snapshot, loaded_at=None, archive_id=None
    ) -> None:
        for key, votes in snapshot.facts.items():
            _, first_loaded_at, _ = self.results.get(
                (election, *key), (None, loaded_at, None)
            )
            self.results[(election, *key)] = (votes, first_loaded_at, archive_id)

    def result_rows(self) -> list[tuple]:
        return [(*key, *values) for key, values in self.results.items()]

    def detail_rows(self) -> list[tuple]:
        areas, booths, candidates = {}, {}, {}
        for election, setup in self.setups.items():
            areas |= {(election, row[0]): row[:2] for row in setup.areas}
            booths |= {(election, *row[:2]): row[1:3] for row in setup.booths}
            candidates |= {(election, *row[:2]): row[1:4] for row in setup.candidates}
        rows = []
        for (
            election,
            area_id,
            booth_id,
            position,
            vote_type,
            votes,
            _,
            _,
        ) in self.result_rows():
            area = areas.get((election, area_id))
            booth = booths.get((election, area_id, booth_id))
            candidate = candidates.get((election, area_id, position))
            if area and booth and candidate:
                vote_type_name = "primary" if vote_type == 1 else "tcp"
                rows.append(
                    (
                        election,
                        *area,
                        *booth,
                        *candidate,
                        vote_type,
                        vote_type_name,
                        votes,
                    )
                )
        return rows

    def booth_rows(self) -> list[tuple]:
        totals = defaultdict(lambda: [0] * 9)
        for *booth, _, _, party, vote_type, _, votes in self.detail_rows():
            code = party.upper()
            party_mask = [
                code == major_party for major_party in ("ALP", "LNP", "GRN", "ONP")
            ]
            primary_mask = [*party_mask, not any(party_mask), True]
            tcp_mask = [*party_mask[:2], True]
            column_mask = (
                primary_mask + [False] * 3 if vote_type == 1 else [False] * 6 + tcp_mask
            )
            for column, is_included in enumerate(column_mask):
                totals[tuple(booth)][column] += is_included * (votes or 0)
        return [(*booth, *sums) for booth, sums in totals.items()]

    def _load_one(
        self, archive_id, election_id, area_word, run_mode, arrived_at, zip_bytes, **_
    ):
        files = read_zip_files(zip_bytes)
        if files is None or "publicResults.xml" not in files:
            self.reasons[archive_id] = "bad_zip" if files is None else "no_snapshot"
            return
        snapshot = Snapshot(files["publicResults.xml"], area_word)
        self.reasons[archive_id] = snapshot.fault(run_mode)
        if self.reasons[archive_id]:
            return
        self.last_sync[election_id] += 1
        sync_no = self.last_sync[election_id]
        self.log.append(
            (election_id, sync_no, snapshot.updated, arrived_at, archive_id)
        )
        if run_mode == "setup":
            self.setups[election_id] = snapshot
        if run_mode == "results":
            self.sent[archive_id] = snapshot.facts
            self.upsert(election_id, snapshot, arrived_at, archive_id)
