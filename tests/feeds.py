"""Synthetic snapshots and archives for the tests, including deliberately malformed ones."""

import io
import re
import zipfile
from datetime import datetime, timedelta

POLLS_CLOSE = datetime(2015, 1, 31, 18)


def count(position, primary, tcp=None) -> str:
    tcp_element = "" if tcp is None else f"<n2cpVotes>{tcp}</n2cpVotes>"
    return (
        f'<boothCandidate ballotOrderNumber="{position}">'
        f"<primaryVotes>{primary}</primaryVotes>{tcp_element}</boothCandidate>"
    )


def booth(booth_id, name, type_code, *counts) -> str:
    return (
        f'<booth id="{booth_id}" name="{name}" typeCode="{type_code}">'
        f"<boothCandidates>{''.join(counts)}</boothCandidates></booth>"
    )


_CLUB_COUNTS = (count(1, 50, 60), count(2, 10), count(3, 15), count(4, 70, 82))
_NORTHVALE_CANDIDATES = """<candidates>
  <candidate ballotOrderNumber="1" ballotName="ADAMS" party="ALP" gender="F" sitting="true"/>
  <candidate ballotOrderNumber="2" ballotName="BROWN" party="LNP" gender="M" sitting="false"/>
  <candidate ballotOrderNumber="3" ballotName="O'CONNOR"/>
</candidates>"""

# Covers a booth id shared by two districts, an independent, a minor party in the TCP pair, zero
# and missing TCP counts, and a booth without votes.
FIRST_SNAPSHOT = f"""<feed xmlns="urn:example:feed">
<generationDateTime>2015-01-31T19:00:00</generationDateTime>
<parties>
  <party code="ALP" name="Party A"/><party code="LNP" name="Party L"/>
  <party code="GRN" name="Party G"/><party code="ONP" name="Party O"/>
  <party code="KAP" name="Party K"/>
</parties>
<districts>
<district number="1" name="Northvale" enrolment="1000" percentRollCounted="25.50">
  {_NORTHVALE_CANDIDATES}
  <booths>
    {booth(1, "Town Hall", "PB", count(1, 100, 120), count(2, 80, 85), count(3, 30))}
    {booth(2, "Postal", "PO", count(1, 20, 0), count(2, 25), count(3, 0))}
  </booths>
</district>
<district number="2" name="Southmere" enrolment="800"
          declaredPartyCode="KAP" declaredBallotName="GRAY">
  <candidates>
    <candidate ballotOrderNumber="1" ballotName="DIAZ" party="LNP"/>
    <candidate ballotOrderNumber="2" ballotName="EVANS" party="GRN"/>
    <candidate ballotOrderNumber="3" ballotName="FOX" party="ONP"/>
    <candidate ballotOrderNumber="4" ballotName="GRAY" party="KAP"/>
  </candidates>
  <booths>
    {booth(1, "Club &amp; Hall", "PB", *_CLUB_COUNTS)}
    <booth id="2" name="Hospital"/>
  </booths>
</district>
</districts>
</feed>"""

# Increases one count, decreases another, removes a TCP count, adds a booth and omits the rest.
SECOND_SNAPSHOT = f"""<feed xmlns="urn:example:feed">
<generationDateTime>2015-01-31T20:00:00</generationDateTime>
<parties><party code="ALP" name="Party A"/><party code="LNP" name="Party L"/></parties>
<districts>
<district number="1" name="Northvale" enrolment="1000" percentRollCounted="40.00">
  {_NORTHVALE_CANDIDATES}
  <booths>
    {booth(1, "Town Hall", "PB", count(1, 110, 135), count(2, 78), count(3, 30))}
    {booth(3, "Mobile", "MB", count(1, 5, 5))}
  </booths>
</district>
</districts>
</feed>"""


def changed(old: str, new: str) -> str:
    assert old in FIRST_SNAPSHOT
    return FIRST_SNAPSHOT.replace(old, new, 1)


def with_element(tag: str, replacement: str) -> str:
    return re.sub(
        f"<{tag}>.*?</{tag}>", replacement, FIRST_SNAPSHOT, count=1, flags=re.DOTALL
    )


def with_generation_time(time_text: str) -> str:
    return changed("2015-01-31T19:00:00", time_text)


_TIME_ELEMENT = "<generationDateTime>2015-01-31T19:00:00</generationDateTime>"
_HUNDRED_VOTES_ELEMENT = "<primaryVotes>100</primaryVotes>"

# Variants of the first snapshot, as (XML, expected setup error, expected results error).
SNAPSHOT_VARIANTS = {
    "plain": (FIRST_SNAPSHOT, None, None),
    "prefixed": (
        re.sub("<(/?)", r"<\1t:", FIRST_SNAPSHOT).replace("xmlns=", "xmlns:t="),
        None,
        None,
    ),
    "prolog": (
        f'\ufeff<?xml version="1.0"?>\n<!-- <x> --><!DOCTYPE feed>{FIRST_SNAPSHOT}',
        None,
        None,
    ),
    "epilog": (f"{FIRST_SNAPSHOT}\n<!-- </feed> --><?done yes?>\n", None, None),
    "long prolog": (" " * 50_000 + "<!-- -->" * 5_000 + FIRST_SNAPSHOT, None, None),
    "stray area": (
        changed("<parties>", '<notes><district number="x"/></notes><parties>'),
        None,
        None,
    ),
    "two containers": (
        changed("</district>", "</district></districts><districts>"),
        None,
        None,
    ),
    "no areas": (with_element("districts", "<districts/>"), None, None),
    "bare area": (
        changed("</districts>", '<district number="3" enrolment="0"/></districts>'),
        None,
        None,
    ),
    "odd text": (
        changed("Town Hall", f" &quot;Ō&#x9928;&quot; {'x' * 300} "),
        None,
        None,
    ),
    "lower-case party": (changed('party="ALP"', 'party="alp"'), None, None),
    "withdrawn": (changed('declaredBallotName="GRAY"', ""), None, None),
    "padded numbers": (
        changed(
            _HUNDRED_VOTES_ELEMENT, '<primaryVotes a="1"> 00<!-- -->7 </primaryVotes>'
        ),
        None,
        None,
    ),
    "count twice": (
        changed(
            _HUNDRED_VOTES_ELEMENT,
            f"{_HUNDRED_VOTES_ELEMENT}<primaryVotes>x</primaryVotes>",
        ),
        None,
        None,
    ),
    "candidate twice": (
        changed("</boothCandidates>", f"{count(1, 7)}</boothCandidates>"),
        None,
        None,
    ),
    "time twice": (
        changed(_TIME_ELEMENT, _TIME_ELEMENT + _TIME_ELEMENT.replace("2015", "x")),
        None,
        None,
    ),
    "offset": (with_generation_time(" 2015-10-04T02:30:00.1234567-03:30 "), None, None),
    "half a hundredth": (changed("25.50", "0025.505"), None, None),
    "highest percentage": (changed("25.50", "999.990"), None, None),
    "element in another case": (
        changed(
            _HUNDRED_VOTES_ELEMENT,
            f"<PrimaryVotes>99</PrimaryVotes>{_HUNDRED_VOTES_ELEMENT}",
        ),
        None,
        None,
    ),
    "attribute in another case": (
        changed('"Postal"', '"Postal" Name="other"'),
        None,
        None,
    ),
    "prefix like an attribute": (
        changed('"Postal"', '"Postal" xmlns:name="urn:x"'),
        None,
        None,
    ),
    "element like an attribute": (
        changed("<booths>", "<_name>x</_name><booths>"),
        None,
        None,
    ),
    "element in a count": (
        changed(">100<", '>1<note a="1"><b/>7</note>2<note/><'),
        None,
        None,
    ),
    "known name in a count": (
        changed(">100<", '>1<booth id="1"/>2<party>7</party><'),
        None,
        None,
    ),
    "markup in a value": (
        changed('"Postal"', "\"a Name='x'> b=\" \n x = '\"'"),
        None,
        None,
    ),
    "markup in text": (changed(">100<", "><![CDATA[<A b='1'>]]><"), None, "bad_number"),
    "nested elements in a count": (
        changed(">100<", ">12<note><note>x</note></note><"),
        None,
        None,
    ),
    "known markup in text": (
        changed(">100<", ">1<![CDATA[<party>x</party>]]>2<"),
        None,
        "bad_number",
    ),
    "escaped markup": (
        changed(">100<", ">1&lt;booth>&lt;/booth>2<"),
        None,
        "bad_number",
    ),
    "unused entity": (f'<!DOCTYPE feed [<!ENTITY a "b">]>{FIRST_SNAPSHOT}', None, None),
    "own entity": (
        '<!DOCTYPE feed [<!ENTITY n "77">]>' + changed(">100<", ">&n;<"),
        None,
        None,
    ),
    "outside entity": (
        '<!DOCTYPE feed [<!ENTITY n SYSTEM "n.txt">]>' + changed(">100<", ">1&n;<"),
        "bad_xml",
        "bad_xml",
    ),
    "unknown entity": (
        '<!DOCTYPE feed SYSTEM "feed.dtd">' + changed(">100<", ">1&n;<"),
        "bad_xml",
        "bad_xml",
    ),
    "containers in another case": (
        FIRST_SNAPSHOT.replace("district", "District"),
        "no_container",
        "no_container",
    ),
    "root with a known name": (FIRST_SNAPSHOT.replace("feed", "booths"), None, None),
    "junk after such a root": (
        FIRST_SNAPSHOT.replace("feed", "id") + "x",
        "bad_xml",
        "bad_xml",
    ),
    "junk after a bare root": ("<feed/>junk", "bad_xml", "bad_xml"),
    "document after a bare root": (
        f'<feed a="/>" />{FIRST_SNAPSHOT}',
        "bad_xml",
        "bad_xml",
    ),
    "empty": ("", "bad_xml", "bad_xml"),
    "cut off": (FIRST_SNAPSHOT[:900], "bad_xml", "bad_xml"),
    "root left open": (FIRST_SNAPSHOT.removesuffix("</feed>"), "bad_xml", "bad_xml"),
    "trailing junk": (f"{FIRST_SNAPSHOT}junk", "bad_xml", "bad_xml"),
    "run together": (FIRST_SNAPSHOT + SECOND_SNAPSHOT, "bad_xml", "bad_xml"),
    "crossed tags": (changed("</primaryVotes>", "</n2cpVotes>"), "bad_xml", "bad_xml"),
    "bare root": ("<feed/>", "bad_time", "bad_time"),
    "no time": (changed(_TIME_ELEMENT, ""), "bad_time", "bad_time"),
    "impossible day": (
        with_generation_time("2015-02-30T19:00:00"),
        "bad_time",
        "bad_time",
    ),
    "impossible hour": (
        with_generation_time("2015-01-31T24:00:00"),
        "bad_time",
        "bad_time",
    ),
    "no seconds": (with_generation_time("2015-01-31T19:00"), "bad_time", "bad_time"),
    "long seconds": (
        with_generation_time("2015-01-31T19:00:001"),
        "bad_time",
        "bad_time",
    ),
    "space for T": (
        with_generation_time("2015-01-31 19:00:00"),
        "bad_time",
        "bad_time",
    ),
    "other word": (
        FIRST_SNAPSHOT.replace("district", "ward"),
        "no_container",
        "no_container",
    ),
    "no parties": (with_element("parties", ""), "no_container", None),
    "no area number": (changed(' number="2"', ""), "bad_number", "bad_number"),
    "bad id of empty booth": (
        changed('id="2" name="Hospital"', 'id=""'),
        "bad_number",
        "bad_number",
    ),
    "no enrolment": (changed(' enrolment="800"', ""), "bad_number", None),
    "comma percentage": (changed("25.50", "25,5%"), "bad_number", None),
    "huge percentage": (changed("25.50", "999.991"), "bad_number", None),
    "signed position": (
        changed('ballotOrderNumber="1"', 'ballotOrderNumber="+1"'),
        "bad_number",
        None,
    ),
    "no primary": (changed(_HUNDRED_VOTES_ELEMENT, ""), None, "bad_number"),
    "fraction": (changed(">100<", ">1.5<"), None, "bad_number"),
    "ten digits": (changed(">100<", ">1000000000<"), None, "bad_number"),
    "line break": (changed(">100<", ">100\n<"), None, "bad_number"),
    "other digits": (changed(">100<", ">١٢<"), None, "bad_number"),
    "empty tcp": (
        changed("<n2cpVotes>120</n2cpVotes>", "<n2cpVotes/>"),
        None,
        "bad_number",
    ),
    "same area number": (changed(' number="2"', ' number="01"'), "duplicate_key", None),
    "same area name": (changed("Southmere", "NORTHVALE"), "duplicate_key", None),
    "same party code": (changed('code="KAP"', 'code="alp"'), "duplicate_key", None),
    "same booth id": (changed('id="2"', 'id=" 1"'), "duplicate_key", None),
    "same position": (
        changed('ballotOrderNumber="2"', 'ballotOrderNumber="1"'),
        "duplicate_key",
        None,
    ),
}


def make_zip(
    entries: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in entries.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def zipped(xml: str | bytes) -> bytes:
    return make_zip({"publicResults.xml": xml})


_ZIP_WITH_EXTRA_ENTRIES = make_zip(
    {
        "notes.txt": "hello",
        "style/": "",
        "publicResults.xml": FIRST_SNAPSHOT,
        "style/é.css": "",
    },
    zipfile.ZIP_STORED,
)


def _corrupt_entry_size(data: bytes) -> bytes:
    size_offset = data.rindex(b"PK\x01\x02") + 24
    return data[:size_offset] + (2**31).to_bytes(4, "little") + data[size_offset + 4 :]


# ZIP variants of the first snapshot, as (ZIP bytes, expected error).
ZIP_VARIANTS = {
    "extra entries": (_ZIP_WITH_EXTRA_ENTRIES, None),
    "null": (None, "bad_zip"),
    "empty": (b"", "bad_zip"),
    "web page": (b"<html>Not found</html>", "bad_zip"),
    "cut off": (zipped(FIRST_SNAPSHOT)[:-30], "bad_zip"),
    "damaged snapshot": (
        zipped(FIRST_SNAPSHOT)[:100] + b"\xff" * 9 + zipped(FIRST_SNAPSHOT)[109:],
        "bad_zip",
    ),
    "damaged extra": (_ZIP_WITH_EXTRA_ENTRIES.replace(b"hello", b"jello"), "bad_zip"),
    "false size": (_corrupt_entry_size(zipped(FIRST_SNAPSHOT)), "bad_zip"),
    "no entries": (make_zip({}), "no_snapshot"),
    "in a folder": (make_zip({"old/publicResults.xml": FIRST_SNAPSHOT}), "no_snapshot"),
    "other case": (make_zip({"publicresults.xml": FIRST_SNAPSHOT}), "no_snapshot"),
    "not UTF-8": (zipped(changed("Postal", "Pöstal").encode("latin-1")), "bad_xml"),
}


def make_archive(
    archive_id, mode, zip_bytes, election=1, minute=None, word="district"
) -> dict:
    """Build a pending archive row. By default, archives arrive in ``archive_id`` order."""
    return {
        "archive_id": archive_id,
        "election_id": election,
        "area_word": word,
        "run_mode": mode,
        "arrived_at": POLLS_CLOSE
        + timedelta(minutes=archive_id if minute is None else minute),
        "file_path": "../not/unique.zip",
        "zip_bytes": zip_bytes,
    }


def make_edge_case_archives() -> list[dict]:
    """Build archives for every snapshot and ZIP variant in every run mode.

    They span several elections, and many share an arrival time.
    """
    documents = [SECOND_SNAPSHOT, *(xml for xml, _, _ in SNAPSHOT_VARIANTS.values())]
    payloads = [
        *map(zipped, documents),
        *(zip_bytes for zip_bytes, _ in ZIP_VARIANTS.values()),
    ]
    cases = [
        (zip_bytes, mode)
        for zip_bytes in payloads
        for mode in ("setup", "results", "Results")
    ]
    district_archives = [
        make_archive(index, mode, zip_bytes, election=index % 4, minute=index * 7 % 11)
        for index, (zip_bytes, mode) in enumerate(cases)
    ]
    ward_zip = zipped(FIRST_SNAPSHOT.replace("district", "ward"))
    return district_archives + [
        make_archive(1000 + index, mode, ward_zip, election=9, word=word)
        for index, (mode, word) in enumerate(
            [("results", "ward"), ("setup", "ward"), ("results", "shire")]
        )
    ]


def make_edge_case_snapshots() -> list[dict]:
    """Build one election per variant, with the variant as sync 2 between two valid snapshots."""
    return [
        {
            "election_id": election,
            "sync_no": sync_no,
            "area_word": word,
            "xml_text": xml,
        }
        for election, variant in enumerate(
            [None, *(xml for xml, _, _ in SNAPSHOT_VARIANTS.values())], -1
        )
        for sync_no, word, xml in [
            (1, "district", FIRST_SNAPSHOT),
            (2, "district", variant),
            (4, "ward", SECOND_SNAPSHOT.replace("district", "ward")),
        ]
    ]
