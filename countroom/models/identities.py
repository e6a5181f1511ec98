"""Resolve candidate identities across the elections of a jurisdiction.

1. Candidacies with a full first name are grouped by first name and surname. If middle initials
   or genders conflict, or the name appears twice in one election, the group is split by those
   attributes, by area and, within one area, by party.
2. A candidacy with only an initial, or no given name, is linked to one of these people if a
   match key identifies exactly one.
3. The remaining candidacies are grouped by surname, initial and area.
4. A person has at most one candidacy per election, so only the strongest link is kept.

Every step is a group-by or an equi-join; there are no pairwise comparisons of candidacies.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from countroom.functions.text import normalize_name
from countroom.keys import AREA_KEY, BALLOT_KEY, ELECTION_KEY
from countroom.reports.candidates import build_candidacies
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData

# Columns to match on, besides the surname, when a candidacy has no first name. In priority order.
MATCH_KEYS = (
    ("initial", "area_id", "party"),
    ("initial", "area_id"),
    ("initial", "party"),
    ("initial",),
    ("area_id", "party"),
    ("area_id",),
    ("party",),
)

# How a candidacy was matched to a person, from the strongest method to the weakest.
_MATCH_METHODS = (
    "full_name",
    *("_".join(match_key).replace("area_id", "area") for match_key in MATCH_KEYS),
    "surname_area",
    "alone",
)
_ACCENTED_LATIN_CODE_POINTS = range(0xC0, 0x250)


def candidate_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate with a ``person_id`` stable across elections and its match method.

    The id is ``<election>/<area>/<ballot position>`` of the person's first candidacy. Names are
    the most complete ones known for the person.
    """
    data = ElectionData(spark, data_dir)
    return resolve_people(
        build_candidacies(data.candidates, data.candidate_details, data.elections)
    )


def resolve_people(candidacies: DataFrame) -> DataFrame:
    """Group candidacies into people. Those without a surname or jurisdiction stay unmatched."""
    parsed = materialize(_with_name_parts(candidacies))
    has_full_name = col("family").isNotNull() & col("first_name").isNotNull()
    full_names = materialize(_group_full_names(parsed.filter(has_full_name)))
    linked = full_names.unionByName(
        _link_by_match_keys(parsed.filter(~has_full_name), full_names)
    )

    rank_window = Window.partitionBy("person", *ELECTION_KEY).orderBy(
        "basis", "area_id", "ballot_position"
    )
    is_best_match = row_number().over(rank_window) == 1
    people = materialize(
        linked.withColumns(
            {
                "person": when(is_best_match, col("person")).otherwise(
                    _identity_key(*BALLOT_KEY)
                ),
                "basis": when(is_best_match, col("basis")).otherwise(
                    _MATCH_METHODS.index("alone")
                ),
            }
        )
    )

    candidacy_order = struct(col("polling_day").isNull(), "polling_day", *BALLOT_KEY)
    profiles = people.groupBy("person").agg(
        min_by(concat_ws("/", *BALLOT_KEY), candidacy_order).alias("person_id"),
        F.max("surname").alias("surname"),
        max_by("givennames", struct(length("givennames"), "givennames")).alias(
            "givennames"
        ),
        count("*").alias("election_count"),
    )
    match_method = when(
        col("election_count") > 1, lit(list(_MATCH_METHODS))[col("basis")]
    )
    return (
        people.drop("surname", "givennames")
        .join(profiles, "person")
        .select(
            *BALLOT_KEY,
            *profiles.drop("person").columns,
            "party",
            match_method.otherwise("alone").alias("link_basis"),
        )
    )


def _with_name_parts(candidacies: DataFrame) -> DataFrame:
    surname = coalesce("surname", normalize_name("ballot_name"))
    surname_key = normalize_name(regexp_replace(_strip_accents(surname), r"\P{L}", ""))
    name_tokens = regexp_extract_all(
        _strip_accents(col("givennames")), lit(r"\p{L}+"), 0
    )
    first_token = get(name_tokens, 0)
    has_family_key = col("jurisdiction_id").isNotNull() & surname_key.isNotNull()
    return candidacies.select(
        *BALLOT_KEY,
        "polling_day",
        "party",
        "givennames",
        surname.alias("surname"),
        normalize_name("gender").alias("gender"),
        when(has_family_key, concat_ws("/", "jurisdiction_id", surname_key)).alias(
            "family"
        ),
        substring(first_token, 1, 1).alias("initial"),
        when(length(first_token) > 1, first_token).alias("first_name"),
        substring(get(name_tokens, 1), 1, 1).alias("middle_initial"),
    )


def _group_full_names(full_names: DataFrame) -> DataFrame:
    name_key = ["family", "first_name"]
    conflicts = full_names.groupBy(name_key).agg(
        (F.min("middle_initial") != F.max("middle_initial")).alias("by_middle_initial"),
        (F.min("gender") != F.max("gender")).alias("by_gender"),
        (count_distinct("election_id") < count("*")).alias("by_area_id"),
        (count_distinct(*AREA_KEY) < count("*")).alias("by_party"),
    )
    disambiguators = (
        when(col(f"by_{attribute}"), col(attribute)).alias(attribute)
        for attribute in ("middle_initial", "gender", "area_id", "party")
    )
    return full_names.join(conflicts, name_key).select(
        *full_names.columns,
        _identity_key(*name_key, *disambiguators).alias("person"),
        lit(_MATCH_METHODS.index("full_name")).alias("basis"),
    )


def _link_by_match_keys(partial_names: DataFrame, full_names: DataFrame) -> DataFrame:
    match_keys = array(
        *(_identity_key("family", *match_key) for match_key in MATCH_KEYS)
    )
    person_lookup = (
        full_names.select(
            explode(match_keys).alias("clue"), "person", "initial", "gender"
        )
        .groupBy("clue")
        .agg(
            (F.min("person") == F.max("person")).alias("is_unique"),
            F.max(struct("gender", "initial", "person")).alias("owner"),
        )
        .filter("is_unique")
    )

    def is_compatible(attribute: str) -> Column:
        return coalesce(col(attribute) == col("owner")[attribute], lit(True))

    links = (
        partial_names.dropna(subset="family")
        .select(
            *BALLOT_KEY,
            "initial",
            "gender",
            posexplode(match_keys).alias("rank", "clue"),
        )
        .join(person_lookup, "clue")
        .filter(is_compatible("initial") & is_compatible("gender"))
        .groupBy(BALLOT_KEY)
        .agg(min_by("owner.person", "rank").alias("owner"), F.min("rank").alias("rank"))
    )

    # Within a surname and area, impute a missing initial if all known initials agree. Add the
    # party to the key only if two of the candidacies were on the same ballot paper.
    area_window = Window.partitionBy(
        coalesce("family", _identity_key(*BALLOT_KEY)), "area_id"
    )
    min_initial = F.min("initial").over(area_window)
    max_initial = F.max("initial").over(area_window)
    initial = coalesce("initial", when(min_initial == max_initial, min_initial)).alias(
        "initial"
    )
    party = when(F.max("on_paper").over(area_window) > 1, col("party")).alias("party")
    fallback_key = when(
        col("family").isNotNull(), _identity_key("family", "area_id", initial, party)
    )
    same_ballot_count = count("*").over(
        area_window.orderBy(ELECTION_KEY).rangeBetween(0, 0)
    )
    joined = partial_names.join(links, BALLOT_KEY, "left").withColumn(
        "on_paper", same_ballot_count
    )
    return joined.select(
        *partial_names.columns,
        coalesce("owner", fallback_key, _identity_key(*BALLOT_KEY)).alias("person"),
        coalesce(col("rank") + 1, lit(_MATCH_METHODS.index("surname_area"))).alias(
            "basis"
        ),
    )


def _identity_key(*columns: Column | str) -> Column:
    """Build a string key that is equal only for the same column names and values."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _strip_accents(text: Column) -> Column:
    accented = "".join(map(chr, _ACCENTED_LATIN_CODE_POINTS))
    unaccented = "".join(unicodedata.normalize("NFD", letter)[0] for letter in accented)
    return translate(text, accented, unaccented)
