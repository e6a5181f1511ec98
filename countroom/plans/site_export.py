"""Export each area's results as one JSON document, for pages and maps that cannot query a store.

    <root>/<name>/election_bucket=<n>/*.json     the documents of one export, as JSON Lines
    <root>/_exports/<n>.txt                      pointer file naming the n-th export

An export is published atomically by writing its pointer file, so readers never see a mix of two
exports. Older exports are retained until you remove them.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from countroom.keys import (
    AREA_KEY,
    BALLOT_KEY,
    BOOTH_KEY,
    VOTE_TYPE_PRIMARY,
    VOTE_TYPE_TCP,
)
from countroom.operators.details import get_latest_booth_details
from countroom.scratch import materialize, create_scratch_folder
from countroom.sources.election_data import ElectionData
from countroom.sources.folders import Folder
from countroom.store.buckets import create_bucketed_writer, filter_by_election

DOCUMENT_SCHEMA = (
    "election_id bigint, area_id bigint, area_name string, enrolment int, declared_name string, "
    "candidates array<struct<ballot_position: bigint, ballot_name: string, party: string, "
    "primary_votes: bigint, tcp_votes: bigint>>, "
    "booths array<struct<booth_id: bigint, booth_name: string, latitude: decimal(15,8), "
    "longitude: decimal(15,8), primary_votes: array<int>, tcp_votes: array<int>>>"
)

_VOTE_COLUMNS = {"primary_votes": VOTE_TYPE_PRIMARY, "tcp_votes": VOTE_TYPE_TCP}


def results_site_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the area documents twice to the same root and read back the current export."""
    data = ElectionData(spark, data_dir)
    root = create_scratch_folder(spark, "site")
    documents = materialize(
        build_area_documents(
            data.results, data.areas, data.booths, data.candidates, data.booth_details
        )
    )
    export_documents(documents, root)
    export_documents(documents, root)
    return read_documents(spark, root)


def build_area_documents(
    results: DataFrame,
    areas: DataFrame,
    booths: DataFrame,
    candidates: DataFrame,
    booth_details: DataFrame,
) -> DataFrame:
    """Build one row per area, with candidates sorted by ballot position and booths by id.

    Each booth's vote arrays are aligned with the candidates, with null for missing counts. Counts
    for unknown booths or candidates are excluded.
    """
    vote_type_aggs = (
        F.max(when(col("vote_type") == vote_type, col("votes"))).alias(name)
        for name, vote_type in _VOTE_COLUMNS.items()
    )
    ballot_position = col("candidate_id").alias("ballot_position")
    counts = (
        results.join(booths, BOOTH_KEY, "semi")
        .groupBy(*BOOTH_KEY, ballot_position)
        .agg(*vote_type_aggs)
    )
    counts = materialize(counts)

    totals = counts.groupBy(BALLOT_KEY).agg(
        *(F.sum(name).alias(name) for name in _VOTE_COLUMNS)
    )
    area_candidates = (
        candidates.join(totals, BALLOT_KEY, "left")
        .groupBy(AREA_KEY)
        .agg(
            _collect_sorted(
                "ballot_position", "ballot_name", "party", *_VOTE_COLUMNS
            ).alias("candidates")
        )
    )
    count_entries = collect_list(struct("ballot_position", struct(*_VOTE_COLUMNS)))
    area_booths = (
        booths.select(*BOOTH_KEY, "booth_name")
        .join(
            get_latest_booth_details(booth_details, "latitude", "longitude"),
            BOOTH_KEY,
            "left",
        )
        .join(
            counts.groupBy(BOOTH_KEY).agg(count_entries.alias("counts")),
            BOOTH_KEY,
            "left",
        )
        .groupBy(AREA_KEY)
        .agg(
            _collect_sorted(
                "booth_id", "booth_name", "latitude", "longitude", "counts"
            ).alias("booths")
        )
    )

    def align_votes_to_ballot(booth: Column) -> Column:
        counts_by_position = map_from_entries(booth["counts"])
        ordered_counts = transform(
            "candidates.ballot_position", lambda pos: counts_by_position[pos]
        )
        for name in _VOTE_COLUMNS:
            booth = booth.withField(name, ordered_counts[name])
        return booth.dropFields("counts")

    return (
        areas.select(*AREA_KEY, "area_name", "enrolment", "declared_name")
        .join(area_candidates, AREA_KEY, "left")
        .join(area_booths, AREA_KEY, "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("candidates", "booths")}
        )
        .withColumn("booths", transform("booths", align_votes_to_ballot))
    )


def export_documents(documents: DataFrame, root: str) -> None:
    """Write the documents as the new current export under ``root``, including null fields."""
    folder = Folder(documents.sparkSession, root)
    export_name = uuid4().hex
    create_bucketed_writer(documents).option("ignoreNullFields", False).json(
        f"{folder.uri}/{export_name}"
    )
    version = (
        int(_get_latest_pointer(folder).removeprefix("_exports/").removesuffix(".txt"))
        + 1
    )
    folder.write_new_text(f"_exports/{version:010d}.txt", export_name)


def read_documents(
    spark: SparkSession, root: str, election_id: int | None = None
) -> DataFrame:
    """Read the current export, optionally filtered to one election with partition pruning."""
    folder = Folder(spark, root)
    path = f"{folder.uri}/{folder.read_text(_get_latest_pointer(folder))}"
    documents = spark.read.schema(f"{DOCUMENT_SCHEMA}, election_bucket bigint").json(
        path
    )
    return filter_by_election(documents, election_id)


def _get_latest_pointer(folder: Folder) -> str:
    return max(folder.find("_exports/*.txt"), default="_exports/0.txt")


def _collect_sorted(*fields: str) -> Column:
    return sort_array(collect_list(struct(*fields)))
