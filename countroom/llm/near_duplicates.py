"""Cluster near-duplicate documents using an LSH forest.

1. One pass computes each text's MinHash labels and a fingerprint of its shingle set. Documents
   with identical sets are then represented by the one with the smallest id.
2. The forest generates candidate pairs by longest common prefix.
3. Candidates are verified on the full sets, and the edges are merged into connected components.
4. Where an oversized region still spans several components, its members are compared exactly, so
   splitting a region into leaves never loses a match.

Only the texts of candidate documents are shuffled, and a cluster of duplicates yields about one
edge per member rather than all pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)

from countroom.llm.arrays import to_struct_array, sizes_to_bounds, rows_as_lists
from countroom.llm.corpus import read_table
from countroom.llm.crowds import build_candidate_cells
from countroom.llm.joins import lookup_join
from countroom.llm.link_groups import link_groups, min_reachable_nodes
from countroom.llm.lsh_forest import LSHForest, search_forest
from countroom.llm.shingles import ShingleSimilarity
from countroom.llm.tasks import map_groups, map_text_batches, iter_text_batches
from countroom.scratch import materialize, materialize_and_clean_up

# In oversized regions, verify this many neighbours per document first. Step 4 covers the rest.
_INITIAL_ATTEMPTS = 2


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable through near-duplicate matches, and the document
    with that id is kept. A null text, or one without words, matches nothing. Neither does a row
    with a null id, which is kept and has a null component. Duplicate rows give duplicate results,
    and different texts with the same id may each add matches for that id. Other columns are
    ignored, and empty input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    return materialize_and_clean_up(
        lambda: _find_components(texts, similarity, forest)
    ).withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unchanged.

    Rows with the same non-null ``doc_id`` and the same ``text`` are deduplicated.
    """
    kept_counts = (
        find_near_duplicates(docs, similarity, forest)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(count_if("kept").alias("kept_rows"))
    )
    affected_ids = materialize(kept_counts.filter(col("kept_rows") != 1))
    unique_docs = lookup_join(docs, affected_ids.select("doc_id"), "doc_id", "anti")
    duplicate_ids = affected_ids.filter(col("kept_rows") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = lookup_join(docs, duplicate_ids, "doc_id", "semi")
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents table at a similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def _find_components(
    texts: DataFrame, similarity: ShingleSimilarity, forest: LSHForest
) -> DataFrame:
    """Find near-duplicate components, allowing duplicate ids.

    The search joins texts on id, so ids must be unique for its cells to stay small. Each distinct
    text of a duplicate id therefore gets a surrogate key, a hash of the id and text, and components
    that share an original id are merged afterwards.
    """
    id_counts = texts.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter(col("count") > 1))
    if duplicate_ids.isEmpty():
        return _find_components_for_unique_ids(texts, similarity, forest)

    has_unique_id = col("count").isNull()
    node_id = when(has_unique_id, col("doc_id")).otherwise(
        xxhash64("doc_id", lit("text"), "text")
    )
    rows = lookup_join(texts.dropna(subset="doc_id"), duplicate_ids, "doc_id", "left")
    rows = rows.withColumn("node", node_id)
    unique_rows, rekeyed_rows = (
        rows.filter(condition).select("node", "text")
        for condition in (has_unique_id, ~has_unique_id)
    )
    deduplicated = (
        texts.filter(col("doc_id").isNull())
        .union(unique_rows)
        .union(rekeyed_rows.distinct())
    )
    components = materialize(
        _find_components_for_unique_ids(deduplicated, similarity, forest)
    )

    node_components = components.withColumnRenamed("doc_id", "node")
    row_id = monotonically_increasing_id()
    rows = materialize(rows.select("doc_id", "node", row_id.alias("row")))
    rows = materialize(lookup_join(rows, node_components, "node", spread_by="row"))
    min_ids = rows.groupBy("component_id").agg(F.min("doc_id").alias("first"))
    rows = lookup_join(rows, min_ids, "component_id", spread_by="row").drop(
        "component_id"
    )
    edges = (
        rows.filter("doc_id != first")
        .select("first", "doc_id")
        .toDF("a", "b")
        .distinct()
    )
    merged = lookup_join(rows, link_groups(edges), "doc_id", "left", spread_by="row")
    labelled = merged.select("doc_id", "n_shingles", coalesce("component_id", "doc_id"))
    return components.filter(col("doc_id").isNull()).union(labelled)


def _find_components_for_unique_ids(
    texts: DataFrame, similarity: ShingleSimilarity, forest: LSHForest
) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, similarity, forest))
    is_eligible = col("doc_id").isNotNull() & (col("size") > 0)
    duplicate_sets = (
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    sketches = lookup_join(
        sketches, duplicate_sets.drop("last"), "fingerprint", "left", spread_by="doc_id"
    )
    sketches = sketches.withColumn(
        "first", when(is_eligible, coalesce("first", "doc_id"))
    )

    distinct_sets = sketches.filter(col("doc_id") == col("first"))
    neighbours, unresolved_regions = search_forest(forest, distinct_sets, similarity)
    components = link_groups(
        _verify_candidate_pairs(_build_neighbour_cells(neighbours), texts, similarity)
    )
    extra_edges = _verify_candidate_pairs(
        build_candidate_cells(unresolved_regions, components, texts, similarity),
        texts,
        similarity,
    )
    components = link_groups(extra_edges.union(components)).withColumnRenamed(
        "doc_id", "first"
    )

    return lookup_join(
        sketches, components, "first", "left", spread_by="doc_id"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "first", "doc_id").alias("component_id"),
    )


def _compute_sketches(
    texts: DataFrame, similarity: ShingleSimilarity, forest: LSHForest
) -> DataFrame:
    def sketch_texts(text_batch: pa.Array) -> pa.Array:
        hashes, bounds = similarity.sets(text_batch)
        roots, tails = map(rows_as_lists, forest.labels(hashes, bounds))
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, bounds[1:-1])
        ]
        fingerprint = pa.array(digests, pa.binary())
        return to_struct_array(
            size=np.diff(bounds), fingerprint=fingerprint, roots=roots, tails=tails
        )

    schema = "size bigint, fingerprint binary, roots array<bigint>, tails array<bigint>"
    sketch = map_text_batches(sketch_texts, "text", schema).alias("sketch")
    return texts.select("doc_id", sketch).select("doc_id", "sketch.*")


def _build_neighbour_cells(neighbours: DataFrame) -> DataFrame:
    """Group each document and its higher-id neighbours into a cell. Each tree adds only a few."""
    endpoints = array("doc_id", "neighbour")
    closest_first = Window.partitionBy("end").orderBy(desc("depth"), "a", "b")
    pairs = (
        neighbours.select(
            explode(endpoints).alias("end"),
            array_min(endpoints).alias("a"),
            array_max(endpoints).alias("b"),
            "depth",
            "sure",
        )
        .repartition("end")
        .groupBy("end", "a", "b")
        .agg(F.sum("depth").alias("depth"), bool_or("sure").alias("sure"))
        .withColumn("place", row_number().over(closest_first))
        .filter(col("sure") | (col("place") <= _INITIAL_ATTEMPTS))
    )
    member = explode(array("a", "b")).alias("doc_id")
    return pairs.select(col("a").alias("cell"), member).distinct()


def _verify_candidate_pairs(
    cells: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return edges ``(a, b)`` connecting each cell's near duplicates, verified on full sets."""

    def verify_cells(
        batch: pa.RecordBatch, cell_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        shingle_sets = [
            similarity.sets(text_batch)
            for text_batch in iter_text_batches(batch["text"])
        ]
        hashes = np.concatenate([batch_hashes for batch_hashes, _ in shingle_sets])
        bounds = sizes_to_bounds(
            np.concatenate([np.diff(batch_bounds) for _, batch_bounds in shingle_sets])
        )
        labels = np.arange(len(batch))
        for start, end in pairwise(cell_bounds):
            set_bounds = bounds[start : end + 1]
            edges = similarity.links(
                hashes[set_bounds[0] : set_bounds[-1]], set_bounds - set_bounds[0]
            )
            labels[start:end] = start + min_reachable_nodes(*edges, end - start)
        ids = batch["doc_id"].to_numpy()
        is_duplicate = ids[labels] != ids
        yield pa.record_batch({"a": ids[labels][is_duplicate], "b": ids[is_duplicate]})

    members = lookup_join(texts, cells, "doc_id")
    members = members.withColumn("text", make_valid_utf8(col("text").cast("string")))
    return map_groups(members, ["cell"], verify_cells, "a bigint, b bigint")
