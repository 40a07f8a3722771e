"""Cluster near-duplicate documents with a self-join on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one representative with a copy count.
2. Sets that share no MinHash band with another set are skipped. The rest are partitioned into size-bounded blocks,
   so that sets with shared bands tend to be co-located.
3. Two blocks are compared if any of their sets share a band. Within each block pair (a tile), candidates are pruned
   by posterior probability and then verified exactly; see ``minhash``.
4. Each tile emits link counts and a spanning forest instead of its pairs. Every pair belongs to exactly one tile,
   so the counts are exact. The forests are then merged into clusters.

A large group of near-duplicates is therefore split into many tiles of equal cost, and its pairs are never
materialized as rows. Members that are provably similar to each other, such as pages from the same template, form
a core and need no pairwise comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    from_list_array,
    lists_to_matrix,
    matrix_to_lists,
    mix64,
    sums,
    to_list_array,
)
from riskframe.llm.components import connected_components
from riskframe.llm.frames import (
    Columns,
    ddl_to_arrow_schema,
    to_record_batch,
    join_derived_columns,
    filter_by_ids,
    id_key,
    select_texts_with_id,
    map_text_batches,
    text_or_empty,
    make_temp_column_name,
)
from riskframe.llm.minhash import (
    SimilaritySettings,
    Sketches,
    band_hashes,
    pruning_values,
    build_shingle_sets,
    find_similar_pairs,
)
from riskframe.llm.phases import in_phases
from riskframe.runtime import materialize

# Approximate limits on the sets and shingles per block; whichever is reached first applies.
BLOCK_SETS = 1_024
BLOCK_SHINGLES = 2**19
# Approximate number of sets sampled from a large group to compute its centre by majority vote.
CENTRE_VOTERS = 128

_FINGERPRINT = ["high", "low"]
_LINKS = "id long, links long, root long"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Add each document's cluster id (``class_id``) and the number of other documents similar to it (``n_links``).

    A cluster is a connected component of the similarity graph, identified by its minimum id. Text is tokenized on
    ASCII whitespace and lowercased. A text with fewer words than the shingle size forms a single shingle.

    All rows are returned. A row with no words or a null id has no links and uses its own id as ``class_id``. Rows
    that share an id are treated as one document, represented by one of their texts. Other columns are preserved;
    existing ``class_id`` and ``n_links`` columns are overwritten.
    """
    linked = _find_linked_documents(
        select_texts_with_id(docs, id_column, text_column), similarity, block_sets
    )
    return join_derived_columns(
        docs,
        id_key(id_column),
        linked,
        lambda result: {
            "class_id": F.coalesce(result.class_id, F.col(id_column)),
            "n_links": F.coalesce(result.n_links, F.lit(0)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all columns, for the minimum id in each cluster from ``cluster_near_duplicates``.

    If several rows share that id, keep one whose text was used in the comparison.
    """
    linked = _find_linked_documents(
        select_texts_with_id(docs, id_column, text_column), similarity, BLOCK_SETS
    )
    deduped = filter_by_ids(
        docs,
        id_column,
        linked.filter("id > class_id OR n_rows > 1").select("id"),
        "anti",
    )
    duplicate_keys = linked.filter("id = class_id AND n_rows > 1").select(
        F.array("id", "version")
    )
    if duplicate_keys.isEmpty():
        return deduped
    key_col = make_temp_column_name()
    keyed = docs.withColumn(
        key_col,
        F.array(F.col(id_column).cast("long"), F.xxhash64(text_or_empty(text_column))),
    )
    return deduped.union(
        filter_by_ids(keyed, key_col, duplicate_keys, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _find_linked_documents(
    texts: DataFrame, similarity: SimilaritySettings, block_sets: int
) -> DataFrame:
    """Return ``id``, ``version``, ``n_rows``, ``class_id`` and ``n_links`` for ids with links or multiple rows."""
    texts = texts.withColumn("version", F.xxhash64("text"))
    with in_phases(texts.sparkSession):
        fingerprints = map_text_batches(
            texts,
            partial(_compute_fingerprints_and_bands, similarity=similarity),
            "id long, version long, high long, low long, size long, bands array<long>",
        )
        sketch = F.min(F.struct("version", *_FINGERPRINT, "size", "bands")).alias(
            "sketch"
        )
        deduped_by_id = fingerprints.groupBy("id").agg(
            F.count("*").alias("n_rows"), sketch
        )
        members = materialize(deduped_by_id.select("id", "n_rows", "sketch.*"))
        representative = F.min(F.struct("id", "version", "size", "bands")).alias(
            "first"
        )
        unique_sets = members.groupBy(_FINGERPRINT).agg(
            F.count("*").alias("copies"), representative
        )
        unique_sets = materialize(
            unique_sets.select(*_FINGERPRINT, "copies", "first.*")
        )

        candidates = _find_lsh_candidates(unique_sets, block_sets)
        sketches = _build_candidate_sketches(texts, candidates, similarity)
        assignments = _assign_blocks(
            candidates.join(
                _cores(candidates, sketches, similarity.threshold), "id", "left"
            )
        )
        core_links = assignments.filter("core IS NOT NULL").select(
            "id", "links", "root"
        )
        links = materialize(
            _compute_tile_links(sketches, assignments, similarity).union(core_links)
        )
        clusters = connected_components(
            links.filter("root < id").selectExpr("id AS child", "root AS parent")
        )

        set_results = (
            unique_sets.join(
                links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(clusters, "id", "left")
            .selectExpr(
                *_FINGERPRINT,
                "nvl(component, id) AS class_id",
                "copies - 1 + nvl(links, 0) AS n_links",
            )
        )
        linked = members.join(set_results, _FINGERPRINT).filter(
            "n_links > 0 OR n_rows > 1"
        )
        return materialize(
            linked.select("id", "version", "n_rows", "class_id", "n_links"),
            outlive_block=True,
        )


def _find_lsh_candidates(unique_sets: DataFrame, block_sets: int) -> DataFrame:
    """Return sets that share an LSH bucket, with ``shared_bands``, ``leader`` (min id in those buckets) and ``load``.

    Here and below, aggregates are materialized before being joined back on a hot key, so that Spark can split the
    skewed partitions.
    """
    band_entries = unique_sets.select("id", F.explode("bands").alias("band"))
    buckets = band_entries.groupBy("band").agg(
        F.min("id").alias("first"), F.count("*").alias("sets")
    )
    load = F.greatest("size", F.lit(BLOCK_SHINGLES // block_sets)).alias("load")
    return materialize(
        band_entries.join(materialize(buckets.filter("sets > 1").drop("sets")), "band")
        .groupBy("id")
        .agg(
            F.min("first").alias("leader"), F.collect_list("band").alias("shared_bands")
        )
        .join(unique_sets.select("id", "version", "copies", load), "id")
    )


def _build_candidate_sketches(
    texts: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute shingles and MinHash values for candidates only, as they are too large to store for every document."""
    join_keys = ["id", "version"]
    candidate_texts = texts.join(
        candidates.select(join_keys).hint("merge"), join_keys
    ).dropDuplicates(join_keys)
    schema = "id long, shingles array<long>, bands array<long>, values array<int>"
    return materialize(
        map_text_batches(
            candidate_texts,
            partial(_compute_sketch_batch, similarity=similarity),
            schema,
        )
    )


def _cores(candidates: DataFrame, described: DataFrame, threshold: float) -> DataFrame:
    """Return ``id`` and ``core`` for sets close to the centre of a group that is too large for one block.

    The centre consists of the shingles found in a majority of a sample of the group. Two sets that lack r and r' of
    its c shingles, and have a and a' additional ones, have a Jaccard index of at least (c - r - r') / (c + a + a').
    They are therefore similar if each deviates by less than half of what the threshold allows. The choice of centre
    affects only performance, not correctness.
    """
    groups = candidates.groupBy("leader").agg(
        F.count("*").alias("sets"), F.sum("load").alias("total")
    )
    groups = materialize(groups.filter(F.col("total") > BLOCK_SHINGLES))
    if groups.isEmpty():
        return groups.selectExpr("leader AS id", "leader AS core").limit(0)

    groups = groups.withColumn("parts", F.ceil(F.col("sets") / CENTRE_VOTERS))
    salt = F.pmod(F.xxhash64("id"), "parts").alias("part")
    salted_candidates = materialize(
        candidates.join(groups, "leader").select("id", "leader", "sets", "parts", salt)
    )
    members = described.select("id", "shingles").join(salted_candidates, "id")
    centres = (
        members.filter("part = 0")
        .withColumn("shingle", F.explode("shingles"))
        .groupBy("leader", "sets", "parts", "shingle")
        .count()
        .filter("2 * count > sets / parts")
        .groupBy("leader", "parts")
        .agg(F.sort_array(F.collect_list("shingle")).alias("centre"))
        .selectExpr(
            "leader",
            "centre",
            "xxhash64(centre) AS core",
            "explode(sequence(0, parts - 1)) AS part",
        )
    )
    with_centres = members.join(centres.hint("merge"), ["leader", "part"])
    intersection_size = F.size(F.array_intersect("shingles", "centre"))
    deviation = (
        F.size("centre")
        + threshold * F.size("shingles")
        - (1 + threshold) * intersection_size
    )
    return materialize(
        with_centres.filter(2 * deviation < (1 - threshold) * F.size("centre")).select(
            "id", "core"
        )
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Hash-partition each core, and each leader's remaining sets, into as many blocks as their load requires.

    For a set in a core, ``links`` counts its links to the other members and ``root`` is the core's minimum id.
    """
    grouped = candidates.withColumn("group", F.coalesce("core", "leader"))
    group_stats = grouped.groupBy("group").agg(
        F.ceil(F.sum("load") / BLOCK_SHINGLES).alias("blocks"),
        F.sum("copies").alias("total"),
        F.min("id").alias("root"),
    )
    block = F.xxhash64("group", F.pmod(F.xxhash64("id"), "blocks")).alias("block")
    assignments = grouped.join(materialize(group_stats), "group").withColumn(
        "links", F.col("total") - F.col("copies")
    )
    return materialize(
        assignments.select(
            "id", "copies", "shared_bands", block, "core", "links", "root"
        )
    )


def _compute_tile_links(
    described: DataFrame, assignments: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the link count and minimum reachable id for each linked set within each tile."""
    # Treat each core as a single unit so that no block pairs are generated within it.
    band_blocks = assignments.selectExpr(
        "explode(shared_bands) AS band", "nvl(core, block) AS unit", "block"
    )
    band_blocks = materialize(band_blocks.distinct())
    units = band_blocks.selectExpr("band", "unit AS other").distinct()
    pairs = (
        band_blocks.join(units, "band")
        .filter("unit < other OR block = other")
        .withColumnRenamed("block", "left")
    )
    pairs = pairs.join(band_blocks.toDF("band", "other", "right"), ["band", "other"])
    is_cross_block = F.col("left") != F.col("right")
    tiles = pairs.groupBy("left", "right").agg(
        F.collect_set(F.when(is_cross_block, F.col("band"))).alias("common")
    )
    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )

    compare = partial(
        _compare_tile,
        schema=ddl_to_arrow_schema(_LINKS),
        similarity=similarity,
        least_matches=similarity.least_matches(),
    )
    # Send a set only to tiles where it has a candidate, to avoid replicating a whole large block for a small one.
    members = described.join(
        assignments.select("id", "copies", "shared_bands", "block"), "id"
    ).join(tile_blocks, "block")
    tile_rows = members.filter(
        ~is_cross_block | F.arrays_overlap("shared_bands", "common")
    ).drop("shared_bands", "common")
    return tile_rows.groupBy("left", "right").applyInArrow(
        lambda tile: compare(tile), _LINKS
    )


def _compute_fingerprints_and_bands(
    rows: pa.RecordBatch, similarity: SimilaritySettings
) -> Columns:
    """Compute the 128-bit fingerprint, size and band hashes of each non-empty shingle set."""
    shingles, sizes = build_shingle_sets(rows["text"], similarity.shingle_words)
    rows, sizes = rows.filter(sizes > 0), sizes[sizes > 0]
    high, low = (
        sums(hashes, sizes).view(np.int64) for hashes in (shingles, mix64(shingles))
    )
    return (
        rows["id"],
        rows["version"],
        high,
        low,
        sizes,
        matrix_to_lists(band_hashes(shingles, sizes, similarity)),
    )


def _compute_sketch_batch(
    rows: pa.RecordBatch, similarity: SimilaritySettings
) -> Columns:
    shingles, sizes = build_shingle_sets(rows["text"], similarity.shingle_words)
    minhashes = (
        matrix_to_lists(hash_fn(shingles, sizes, similarity))
        for hash_fn in (band_hashes, pruning_values)
    )
    return rows["id"], to_list_array(shingles.view(np.int64), sizes), *minhashes


def _compare_tile(
    tile: pa.Table,
    schema: pa.Schema,
    similarity: SimilaritySettings,
    least_matches: list[int],
) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copies, blocks = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    pair_mask = (blocks[left, None] != blocks[right]) | (left[:, None] < right)
    is_similar = find_similar_pairs(
        _unpack_sketches(tile, left),
        _unpack_sketches(tile, right),
        pair_mask,
        similarity,
        least_matches,
    )

    links = np.zeros(len(tile), np.int64)
    links[left] += is_similar @ copies[right]
    links[right] += copies[left] @ is_similar
    columns = ids, links, ids[_find_component_roots(len(tile), left, right, is_similar)]
    return pa.Table.from_batches(
        [to_record_batch([column[links > 0] for column in columns], schema)]
    )


def _unpack_sketches(tile: pa.Table, rows: np.ndarray) -> Sketches:
    shingles, bands, values = (
        tile[name].take(rows).combine_chunks()
        for name in ("shingles", "bands", "values")
    )
    return Sketches(
        *from_list_array(shingles), lists_to_matrix(bands), lists_to_matrix(values)
    )


def _find_component_roots(
    count: int, left: np.ndarray, right: np.ndarray, is_similar: np.ndarray
) -> np.ndarray:
    """Return the minimum row index in each row's connected component within a tile."""
    roots = np.arange(count)
    while True:
        new_roots = roots.copy()
        np.minimum.at(
            new_roots,
            roots[left],
            np.where(is_similar, roots[right], count).min(axis=1),
        )
        np.minimum.at(
            new_roots,
            roots[right],
            np.where(is_similar, roots[left, None], count).min(axis=0),
        )
        new_roots = new_roots[new_roots]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots
