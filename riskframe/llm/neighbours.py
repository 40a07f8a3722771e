"""Approximate nearest neighbour search by cosine similarity, with one proximity graph per shard.

Rows are hash-partitioned by id, so shards stay balanced even when many rows have the same vector. Queries are
sent to every shard in bounded blocks, and the per-shard results are merged. Search cost depends little on shard
size, so shards grow with the table, up to what fits in a task's memory.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    from_list_array,
    lists_to_matrix,
    matrix_to_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from riskframe.llm.frames import ddl_to_arrow_schema, to_record_batch
from riskframe.llm.graph import BATCH_SIZE, GraphSettings, beam_search, build_graph
from riskframe.runtime import materialize, scratch_tables

# The default target shard size is max(MIN_SHARD_ROWS, SHARD_GROWTH * sqrt(row count)).
MIN_SHARD_ROWS = 8_192
SHARD_GROWTH = 16
# Maximum number of vector components per shard or query block: 64 MB in double precision.
MAX_COMPONENTS = 2**23
SEARCH_BEAM = 128

_NODES_SCHEMA = (
    "shard int, dimensions int, node int, ids array<long>, vector {}, edges array<int>"
)
_MATCHES_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index with one row per distinct vector in each shard: its ``node`` number, ``ids`` and ``edges``.

    The same rules apply to indexed rows and queries. Rows are skipped if the id is null, or the vector is null,
    empty, all zeros or has a null or non-finite component. Rows are deduplicated by id, keeping the smallest vector
    in sort order. Only vectors of the same dimension are compared. Other columns are ignored.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_rows: int | None = None,
        settings: GraphSettings = GraphSettings(),
    ) -> "GraphIndex":
        """Build an index with up to roughly ``shard_rows`` rows per shard (default: derived from the row count)."""
        with scratch_tables():
            valid_vectors = materialize(
                _select_valid_vectors(vectors, id_column, vector_column)
            )
            num_shards = _estimate_num_partitions(
                valid_vectors,
                lambda count: shard_rows
                or max(MIN_SHARD_ROWS, SHARD_GROWTH * math.sqrt(count)),
            )
            schema = _NODES_SCHEMA.format(
                valid_vectors.schema["vector"].dataType.simpleString()
            )
            nodes = (
                valid_vectors.withColumn("shard", _hash_partition_id("id", num_shards))
                .repartitionById(num_shards, "shard")
                .groupBy("shard", "dimensions")
                .applyInArrow(lambda shard: _index_shard(shard, settings), schema)
            )
            return cls(materialize(nodes, outlive_block=True), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        beam: int = SEARCH_BEAM,
        skip_own_id: bool = True,
        block_rows: int = MAX_COMPONENTS,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``id`` and ``score`` for each query's ``k`` approximate nearest neighbours.

        ``score`` is the double-precision cosine similarity of the original vectors; ties go to the smaller id.
        A query with fewer than ``k`` candidates returns all of them, and a query with none returns no rows.
        """
        valid_queries = materialize(
            _select_valid_vectors(queries, id_column, vector_column)
        )
        num_blocks = _estimate_num_partitions(valid_queries, lambda _: block_rows)
        # Repartition before replicating the queries to every shard, while there are far fewer rows to shuffle.
        valid_queries = valid_queries.repartition(self.shards, "id").withColumn(
            "block", _hash_partition_id("id", num_blocks)
        )
        valid_queries = valid_queries.withColumn(
            "shard", _explode_partition_ids(self.shards)
        )
        nodes = self.nodes.withColumn("block", _explode_partition_ids(num_blocks))

        group_keys = ("shard", "block", "dimensions")
        search = partial(
            _search_shard, k=k, beam=max(beam, k + 1), skip_own_id=skip_own_id
        )
        schema = ddl_to_arrow_schema(_MATCHES_SCHEMA)
        matches = (
            nodes.groupBy(*group_keys)
            .cogroup(valid_queries.groupBy(*group_keys))
            .applyInArrow(
                lambda shard, block: search(shard, block, schema), _MATCHES_SCHEMA
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
            F.col("rank") <= k
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector_type = (
        "array<float>"
        if df.select(vector_column).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(vector_type).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _estimate_num_partitions(
    df: DataFrame, rows_per_partition: Callable[[int], float]
) -> int:
    num_rows, num_components = df.agg(F.count("*"), F.sum("dimensions")).first()
    return (
        math.ceil(
            max(
                num_rows / rows_per_partition(num_rows), num_components / MAX_COMPONENTS
            )
        )
        if num_rows
        else 1
    )


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _index_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build a shard's graph. Duplicate vectors share one node, and nodes are permuted by a hash of their first id."""
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    vectors = _to_vector_matrix(shard)
    _, unique_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    permutation = np.argsort(mix64(ids[unique_indices]))
    row_to_node = np.argsort(permutation)[inverse.ravel()]
    unique_indices = unique_indices[permutation]
    edges = build_graph(_normalise_vectors(vectors[unique_indices]), settings).astype(
        np.int32
    )

    nodes = shard.take(unique_indices)
    return pa.table(
        {
            "shard": nodes["shard"],
            "dimensions": nodes["dimensions"],
            "node": np.arange(len(unique_indices), dtype=np.int32),
            "ids": to_list_array(
                ids[np.argsort(row_to_node, kind="stable")], np.bincount(row_to_node)
            ),
            "vector": nodes["vector"],
            "edges": matrix_to_lists(edges),
        }
    )


def _search_shard(
    nodes: pa.Table,
    queries: pa.Table,
    schema: pa.Schema,
    k: int,
    beam: int,
    skip_own_id: bool,
) -> pa.Table:
    """Run beam search on one shard for a block of queries, then rerank the candidates by exact cosine similarity."""
    if not (len(nodes) and len(queries)):
        return schema.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _rescale_vectors(_to_vector_matrix(nodes))
    unit_vectors = _normalise_vectors(vectors)
    edges = lists_to_matrix(nodes["edges"].combine_chunks())
    ids, id_counts = from_list_array(nodes["ids"].combine_chunks())

    batches = []
    for offset in range(0, len(queries), BATCH_SIZE):
        query_batch = queries.slice(offset, BATCH_SIZE)
        query_ids, query_vectors = query_batch["id"].to_numpy(), _rescale_vectors(
            _to_vector_matrix(query_batch)
        )
        beams, _ = beam_search(
            unit_vectors, edges, _normalise_vectors(query_vectors), beam
        )
        query_indices, beam_indices = np.nonzero(beams >= 0)
        node_indices = beams[query_indices, beam_indices]
        scores = np.column_stack(
            [
                _cosine_similarity(query_vectors, vectors[candidates])
                for candidates in beams.T
            ]
        )[query_indices, beam_indices]

        # A node's ids are sorted in ascending order, so only the first k + 1 can be in a query's top k.
        counts = np.minimum(id_counts[node_indices], k + 1)
        query_indices, scores, candidates = (
            query_indices.repeat(counts),
            scores.repeat(counts),
            ids[concat_ranges(lengths_to_offsets(id_counts)[node_indices], counts)],
        )
        order = np.lexsort((candidates, -scores, query_indices))
        if skip_own_id:
            order = order[candidates[order] != query_ids[query_indices[order]]]
        top_k = order[concat_ranges(0, np.bincount(query_indices[order])) < k]
        batches.append(
            to_record_batch(
                [query_ids[query_indices[top_k]], candidates[top_k], scores[top_k]],
                schema,
            )
        )
    return pa.Table.from_batches(batches)


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return lists_to_matrix(table["vector"].combine_chunks()).astype(np.float64)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors so that the nearest neighbour has the highest cosine similarity."""
    vectors = _rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
