"""Tests for the Jaccard similarity join, candidate pruning and clustering."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import jaccard_join
from riskframe.llm.components import connected_components
from riskframe.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from riskframe.llm.minhash import (
    SimilaritySettings,
    prune_candidates,
    pruning_values,
    build_shingle_sets,
)
from riskframe.runtime import create_small_df
from tests.llm.support import DOCUMENT_SCHEMA, make_distinct_words, documents
from tests.support import index_by_key, collect_column, records


def brute_force_jaccard_clusters(texts, threshold=0.8):
    tokenized = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    adjacency = [[] for _ in texts]
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(shingles_a & shingles_b)) and overlap / len(
            shingles_a | shingles_b
        ) >= threshold:
            adjacency[a].append(b)
            adjacency[b].append(a)
    cluster_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += adjacency[node]
    return [
        {"doc_id": n, "class_id": cluster_ids[n], "n_links": len(adjacency[n])}
        for n in range(len(texts))
    ]


def make_near_duplicates():
    """Generate groups with similarities around the threshold, a long transitive chain, and many exact duplicates."""
    rng, texts = random.Random(2), []
    for group, size in enumerate([2, 3, 5, 8, 150]):
        for _ in range(size):
            words = make_distinct_words(120, f"g{group}-")
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
            texts.append(" ".join(words))
    chain_words = make_distinct_words(400, "c")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    long_doc_words = make_distinct_words(20_000, "l")
    texts += [
        "Two  Words",
        "two words\n",
        "other",
        None,
        "",
        " ",
        " ".join(long_doc_words),
        " ".join(long_doc_words[900:]),
    ]
    texts += [texts[20]] * 60
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold, block_sets", [(0.8, 512), (0.8, 16), (0.6, 64)])
def test_links_and_clusters_match_brute_force(spark, threshold, block_sets):
    texts = make_near_duplicates()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilaritySettings(threshold), block_sets=block_sets
    )
    assert records(
        clusters_df.drop("text").orderBy("doc_id")
    ) == brute_force_jaccard_clusters(texts, threshold)


def test_large_group_core_is_linked_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(4)
    texts = []
    core_ids = []
    find_cores = jaccard_join._cores
    for template in (make_distinct_words(200), make_distinct_words(225)):
        for n_edits in [1] * 150 + [2, 3, 4, 9] * 10:
            replacements = dict.fromkeys(
                rng.sample(range(200), n_edits), f"edit{len(texts)}"
            )
            texts.append(
                " ".join(
                    replacements.get(position, word)
                    for position, word in enumerate(template)
                )
            )
    texts += texts[:20] + [
        " ".join(make_distinct_words(300, "other") + [str(i)]) for i in range(60)
    ]

    def find_cores_spy(*args):
        members_df = find_cores(*args)
        core_ids.extend(collect_column(members_df, "core"))
        return members_df

    monkeypatch.setattr(jaccard_join, "_cores", find_cores_spy)
    clusters_df = cluster_near_duplicates(documents(spark, texts), block_sets=32)
    assert records(
        clusters_df.drop("text").orderBy("doc_id")
    ) == brute_force_jaccard_clusters(texts)
    assert len(core_ids) > 200 and len(set(core_ids)) >= 2


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = make_distinct_words(104, "a")
    below_threshold = make_distinct_words(104, "b")
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    assert collect_column(
        cluster_near_duplicates(documents(spark, texts)).orderBy("doc_id"), "class_id"
    ) == [0, 0, 2, 3]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    assert SimilaritySettings().posterior(20, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


def test_pruning_drops_only_dissimilar_candidates():
    words = make_distinct_words(1004)
    settings = SimilaritySettings()
    texts = pa.array(
        [" ".join(words[: 4 + overlap]) for overlap in (1000, 900, 800, 450, 100)]
    )
    signatures = pruning_values(*build_shingle_sets(texts, 5), settings)
    keep_mask = prune_candidates(
        signatures[:1],
        signatures,
        np.ones((1, 5), bool),
        settings.hashes_per_look,
        settings.least_matches(),
    )
    assert keep_mask.tolist() == [[True, True, True, False, False]]


def test_connected_components_of_shuffled_chains(spark):
    nodes = random.Random(3).sample(range(-30, 30), 60)
    chains = [nodes[:40], nodes[40:58], nodes[58:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    rows_by_node = index_by_key(
        connected_components(create_small_df(spark, edges, "child long, parent long")),
        "id",
    )
    assert {node: row["component"] for node, row in rows_by_node.items()} == {
        n: min(chain) for chain in chains for n in chain
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    pairs = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, "c"),
        (3, "d"),
        (4, None),
        (5, None),
    ]
    docs_df = create_small_df(
        spark,
        [(*pair, "x", "y") for pair in pairs],
        f"{DOCUMENT_SCHEMA}, id string, class_id string",
    )
    clustered_rows = records(cluster_near_duplicates(docs_df).orderBy("doc_id"))
    assert [row["class_id"] for row in clustered_rows] == [None, 1, 1, 1, 3, 3, 4, 5]
    assert [row["n_links"] for row in clustered_rows] == [0, 1, 1, 1, 0, 0, 0, 0]

    deduped_rows = records(drop_near_duplicates(docs_df).orderBy("doc_id"))
    assert [(row["doc_id"], row["id"], row["class_id"]) for row in deduped_rows] == [
        (n, "x", "y") for n in (None, 1, 3, 4, 5)
    ]


def test_keeps_compared_text_for_duplicate_id(spark):
    texts = make_distinct_words(16)
    rows = [(i // 2, text) for i, text in enumerate(texts)] + list(
        enumerate(texts, 100)
    )
    assert sorted(
        collect_column(
            drop_near_duplicates(create_small_df(spark, rows, DOCUMENT_SCHEMA)), "text"
        )
    ) == sorted(texts)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_has_no_links(spark, texts):
    assert collect_column(
        cluster_near_duplicates(documents(spark, texts)), "n_links"
    ) == [0] * len(texts)
