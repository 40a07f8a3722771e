"""Build and search the proximity graph for one shard of vectors (Vamana: Subramanya et al., 2019).

Points are inserted in batches. For each point, a greedy search finds candidate neighbours, robust pruning selects
a diverse subset, and reverse edges are added subject to pruning. The adjacency table has one row per point, with
unused slots padded with the point's own index.
"""

from dataclasses import dataclass

import numpy as np

from riskframe.llm.arrays import concat_ranges

# The first points serve as entry points. Using several keeps a search from getting stuck in one dense cluster.
NUM_ENTRY_POINTS = 16
BATCH_SIZE = 256

# A beam slot packs distance, point index and an "expanded" flag from high to low bits, so one sort orders a beam.
_FREE_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """``degree`` is the maximum out-degree after pruning, and ``build_beam`` is the beam width during construction.

    A candidate is pruned if it is ``relaxation`` times closer to a selected neighbour than to the source point.
    """

    degree: int = 40
    build_beam: int = 64
    relaxation: float = 1.2


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the adjacency table for float32 points, which should be in random order.

    The last two columns form a ring through all points, so every point stays reachable after pruning. The ring is
    ordered by a random projection to make duplicate points adjacent, since pruning keeps an edge to only one of them.
    """
    num_points, degree = len(points), settings.degree
    point_ids = np.arange(num_points)
    # Allocate twice the degree so reverse edges can accumulate between pruning passes.
    edges = np.repeat(point_ids[:, None], 2 * degree, axis=1)

    num_inserted = 1
    while num_inserted < num_points:
        batch = point_ids[
            num_inserted : num_inserted + min(max(num_inserted // 4, 1), BATCH_SIZE)
        ]
        _, expanded = beam_search(
            points[:num_inserted], edges, points[batch], settings.build_beam
        )
        edges[batch, :degree] = robust_prune(
            points, batch, np.where(expanded < 0, batch[:, None], expanded), settings
        )
        _add_reverse_edges(points, edges, batch, settings)
        num_inserted += len(batch)

    over_degree_ids = np.flatnonzero(edges[:, degree] != point_ids)
    edges[over_degree_ids, :degree] = robust_prune(
        points, over_degree_ids, edges[over_degree_ids], settings
    )
    ring_order = np.argsort(
        points @ np.random.default_rng(0).normal(size=points.shape[1]), kind="stable"
    )
    ring = np.column_stack([np.roll(ring_order, 1), np.roll(ring_order, -1)])[
        np.argsort(ring_order)
    ]
    is_ring_edge = (edges[:, :degree, None] == ring[:, None]).any(axis=2)
    return np.column_stack(
        [np.where(is_ring_edge, point_ids[:, None], edges[:, :degree]), ring]
    )


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a batched beam search, expanding the nearest unexpanded point in each query's beam at every step.

    Return each query's final beam (nearest first) and its expanded points. Both arrays are padded with -1.
    """
    visited = np.zeros((len(queries), len(points)), bool)
    beams = np.full((len(queries), beam_width), _FREE_SLOT)
    active = np.arange(len(queries))
    frontier = np.tile(np.arange(min(NUM_ENTRY_POINTS, len(points))), (len(queries), 1))
    expanded = []

    while len(active):
        row, column = np.nonzero(~visited[active[:, None], frontier])
        query_ids = active[row]
        point_ids = frontier[row, column].astype(np.int64)
        visited[query_ids, point_ids] = True
        distances = _squared_norms(
            points.take(point_ids, axis=0) - queries.take(query_ids, axis=0)
        )

        slots = np.concatenate(
            [beams[active], np.full(frontier.shape, _FREE_SLOT)], axis=1
        )
        slots[row, beam_width + column] = (
            distances.view(np.int32).astype(np.int64) << 32 | point_ids << 1
        )
        slots = np.sort(slots, axis=1)[:, :beam_width]
        nearest_unexpanded = np.arange(len(active)), (slots & 1).argmin(axis=1)
        selected = slots[nearest_unexpanded]
        slots[nearest_unexpanded] |= 1
        beams[active] = slots

        has_unexpanded = selected & 1 == 0
        active = active[has_unexpanded]
        expanded.append(np.full(len(queries), -1))
        expanded[-1][active] = _unpack_point_ids(selected[has_unexpanded])
        frontier = edges[expanded[-1][active]]
    return np.where(beams == _FREE_SLOT, -1, _unpack_point_ids(beams)), np.column_stack(
        expanded
    )


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each source's neighbours from its candidates, nearest first, skipping any occluded by a selected one.

    A strict pass runs before the relaxed pass so that long-range edges out of a dense cluster are retained.
    """
    edges = np.repeat(sources[:, None], settings.degree, axis=1)
    for start in range(0, len(sources), BATCH_SIZE):
        source = sources[start : start + BATCH_SIZE, None]
        pool = candidates[start : start + BATCH_SIZE]
        pool = np.take_along_axis(
            pool, _squared_norms(points[pool] - points[source]).argsort(axis=1), axis=1
        )
        deltas = points[pool] - points[source]
        source_dists = _squared_norms(deltas)
        pairwise_dists = (
            source_dists[:, :, None]
            + source_dists[:, None, :]
            - 2 * deltas @ deltas.transpose(0, 2, 1)
        )

        min_selected_dists = np.full(pool.shape, np.inf, np.float32)
        is_available = pool != source
        num_selected = np.zeros(len(pool), int)
        for alpha_squared in (1, settings.relaxation**2):
            for rank in range(pool.shape[1]):
                is_unoccluded = (
                    alpha_squared * min_selected_dists[:, rank] > source_dists[:, rank]
                )
                row = np.flatnonzero(
                    is_available[:, rank]
                    & is_unoccluded
                    & (num_selected < settings.degree)
                )
                edges[start + row, num_selected[row]] = pool[row, rank]
                is_available[row, rank] = False
                num_selected[row] += 1
                min_selected_dists[row] = np.minimum(
                    min_selected_dists[row], pairwise_dists[row, rank]
                )
    return edges


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_ids: np.ndarray, settings: GraphSettings
) -> None:
    """Add reverse edges to newly inserted points, pruning any adjacency list that exceeds its capacity."""
    row, column = np.nonzero(edges[new_ids] != new_ids[:, None])
    src = edges[new_ids[row], column]
    dst = new_ids[row[np.argsort(src, kind="stable")]]
    src, n_added = np.unique(src, return_counts=True)

    capacity = edges.shape[1]
    degrees = (edges[src] != src[:, None]).sum(axis=1)
    pool = np.column_stack([edges[src], np.repeat(src[:, None], n_added.max(), axis=1)])
    pool[np.repeat(np.arange(len(src)), n_added), concat_ranges(degrees, n_added)] = dst
    overflow = degrees + n_added > capacity
    pool[overflow, : settings.degree] = robust_prune(
        points, src[overflow], pool[overflow, : (degrees + n_added).max()], settings
    )
    pool[overflow, settings.degree :] = src[overflow, None]
    edges[src] = pool[:, :capacity]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _unpack_point_ids(slots: np.ndarray) -> np.ndarray:
    return (slots & 0xFFFFFFFF) >> 1
