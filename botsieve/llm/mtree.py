"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one shard of integer vectors.

The inner product is not a metric, so vectors are augmented with one extra dimension that gives
them all the same norm. Euclidean distance to a query then decreases as the inner product
increases. Distances are used only for pruning; results are ranked by exact integer scores.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

# Pruning bounds are relaxed by this fraction of the vector norm, well above any rounding error.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Leaves store data vectors; internal nodes store child routing vectors.

    ``links`` holds vector ids or child page indices. Each entry's radius covers its whole subtree.
    ``parent_distances`` holds each entry's distance to this page's routing vector.
    """

    is_leaf: bool
    links: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class Neighbours(NamedTuple):
    """The top-k ids and scores in descending score order, and the number of vectors scored."""

    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


class MTree(NamedTuple):
    """An M-tree stored as a list of pages (root last) and the maximum squared vector norm."""

    pages: list[Page]
    longest: int

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, capacity: int) -> "MTree":
        """Bulk-load a balanced tree with at most ``capacity`` entries per page."""
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        pages: list[Page] = []

        def add_page(rows: np.ndarray, pivot: int, height: int) -> int:
            if height == 1:
                entries = rows
                links = ids[rows]
                radii = np.zeros(len(rows))
            else:
                groups = _split(
                    points, rows, math.ceil(len(rows) / capacity ** (height - 1))
                )
                entries = [_nearest_to_centroid(points, group) for group in groups]
                children = list(zip(groups, entries))
                radii = np.array(
                    [_distances(points[g], points[e]).max() for g, e in children]
                )
                links = np.array(
                    [add_page(group, entry, height - 1) for group, entry in children]
                )
            parent_distances = _distances(points[entries], points[pivot])
            pages.append(
                Page(height == 1, links, vectors[entries], radii, parent_distances)
            )
            return len(pages) - 1

        height = 1
        while capacity**height < len(ids):
            height += 1
        add_page(np.arange(len(ids)), 0, height)
        # The root has no routing vector, so zero its parent distances to disable pruning on them.
        pages[-1].parent_distances[:] = 0
        return cls(pages, int(sq_norms.max()))

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> Neighbours:
        """Return the top ``k`` neighbours by inner product, skipping ``excluded_id``.

        Ties go to the smaller id. Pages are visited best-first by their distance lower bound.
        """
        sq_norm_sum = float(query @ query) + self.longest
        slack = _TOLERANCE * math.sqrt(sq_norm_sum)
        ids = scores = np.zeros(0, np.int64)
        search_radius = math.inf
        kth_score = np.iinfo(np.int64).min
        n_scored = 0
        heap = [(0.0, len(self.pages) - 1, 0.0)]
        while heap and heap[0][0] <= search_radius:
            _, page_idx, pivot_dist = heapq.heappop(heap)
            is_leaf, links, vectors, radii, parent_distances = self.pages[page_idx]
            # Use the triangle inequality to prune entries without scoring them.
            (in_range,) = (
                np.abs(parent_distances - pivot_dist) - radii <= search_radius
            ).nonzero()
            if len(in_range) < len(links):
                links = links[in_range]
                vectors = vectors[in_range]
                radii = radii[in_range]
            page_scores = vectors @ query
            n_scored = n_scored + len(in_range)
            if not is_leaf:
                distances = np.sqrt(np.maximum(sq_norm_sum - 2.0 * page_scores, 0))
                for child in zip(
                    (distances - radii).tolist(), links.tolist(), distances.tolist()
                ):
                    if child[0] <= search_radius:
                        heapq.heappush(heap, child)
            elif len(candidates := (page_scores >= kth_score).nonzero()[0]):
                candidates = candidates[links[candidates] != excluded_id]
                ids = np.append(ids, links[candidates])
                scores = np.append(scores, page_scores[candidates])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    kth_score = scores[-1]
                    search_radius = (
                        math.sqrt(max(sq_norm_sum - 2.0 * kth_score, 0)) + slack
                    )
        return Neighbours(ids, scores, n_scored)


def _split(points: np.ndarray, rows: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Recursively partition rows into equal groups by relative distance to two far-apart pivots."""
    if n_groups == 1:
        return [rows]
    subset = points[rows]
    left_dists = _distances(subset, subset[_distances(subset, subset[0]).argmax()])
    right_dists = _distances(subset, subset[left_dists.argmax()])
    ordered = rows[np.argsort(left_dists - right_dists, kind="stable")]
    half = n_groups // 2
    mid = len(rows) * half // n_groups
    return _split(points, ordered[:mid], half) + _split(
        points, ordered[mid:], n_groups - half
    )


def _nearest_to_centroid(points: np.ndarray, rows: np.ndarray) -> int:
    return rows[_distances(points[rows], points[rows].mean(axis=0)).argmin()]


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
