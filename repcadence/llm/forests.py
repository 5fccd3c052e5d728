"""Union-find for reducing a task's edges to a spanning forest, keeping its output size linear."""

import numpy as np


class UnionFind:
    """Vectorized disjoint sets, where ``root`` holds the smallest index in each row's component."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, src: np.ndarray, dst: np.ndarray) -> None:
        root = self.root
        while (unmerged := root[src] != root[dst]).any():
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
        self.root = root

    def join_where(
        self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Union the ``left`` and ``right`` rows that are connected in a boolean adjacency matrix.

        One edge per row is merged first, which makes most edges of a dense matrix redundant.
        """
        for src, dst, matrix in ((left, right, adjacency), (right, left, adjacency.T)):
            has_edge = matrix.any(axis=1)
            self.join(src[has_edge], dst[matrix.argmax(axis=1)[has_edge]])
        src, dst = np.nonzero(adjacency & (self.root[left, None] != self.root[right]))
        self.join(left[src], right[dst])
