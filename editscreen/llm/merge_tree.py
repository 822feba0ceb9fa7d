"""Byte-pair merging in O(n log n), using a segment tree over the byte positions of a piece.

Each leaf stores ``rank * width + position`` for the token pair starting at that position, and each internal node
stores the minimum of its children. The root is therefore the leftmost pair with the lowest rank. A merge updates
three leaves: those of the two merged tokens and that of the preceding active token.

Each piece is padded on both sides with sentinel tokens that never merge, so its boundaries need no special case.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from editscreen.llm.tasks import concat_ranges, get_bytes_and_offsets

_POSITION_BATCH_SIZE = 2**17
_MIN_VECTORIZED_PIECES = 16


class PairMerger:
    """Merges the bytes of pieces into tokens. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._blank = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merged = {
            self._pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pair_index = pd.Index(list(self._merged), dtype=np.int64)
        self._pair_ranks = np.array([*self._merged.values(), self._blank])

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces with the same tree width are batched together."""
        data, offsets = get_bytes_and_offsets(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        widths = 2 ** np.ceil(np.log2(lengths + 2)).astype(np.int64)
        for width in np.unique(widths).tolist():
            piece_indices = np.flatnonzero(widths == width)
            batch_size = max(1, _POSITION_BATCH_SIZE // width)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                data_indices = concat_ranges(offsets[batch], lengths[batch])
                grid_indices = concat_ranges(
                    np.arange(len(batch)) * width + 1, lengths[batch]
                )
                grid = np.full((len(batch), width), self._blank)
                grid.ravel()[grid_indices] = ids[data_indices]
                if len(batch) >= _MIN_VECTORIZED_PIECES:
                    self._merge_in_lockstep(grid)
                else:
                    for row in grid:
                        self._merge_alone(row.data)
                ids[data_indices] = grid.ravel()[grid_indices]
        active_indices = np.flatnonzero(ids != self._blank)
        return pa.ListArray.from_arrays(
            np.searchsorted(active_indices, offsets), ids[active_indices]
        )

    def _pair(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        return left * (self._blank + 1) + right

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pair_index.get_indexer(self._pair(left, right))]

    def _merge_in_lockstep(self, grid: np.ndarray) -> None:
        """Merge all rows in place, with one tree per row. Each vectorized step applies one merge per unfinished row."""
        (num_rows, width), tokens, sentinel = grid.shape, grid.ravel(), self._blank
        trees = np.empty((num_rows, 2 * width), np.int64)
        trees[:, width:] = self._ranks_of(tokens, np.roll(tokens, -1)).reshape(
            grid.shape
        ) * width + np.arange(width)
        level_sizes = [width >> height for height in range(1, width.bit_length())]
        for size in level_sizes:
            children = trees[:, 2 * size : 4 * size]
            trees[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        nodes, tree_offsets = trees.ravel(), np.arange(num_rows) * 2 * width
        prev_pos = np.arange(tokens.size) - 1
        next_pos = np.arange(tokens.size) + 1

        def update(flat_index: np.ndarray, rank: np.ndarray | int) -> None:
            position = flat_index & (width - 1)
            node = width + position
            min_key = rank * width + position
            for _ in level_sizes:
                nodes[node_index := tree_offsets + node] = min_key
                node = node >> 1
                min_key = np.minimum(min_key, nodes[node_index ^ 1])
            nodes[tree_offsets + 1] = min_key

        while len(
            tree_offsets := tree_offsets[nodes[tree_offsets + 1] < sentinel * width]
        ):
            rank, position = np.divmod(nodes[tree_offsets + 1], width)
            left = (tree_offsets >> 1) + position
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            tokens[left], tokens[right], next_pos[left], prev_pos[after] = (
                rank,
                sentinel,
                after,
                left,
            )
            update(right, sentinel)
            update(left, self._ranks_of(rank, tokens[after]))
            update(before, self._ranks_of(tokens[before], rank))

    def _merge_alone(self, tokens: memoryview) -> None:
        """Merge a single row in place. Used when the overhead of vectorization would outweigh its benefit."""
        width, sentinel = len(tokens), self._blank

        def get_rank(left: int, right: int) -> int:
            return self._merged.get(self._pair(left, right), sentinel)

        tree = array("q", [0]) * width
        tree.extend(
            get_rank(*pair) * width + position
            for position, pair in enumerate(pairwise(tokens))
        )
        tree.append(sentinel * width + width - 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        prev_pos = array("i", range(-1, width - 1))
        next_pos = array("i", range(1, width + 1))

        def update(position: int, rank: int) -> None:
            node = width + position
            min_key = rank * width + position
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        while tree[1] < sentinel * width:
            rank, left = divmod(tree[1], width)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            tokens[left], tokens[right], next_pos[left], prev_pos[after] = (
                rank,
                sentinel,
                after,
                left,
            )
            update(right, sentinel)
            update(before, get_rank(tokens[before], rank))
            update(left, get_rank(rank, tokens[after]))
