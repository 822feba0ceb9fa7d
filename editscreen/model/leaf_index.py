"""Vectorized leaf lookup for batches of rows within a scoring task.

Follows QuickScorer (Lucchese et al., 2015) to avoid tree traversal. Split thresholds divide each feature into
bins, and a bitmask per bin and tree marks the leaves reachable from that bin. Intersecting the masks of a row's
features yields exactly one leaf per tree.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

if TYPE_CHECKING:
    from editscreen.model.trees import Model, Tree

_MASK_BITS = 64


def _mask_count(tree: Tree) -> int:
    return -(-len(tree.leaf_value) // _MASK_BITS)


def build_leaf_indexes(model: Model, max_bytes: int) -> Iterator[LeafIndex]:
    """Yield an index per group of consecutive trees. Each index fits in ``max_bytes`` or holds a single tree.

    Index size grows with the number of trees times the number of thresholds, so a large model needs several indexes.
    """
    group, splits, num_masks = [], set(), 0
    for tree in model:
        tree_splits = set(zip(tree.split_feature, tree.threshold))
        if (
            group
            and (len(splits) + len(tree_splits - splits))
            * (num_masks + _mask_count(tree))
            * _MASK_BITS
            // 8
            > max_bytes
        ):
            yield LeafIndex(group)
            group, splits, num_masks = [], set(), 0
        group.append(tree)
        splits |= tree_splits
        num_masks += _mask_count(tree)
    yield LeafIndex(group)


class LeafIndex:
    """Leaf lookup tables for a group of trees. Each tree uses one 64-bit mask per 64 leaves."""

    def __init__(self, model: Model) -> None:
        thresholds: dict[str, set[float]] = {}
        for tree in model:
            for feature, threshold in zip(tree.split_feature, tree.threshold):
                thresholds.setdefault(feature, set()).add(threshold)
        self.features = sorted(thresholds)
        self._edges = {
            feature: np.array(sorted(values)) for feature, values in thresholds.items()
        }
        *self._first_mask, num_masks = np.cumsum([0, *map(_mask_count, model)]).tolist()
        # Each feature has one bin per upper edge, an overflow bin, and a final bin for nulls.
        self._reachable = {
            name: ~np.zeros((len(edges) + 2, num_masks), np.uint64)
            for name, edges in self._edges.items()
        }
        # Each mask has one leaf value per bit, plus a trailing zero used when the exit leaf is in another mask.
        self._values = np.zeros((num_masks, _MASK_BITS + 1))
        for mask_offset, tree in zip(self._first_mask, model):
            mask, bit = np.divmod(np.arange(len(tree.leaf_value)), _MASK_BITS)
            self._values[mask_offset + mask, bit] = tree.leaf_value
            self._index_tree(tree, slice(mask_offset, mask_offset + _mask_count(tree)))

    def _index_tree(self, tree: Tree, mask_slice: slice) -> None:
        """For each split and bin, clear the bits of the leaves in the branch not taken."""
        bfs_order = [0]
        for node in bfs_order:
            bfs_order.extend(
                child
                for child in (tree.left_child[node], tree.right_child[node])
                if child >= 0
            )
        subtree_masks = {-leaf - 1: 1 << leaf for leaf in range(len(tree.leaf_value))}
        for node in reversed(bfs_order):
            child_masks = (
                subtree_masks[tree.left_child[node]],
                subtree_masks[tree.right_child[node]],
            )
            subtree_masks[node] = child_masks[0] | child_masks[1]
            left, right = (
                np.frombuffer(mask.to_bytes(8 * _mask_count(tree), "little"), "<u8")
                for mask in child_masks
            )
            feature = tree.split_feature[node]
            bin_masks = self._reachable[feature][:, mask_slice]
            num_left_bins = self._edges[feature].searchsorted(tree.threshold[node]) + 1
            bin_masks[:num_left_bins] &= ~right
            bin_masks[num_left_bins:-1] &= ~left
            bin_masks[-1] &= ~right if tree.missing_left[node] else ~left

    def leaf_values(self, columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        """Look up leaf values for a batch of rows, given one column per entry in ``features``.

        Rows with the same bin for every feature form a cell and are looked up once. Returns the leaf values, indexed
        by cell and tree, and each row's cell id.
        """
        bins = {
            feature: self._bins(feature, column)
            for feature, column in zip(self.features, columns)
        }
        cell_keys = np.zeros(len(columns[0]), np.int64)
        for feature in self.features:
            if cell_keys.max(initial=0) >= 2**32:
                cell_keys = np.unique(cell_keys, return_inverse=True)[1]
            cell_keys = cell_keys * len(self._reachable[feature]) + bins[feature]
        _, first_rows, cell_ids = np.unique(
            cell_keys, return_index=True, return_inverse=True
        )
        leaf_masks = ~np.zeros((len(first_rows), len(self._values)), np.uint64)
        for feature in self.features:
            leaf_masks &= self._reachable[feature][bins[feature][first_rows]]
        lowest_set_bit = np.bitwise_count(~leaf_masks & (leaf_masks - np.uint64(1)))
        values = self._values.take(
            np.arange(0, self._values.size, _MASK_BITS + 1) + lowest_set_bit
        )
        if len(self._values) > len(self._first_mask):
            values = np.add.reduceat(values, self._first_mask, axis=1)
        return values, cell_ids

    def _bins(self, feature: str, column: pa.Array) -> np.ndarray:
        values = column.to_numpy(zero_copy_only=False)
        edges = self._edges[feature]
        return np.where(np.isnan(values), len(edges) + 1, edges.searchsorted(values))


def all_leaf_values(
    indexes: Sequence[LeafIndex], batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Combine ``leaf_values`` across a model's indexes. Rows share a cell only if they do so in every index."""
    values = np.zeros((1, 0))
    cell_ids = np.zeros(len(batch), np.int64)
    for index in indexes:
        group_values, group_cell_ids = index.leaf_values(
            [batch[feature] for feature in index.features]
        )
        _, rows, merged_ids = np.unique(
            cell_ids * len(group_values) + group_cell_ids,
            return_index=True,
            return_inverse=True,
        )
        values = np.hstack([values[cell_ids[rows]], group_values[group_cell_ids[rows]]])
        cell_ids = merged_ids
    return values, cell_ids


# Pickle this module by value so its code ships with the index and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
