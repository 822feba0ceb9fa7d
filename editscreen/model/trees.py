"""Portable representation of boosted trees, used to store, deploy and load models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from editscreen import schemas
from editscreen.functions.keywords import KEYWORDS
from editscreen.operators.features import FEATURES
from editscreen.sources import folders

_DEFINITIONS_FILE = "_features.json"
_FEATURE_DEFINITIONS = {"features": list(FEATURES), "keywords": list(KEYWORDS)}


class Tree(NamedTuple):
    """A decision tree, with one entry per split in the first five lists and one entry per leaf in the last.

    Traversal starts at split 0. A row goes left if its feature is at most the threshold, or is null and
    ``missing_left`` is true. A child index c >= 0 refers to split c, and c < 0 refers to leaf -c - 1.
    """

    split_feature: list[str]
    threshold: list[float]
    missing_left: list[bool]
    left_child: list[int]
    right_child: list[int]
    leaf_value: list[float]


# Trees in boosting order. The bot probability is the logistic function of the sum of the trees' outputs.
Model = Sequence[Tree]


def constant_tree(value: float) -> Tree:
    """Build a tree that always predicts ``value``. The storage format requires a split, so it has two equal leaves."""
    return Tree(["edit_size"], [0.0], [False], [-1], [-2], [value, value])


@dataclass(frozen=True)
class FittedModel(Sequence[Tree]):
    """A newly trained model with its training row count per class. Slicing preserves the counts."""

    trees: Sequence[Tree]
    bot_rows: int
    human_rows: int

    def __len__(self) -> int:
        return len(self.trees)

    def __getitem__(self, index: int | slice) -> Tree | FittedModel:
        return (
            replace(self, trees=self.trees[index])
            if isinstance(index, slice)
            else self.trees[index]
        )


def is_releasable(model: Model) -> bool:
    """Return whether a model can be released. A model not trained on both classes makes a constant prediction."""
    return (
        not isinstance(model, FittedModel) or min(model.bot_rows, model.human_rows) > 0
    )


class InvalidModelError(ValueError):
    """Raised when a stored model is empty, incomplete or trained on different features."""


def model_from_table(trees_df: DataFrame) -> Model:
    """Build and validate a model from a table with one tree per row, with any number of trees and leaves."""
    rows = sorted(
        trees_df.select("tree_id", *Tree._fields).collect(), key=lambda row: row.tree_id
    )
    if not rows:
        raise InvalidModelError("a model has at least one tree")
    model = [Tree(*fields) for _, *fields in rows]
    for index, tree in enumerate(model):
        if not _is_complete(tree):
            raise InvalidModelError(f"tree {index} is not a complete tree")
        if unknown_features := set(tree.split_feature) - set(FEATURES):
            raise InvalidModelError(
                f"tree {index} splits on unknown features: {sorted(unknown_features)}"
            )
    return model


def _is_complete(tree: Tree) -> bool:
    if any(entries is None or None in entries for entries in tree):
        return False
    num_leaves = len(tree.leaf_value)
    non_root_indices = [*range(-num_leaves, 0), *range(1, num_leaves - 1)]
    return (
        num_leaves >= 2
        and all(len(entries) == num_leaves - 1 for entries in tree[:-1])
        and sorted(tree.left_child + tree.right_child) == non_root_indices
    )


def model_to_table(spark: SparkSession, model: Model) -> DataFrame:
    """Convert a model to a DataFrame with one tree per row."""
    rows = [
        {"tree_id": tree_id, **tree._asdict()} for tree_id, tree in enumerate(model)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), schemas.MODEL_TREES)


def save_model(spark: SparkSession, model: Model, root: str) -> None:
    """Publish a model and its feature definitions, replacing the model at ``root``."""

    def write_version(version_dir: str) -> None:
        model_to_table(spark, model).coalesce(1).write.parquet(version_dir)
        folders.write_json_record(
            spark, f"{version_dir}/{_DEFINITIONS_FILE}", _FEATURE_DEFINITIONS
        )

    folders.publish(spark, root, write_version)


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the trees from a published model or from any Parquet table of trees."""
    version_dir = folders.resolve_version(spark, path)
    json_path = f"{version_dir}/{_DEFINITIONS_FILE}"
    if (
        folders.exists(spark, json_path)
        and folders.read_json_record(spark, json_path) != _FEATURE_DEFINITIONS
    ):
        raise InvalidModelError(
            f"the model at {path} was trained with other feature definitions"
        )
    return spark.read.schema(schemas.MODEL_TREES).parquet(version_dir)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model using only the files at ``path``."""
    return model_from_table(read_model_table(spark, path))
