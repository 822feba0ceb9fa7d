"""Train the classifier with MLlib's gradient-boosted trees.

Boosting scans its input once per tree level, 500 times with the default settings. The edits are
therefore read only once and aggregated by label and binned features, and MLlib trains on those weighted
examples. Trees can only split between bins, so this is equivalent to training on the binned rows, and the
number of examples plateaus as the data grows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, posexplode

from editscreen.defaults import SEED
from editscreen.model.trees import FittedModel, Model, Tree, constant_tree
from editscreen.operators.features import FEATURES, NUMERIC_FEATURES
from editscreen.sources.scratch import materialize

# MLlib does not accept nulls. A page's first edit gets an interval larger than any real one.
MISSING_INTERVAL_SENTINEL = 2.0**100

EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    MLlib grows trees level by level, so a tree can reach its full ``depth`` and is then pruned to ``max_leaves``.
    With eight ``bins_per_doubling``, integers up to 16 each get their own bin and larger values share bins.

    ``min_improvement`` enables early stopping when validation data is provided: training stops at the first tree whose
    relative reduction in validation loss is below this value.
    """

    trees: int = 100
    learning_rate: float = 0.05
    depth: int = 5
    max_leaves: int = 31
    feature_fraction: float = 0.9
    min_leaf_rows: int = 20
    max_thresholds: int = 255
    bins_per_doubling: int = 8
    seed: int = SEED
    min_improvement: float | None = None

    def __post_init__(self) -> None:
        if self.max_leaves < 2 or self.bins_per_doubling.bit_count() != 1:
            raise ValueError(
                "a tree needs two leaves, and the bins per doubling must be a power of two"
            )


DEFAULT_BOOSTING = BoostingSettings()


def with_binned_features(
    features_df: DataFrame, settings: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Round numeric features up to their upper bin edge and impute missing intervals."""

    def upper_edge_sql(column: str) -> str:
        width = f"greatest(pow(2, floor(log2(abs({column})))) / {settings.bins_per_doubling}, 1)"
        return f"coalesce(ceil({column} / {width}) * {width}, {MISSING_INTERVAL_SENTINEL}D)"

    return features_df.withColumns(
        {feature: expr(upper_edge_sql(feature)) for feature in NUMERIC_FEATURES}
    )


def _floor_to_bin_edge(value: float, bins_per_doubling: int) -> float:
    """Convert a split threshold on binned values to the equivalent threshold on raw values."""
    width = max(2.0 ** (math.frexp(value)[1] - 1) / bins_per_doubling, 1.0)
    return math.floor(value / width) * width


def build_weighted_examples(
    df: DataFrame, *by: str, settings: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Count rows by ``bot`` and binned features, as ``weight``. Weights are additive across disjoint inputs."""
    return (
        with_binned_features(df, settings)
        .groupBy(*by, "bot", *FEATURES)
        .agg(expr("count(*) AS weight"))
    )


def fit_model(
    features_df: DataFrame,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    validation: DataFrame | None = None,
) -> FittedModel:
    """Fit boosted trees to the ``bot`` label, using only the ten features.

    The ``validation`` rows are used only for early stopping.
    """
    validation_examples = validation and build_weighted_examples(
        validation, settings=settings
    )
    return fit_examples(
        build_weighted_examples(features_df, settings=settings),
        settings,
        validation_examples,
    )


def fit_examples(
    examples: DataFrame,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    validation: DataFrame | None = None,
) -> FittedModel:
    """Fit boosted trees to weighted examples. Empty input yields a model that scores every edit 0.5."""
    examples = materialize(examples)
    counts = examples.selectExpr(
        *(f"coalesce(sum(if({cond}, weight, 0)), 0)" for cond in ("bot", "NOT bot"))
    ).first()
    if not any(counts):
        return FittedModel([constant_tree(0.0)], *counts)
    gbt_model = fit_gbt_classifier(examples, settings, validation)
    return FittedModel(
        export_trees(gbt_model, count_rows_per_leaf(gbt_model, examples), settings),
        *counts,
    )


def with_feature_vector(binned_df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return binned_df.withColumn("features", array_to_vector(array(*FEATURES)))


def fit_gbt_classifier(
    examples: DataFrame, settings: BoostingSettings, validation: DataFrame | None = None
) -> GBTClassificationModel:
    """Fit an MLlib classifier to weighted examples, which must be non-empty and should be materialized."""
    example_count, row_count = examples.selectExpr("count(*)", "sum(weight)").first()
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        minWeightFractionPerNode=min(settings.min_leaf_rows / row_count, 0.25),
        maxBins=settings.max_thresholds,
        seed=settings.seed,
    )
    examples = examples.withColumn("watched", lit(False))
    if validation and settings.min_improvement is not None and not validation.isEmpty():
        examples = examples.unionByName(
            materialize(validation).withColumn("watched", lit(True))
        )
        classifier.setParams(
            validationIndicatorCol="watched", validationTol=settings.min_improvement
        )
    # Repartition and sort so that training is deterministic regardless of the input partitioning.
    num_partitions = 1 + math.ceil(example_count / EXAMPLES_PER_TASK)
    sorted_df = examples.repartition(num_partitions, *FEATURES).sortWithinPartitions(
        "bot", *FEATURES
    )
    train_df = with_feature_vector(sorted_df).selectExpr(
        "double(bot) AS label", "features", "weight", "watched"
    )
    return classifier.fit(train_df)


def count_rows_per_leaf(
    gbt_model: GBTClassificationModel, examples: DataFrame
) -> dict[tuple[int, int], int]:
    """Count the training rows in each leaf, keyed by (tree index, leaf index). Leaves are indexed depth first."""
    predictions = gbt_model.transform(
        with_feature_vector(examples), {gbt_model.leafCol: "leaves"}
    )
    leaves_df = predictions.select(
        "weight", posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    )
    return {
        (tree, int(leaf)): rows
        for tree, leaf, rows in leaves_df.groupBy("tree", "leaf")
        .sum("weight")
        .collect()
    }


_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<prediction>\S+)"
)


@dataclass
class _Node:
    """A leaf with a ``value`` and a row count, or a split with a feature, a threshold and two ``children``."""

    value: float = 0.0
    rows: int = 0
    feature: str = ""
    threshold: float = 0.0
    children: tuple[_Node, ...] = ()

    def splits(self) -> list[_Node]:
        """Return the split nodes of this subtree in depth-first order."""
        return (
            [self, *(split for child in self.children for split in child.splits())]
            if self.children
            else []
        )


def export_trees(
    gbt_model: GBTClassificationModel,
    leaf_counts: Mapping[tuple[int, int], int],
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> Model:
    """Convert MLlib's trees to the portable format, with thresholds on raw features, pruned to ``max_leaves``.

    PySpark exposes a tree's nodes only through its debug string, which lists them depth first at full precision.
    """

    def parse(
        matches: Iterator[re.Match[str]], row_counts: Iterator[int], scale: float
    ) -> _Node:
        node = next(matches)
        if node["prediction"]:
            return _Node(scale * float(node["prediction"]), next(row_counts))
        threshold = _floor_to_bin_edge(
            float(node["threshold"]), settings.bins_per_doubling
        )
        children = parse(matches, row_counts, scale), parse(matches, row_counts, scale)
        return _Node(
            feature=FEATURES[int(node["feature"])],
            threshold=threshold,
            children=children,
        )

    def export(tree_id: int, debug_string: str, weight: float) -> Tree:
        # MLlib's probability is the logistic function of twice the weighted sum of its trees.
        root = parse(
            _NODE_PATTERN.finditer(debug_string),
            (leaf_counts[tree_id, leaf] for leaf in count()),
            2 * weight,
        )
        return _flatten_tree(_prune_tree(root, settings.max_leaves))

    return list(
        map(
            export,
            count(),
            (tree.toDebugString for tree in gbt_model.trees),
            gbt_model.treeWeights,
        )
    )


def _prune_tree(root: _Node, max_leaves: int) -> _Node:
    """Prune to ``max_leaves`` by repeatedly collapsing the terminal split with the lowest squared-error gain.

    A merged leaf takes the row-weighted mean of both leaves, which is the value training would have assigned.
    """

    def gain(split: _Node) -> float:
        left, right = split.children
        return (
            left.rows
            * right.rows
            / (left.rows + right.rows)
            * (left.value - right.value) ** 2
        )

    while len(splits := root.splits()) >= max_leaves:
        weakest = min(
            (
                split
                for split in splits
                if not any(child.children for child in split.children)
            ),
            key=gain,
        )
        weakest.rows = sum(leaf.rows for leaf in weakest.children)
        weakest.value, weakest.children = (
            sum(leaf.rows * leaf.value for leaf in weakest.children) / weakest.rows,
            (),
        )
    return root


def _flatten_tree(root: _Node) -> Tree:
    splits = root.splits()
    if not splits:
        return constant_tree(root.value)
    leaves = [
        child for split in splits for child in split.children if not child.children
    ]
    node_indices = {
        id(node): index
        for index, node in enumerate([*reversed(leaves), *splits], -len(leaves))
    }
    left, right = (
        [node_indices[id(split.children[side])] for split in splits] for side in (0, 1)
    )
    features = [split.feature for split in splits]
    thresholds = [split.threshold for split in splits]
    return Tree(
        features,
        thresholds,
        [False] * len(splits),
        left,
        right,
        [leaf.value for leaf in leaves],
    )
