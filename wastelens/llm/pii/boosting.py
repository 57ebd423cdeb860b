"""Gradient-boosted oblivious trees, fitted on a bounded sample and evaluated as a SQL expression.

An oblivious tree uses the same split for every node of a level. The split outcomes form the bits of the leaf index,
so a model reduces to a small literal table and two array aggregations, regardless of the number of trees.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITS_PER_FEATURE = 24


class Tree(NamedTuple):
    """Oblivious tree whose level ``i`` tests if feature ``features[i]`` exceeds ``cuts[i]``. Leaves hold log-odds."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.4,
    l2_reg: float = 1.0,
) -> list[Tree]:
    """Fit trees on integer features using Newton boosting with logistic loss."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
    cuts = np.array(
        [
            np.quantile(np.unique(values), quantiles, method="lower")
            for values in features.T
        ]
    )
    # Bin each value by the first cut point it does not exceed, then offset the bins to be unique across features.
    bins = np.stack(
        [
            np.searchsorted(feature_cuts, values)
            for feature_cuts, values in zip(cuts, features.T)
        ],
        axis=1,
    )
    bins += np.arange(len(cuts)) * _SPLITS_PER_FEATURE
    model, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        probabilities = _sigmoid(margins)
        grad_stats = labels - probabilities, probabilities * (1 - probabilities)
        leaf_indices, splits = np.zeros(len(labels), int), []
        for level in range(depth):
            leaf_bins = (leaf_indices[:, None] * cuts.size + bins).ravel()
            hists = [
                np.bincount(leaf_bins, np.repeat(stat, len(cuts)), 2**level * cuts.size)
                for stat in grad_stats
            ]
            left = np.reshape(hists, (2, 2**level, *cuts.shape)).cumsum(axis=-1)
            right = left[..., -1:] - left
            gains = (
                right[0] ** 2 / (right[1] + l2_reg) + left[0] ** 2 / (left[1] + l2_reg)
            ).sum(axis=0)
            feature_index, cut_index = divmod(int(gains.argmax()), _SPLITS_PER_FEATURE)
            splits.append((feature_index, int(cuts[feature_index, cut_index])))
            leaf_indices = 2 * leaf_indices + (
                features[:, feature_index] > cuts[feature_index, cut_index]
            )
        residual_sums, hessian_sums = (
            np.bincount(leaf_indices, stat, 2**depth) for stat in grad_stats
        )
        leaf_values = learning_rate * residual_sums / (hessian_sums + l2_reg)
        margins += leaf_values[leaf_indices]
        model.append(Tree(*map(list, zip(*splits)), leaf_values.tolist()))
    return model


def predict(model: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the predicted probability for each row of a feature matrix."""
    margins = np.zeros(len(features))
    for tree in model:
        split_bits = features[:, tree.features] > tree.cuts
        margins += np.take(
            tree.leaves, split_bits @ 2 ** np.arange(len(tree.cuts))[::-1]
        )
    return _sigmoid(margins)


def probability(model: list[Tree], features: Column) -> Column:
    """Build the SQL equivalent of ``predict``. Precompute the ``features`` array, since every split references it."""
    tree_dicts = [
        {"levels": list(zip(tree.features, tree.cuts)), "leaves": tree.leaves}
        for tree in model
    ]
    trees = F.from_json(
        F.lit(json.dumps(tree_dicts)),
        "array<struct<levels array<array<int>>, leaves array<double>>>",
    )

    def apply_split(leaf_index: Column, split: Column) -> Column:
        return leaf_index * 2 + (features[split[0]] > split[1]).cast("int")

    def add_leaf_value(margin: Column, tree: Column) -> Column:
        return (
            margin + tree["leaves"][F.aggregate(tree["levels"], F.lit(0), apply_split)]
        )

    return 1 / (1 + F.exp(-F.aggregate(trees, F.lit(0.0), add_leaf_value)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
