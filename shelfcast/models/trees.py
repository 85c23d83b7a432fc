"""What forests and boosted trees share when they are grown from histograms: judging splits, and the saved model."""

import json
import time
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.storage.location import Location
from shelfcast.storage.scratch import new_scratch_folder, create_summary_df

TreeModel = GBTRegressionModel | RandomForestRegressionModel

# Figures that differ by less than this share count as equal, so that the order of additions decides no split.
TOLERANCE = 1e-10
LEAF = -1
# Choosing splits needs no sums of squares, so these and the impurities are saved as NaN.
NODE_STRUCT_SQL = f"""struct(
    int(id) AS id,
    coalesce(try_divide(total, weight), 0D) AS prediction,
    double('nan') AS impurity,
    array(weight, total, double('nan')) AS impurityStats,
    bigint(rows) AS rawCount,
    gain,
    int(left) AS leftChild,
    int(if(left = {LEAF}, left, left + 1)) AS rightChild,
    struct(
        int(feature) AS featureIndex,
        if(left = {LEAF}, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


class Tree(NamedTuple):
    """The nodes of a tree, parents first. Their `figures` are the count, weight and weighted label of their rows.

    Rows go on to node `left` up to the code `last_left` of the input `feature`, and else to node `left + 1`.
    Where they go no further, `feature` and `left` are `LEAF`.
    """

    figures: np.ndarray
    feature: np.ndarray
    last_left: np.ndarray
    left: np.ndarray


def require_finite(figures: np.ndarray) -> None:
    if not np.isfinite(figures).all():
        raise ShelfcastError("labels and weights must be finite numbers")


def compute_split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """By how much splits into sides with these figures lower the variance; 0 where both have the same mean."""
    mean = left[2] / left[1]
    other_mean = right[2] / right[1]
    gap = mean - other_mean
    return (
        left[1]
        * right[1]
        * (gap / (left[1] + right[1])) ** 2
        * (abs(gap) > TOLERANCE * abs(other_mean))
    )


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    weights: Sequence[float],
    values: Sequence[np.ndarray],
    settings: GBTRegressor | RandomForestRegressor,
) -> TreeModel:
    """Write the trees in the layout of a saved MLlib model, and load them. `values` are what the codes stand for."""

    def metadata(kind: str, parameters: dict) -> str:
        origin = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": settings.uid,
        }
        content = {
            "paramMap": parameters,
            "defaultParamMap": {},
            "numFeatures": len(values),
            "numTrees": len(trees),
        }
        return json.dumps(
            {"class": f"org.apache.spark.ml.regression.{kind}", **origin, **content}
        )

    model_class = (
        GBTRegressionModel
        if isinstance(settings, GBTRegressor)
        else RandomForestRegressionModel
    )
    folder = Location(spark, new_scratch_folder(spark, "trees"))
    parameters = {
        parameter.name: value for parameter, value in settings.extractParamMap().items()
    }
    (folder / "metadata").create_text(metadata(model_class.__name__, parameters))

    of_tree = metadata("DecisionTreeRegressionModel", {})
    members = (
        {"treeID": number, "metadata": of_tree, "weights": weight}
        for number, weight in enumerate(weights)
    )
    listing = create_summary_df(
        spark, members, "treeID int, metadata string, weights double"
    )
    (folder / "treesMetadata").create_table(listing.coalesce(1))

    per_tree = pa.Table.from_pylist(
        [{"treeID": at, **_node_columns(tree, values)} for at, tree in enumerate(trees)]
    )
    each_node = f"inline(arrays_zip({', '.join(per_tree.column_names[1:])}))"
    nodes = spark.createDataFrame(per_tree).selectExpr(
        "int(treeID) AS treeID", each_node
    )
    (folder / "data").create_table(nodes.selectExpr("treeID", NODE_STRUCT_SQL))
    return model_class.load(folder.path)


def _node_columns(tree: Tree, values: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
    inner = tree.left != LEAF
    gain = np.full(len(tree.left), -1.0)
    threshold = np.zeros(len(tree.left))
    gain[inner] = compute_split_gains(
        tree.figures[:, tree.left[inner]], tree.figures[:, tree.left[inner] + 1]
    )
    for feature, known in enumerate(values):
        own = tree.feature == feature
        threshold[own] = (
            known[tree.last_left[own]] + known[tree.last_left[own] + 1]
        ) / 2
    splits = {
        "feature": tree.feature,
        "threshold": threshold,
        "left": tree.left,
        "gain": gain,
    }
    return {
        "id": np.arange(len(gain)),
        **dict(zip(("rows", "weight", "total"), tree.figures)),
        **splits,
    }
