"""Predictions of a fitted forest at several depths.

A tree that was grown less deep is the top of the deeper one, whose inner nodes keep the
mean of their training rows.  So a sweep over depths needs one fit to the greatest depth.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_work_path

#: Rows scored together.
ROWS_AT_ONCE = 1000


def by_depth(model, depths: Sequence[int]) -> Callable[[Column], Column]:
    """A column function from an array of feature values to the predictions at each of ``depths``.

    ``model`` is a fitted Spark regression forest over continuous features.  Its nodes,
    at most 2 ** (depth + 1) a tree, go to every worker, as they do when the model itself
    makes predictions.
    """
    spark = SparkSession.active()
    path = new_work_path(spark, "forest")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        F.col("treeID").alias("tree"), "id", "prediction", F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"), F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
    ).toPandas().sort_values(["tree", "id"], ignore_index=True)
    first = nodes.groupby("tree").head(1).index.to_numpy()
    start = np.repeat(first, np.diff(np.append(first, len(nodes))))
    leaf, here = (nodes["left"] < 0).to_numpy(), np.arange(len(nodes))
    left, right = (np.where(leaf, here, start + nodes[side].to_numpy()) for side in ("left", "right"))
    tables = spark.sparkContext.broadcast((first, np.where(leaf, 0, nodes["feature"]), nodes["threshold"].fillna(0).to_numpy(),
                                           left, right, nodes["prediction"].to_numpy()))

    @F.pandas_udf("array<double>")
    def predicted(rows: pd.Series) -> pd.Series:
        first, feature, threshold, left, right, mean = tables.value
        found = []
        for k in range(0, len(rows), ROWS_AT_ONCE):
            values = np.stack(rows[k:k + ROWS_AT_ONCE].to_list())
            at, means = np.tile(first, (len(values), 1)), []
            for depth in range(max(depths) + 1):
                means.append(mean[at].mean(1))
                goes_left = np.take_along_axis(values, feature[at], 1) <= threshold[at]
                at = np.where(goes_left, left[at], right[at])
            found += list(np.stack([means[depth] for depth in depths], 1))
        return pd.Series(found, dtype=object)

    return predicted
