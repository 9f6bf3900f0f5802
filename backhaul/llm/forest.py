"""A random forest trained with Spark ML and scored as a plain SQL expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from backhaul.runtime import new_scratch_path


@dataclass(frozen=True)
class Forest:
    """A random forest with each tree serialized as a portable SQL string over the `features` array column."""

    trees: tuple[str, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, num_trees: int, max_depth: int) -> Forest:
        """Train on rows with `features` (an array of doubles) and a `label` of 0 or 1.

        With binary labels, a regression tree splits like a classification tree and its leaves are probabilities.
        """
        regressor = RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=0,
        )
        model = regressor.fit(
            train_df.select(array_to_vector(col("features")).alias("features"), "label")
        )
        return cls(
            tuple(map(_tree_to_sql, _load_tree_nodes(train_df.sparkSession, model)))
        )

    def probability(self) -> Column:
        """Return the mean prediction across trees.

        The higher-order function makes Spark interpret the trees, so codegen doesn't emit one oversized method.
        """
        sum_expr = f"aggregate(array({', '.join(self.trees)}), 0D, (total, vote) -> total + vote)"
        return expr(sum_expr) / len(self.trees)


def _load_tree_nodes(
    spark: SparkSession, model: RandomForestRegressionModel
) -> list[dict[int, Row]]:
    """Collect each tree's nodes, keyed by id. Tree depth bounds the number of rows collected.

    PySpark doesn't expose the nodes, so they are read from the saved model, whose format is stable across releases.
    """
    model_path = new_scratch_path(spark, "forest")
    model.save(model_path)
    trees: list[dict[int, Row]] = [{} for _ in range(model.getNumTrees)]
    for node in (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    ):
        trees[node.treeID][node.id] = node
    return trees


def _tree_to_sql(nodes: Mapping[int, Row], root: int = 0) -> str:
    """Convert the subtree at `root` to SQL. Leaves have negative child ids; continuous splits have one threshold."""
    node = nodes[root]
    if node.leftChild < 0:
        return f"{node.prediction!r}D"
    condition = f"features[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    return f"if({condition}, {_tree_to_sql(nodes, node.leftChild)}, {_tree_to_sql(nodes, node.rightChild)})"
