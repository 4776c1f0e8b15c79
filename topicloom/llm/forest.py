"""Train a random forest with Spark ML and compile it to a plain SQL expression."""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    struct_name: str,
    n_trees: int,
    max_depth: int,
) -> str:
    """Fit a forest and return SQL for the probability that ``label`` is 1, given ``features`` in ``struct_name``.

    With 0/1 labels, regression tree splits are equivalent to Gini splits and each leaf holds the fraction
    of positives. Unlike the model's own ``transform``, the expression can score the elements of an array.
    """
    training_data = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    regressor = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="sqrt",
        seed=0,
    )
    trees = re.split(r"Tree \d+ .*", regressor.fit(training_data).toDebugString)[1:]
    fields = [f"{struct_name}.{name}" for name in features]
    tree_nodes = (
        re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree)
        for tree in trees
    )
    return f"({' + '.join(_subtree_to_sql(preorder_nodes, fields) for preorder_nodes in tree_nodes)}) / {n_trees}"


def _subtree_to_sql(preorder_nodes: Iterator[re.Match], fields: list[str]) -> str:
    feature, threshold, prediction = next(preorder_nodes).groups()
    if prediction:
        return f"{prediction}D"
    left = _subtree_to_sql(preorder_nodes, fields)
    right = _subtree_to_sql(preorder_nodes, fields)
    return (
        f"CASE WHEN {fields[int(feature)]} <= {threshold}D THEN {left} ELSE {right} END"
    )
