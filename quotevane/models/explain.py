"""Global feature importance and per-prediction feature contributions for boosted models."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotevane.models.learners import get_feature_names, predict
from quotevane.runtime import new_work_dir, create_small_dataframe


def feature_importance(
    spark: SparkSession, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return each feature's share of the squared error reduction from each model's splits."""
    rows = (
        (name, feature, position, float(score))
        for name, model in models.items()
        for position, (feature, score) in enumerate(
            zip(
                get_feature_names(model), model.stages[-1].featureImportances.toArray()
            ),
            start=1,
        )
    )
    schema = (
        "model string, feature string, feature_position int, importance_score double"
    )
    return create_small_dataframe(spark, rows, schema)


def explain_predictions(
    model: PipelineModel, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Decompose each ``prediction`` into a ``base_value`` and a ``contribution_*`` per feature.

    At each split on a row's decision path, the difference between the child and parent means is
    attributed to the split feature. The base value and contributions sum to the prediction.
    Contributions depend only on the leaf, so they are precomputed per leaf and joined to the
    rows. ``keys`` must uniquely identify each row.
    """
    assembler, booster = model.stages
    output_cols = [
        "base_value",
        *(f"contribution_{name}" for name in get_feature_names(model)),
    ]
    leaf_model = PipelineModel([assembler, booster.copy().setLeafCol("leaves")])
    # Repartition by key first to avoid a shuffle after exploding to one row per tree.
    leaves_df = predict(leaf_model, df.repartition(*keys)).select(
        *keys,
        "prediction",
        F.posexplode(vector_to_array("leaves").cast("array<int>")).alias(
            "tree", "leaf"
        ),
    )
    # Safe to broadcast: with one row per leaf, the lookup table scales with the model, not the data.
    contributions_df = F.broadcast(
        _build_leaf_contributions(df.sparkSession, booster, output_cols)
    )
    return (
        leaves_df.join(contributions_df, ["tree", "leaf"])
        .groupBy(*keys)
        .agg(
            F.max("prediction").alias("prediction"),
            *(F.sum(c).alias(c) for c in output_cols),
        )
    )


def _build_leaf_contributions(
    spark: SparkSession, booster: GBTRegressionModel, output_cols: list[str]
) -> DataFrame:
    # PySpark only exposes tree nodes through the saved model files.
    model_dir = new_work_dir(spark, "explained-model")
    booster.write().session(spark).save(model_dir)
    node_rows = (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*").collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def iter_leaf_contributions(
        node: Row, contributions: list[float]
    ) -> Iterator[list[float]]:
        """Yield the contributions of each leaf under a node, in MLlib's left-to-right order."""
        if node.leftChild < 0:
            yield contributions
            return
        for child_id in (node.leftChild, node.rightChild):
            child = nodes[node.treeID, child_id]
            child_contributions = list(contributions)
            child_contributions[1 + node.split.featureIndex] += (
                child.prediction - node.prediction
            )
            yield from iter_leaf_contributions(child, child_contributions)

    rows = []
    for tree_id, weight in enumerate(booster.treeWeights):
        root = nodes[tree_id, 0]
        root_contributions = [root.prediction] + [0.0] * (len(output_cols) - 1)
        for leaf_id, contributions in enumerate(
            iter_leaf_contributions(root, root_contributions)
        ):
            rows.append(
                (tree_id, leaf_id, *(weight * value for value in contributions))
            )
    schema = ", ".join(["tree int", "leaf int", *(f"{c} double" for c in output_cols)])
    return create_small_dataframe(spark, rows, schema)
