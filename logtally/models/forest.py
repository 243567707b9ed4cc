"""Random forests that estimate the probability of a binary label."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from logtally.storage import Folder, materialize

_log = logging.getLogger(__name__)

_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 5,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.5",
    "seed": 0,
}


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Train a model that adds ``chance``, the probability that ``label_col`` is true.

    The trees regress on 0/1 labels, so each leaf predicts its fraction of positive examples.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    labelled = assembler.transform(examples).withColumn(
        "label", col(label_col).cast("double")
    )
    forest = RandomForestRegressor(predictionCol="chance", **_FOREST_PARAMS).fit(
        labelled
    )
    return PipelineModel([assembler, forest])


def train_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    cutoff: int,
    output_dir: Folder,
) -> DataFrame:
    """Train on the examples whose ``second`` is before ``cutoff``, and score the rest.

    The model is saved to ``output_dir/model`` for use with ``PipelineModel.load``. If the training
    set is empty, no model is saved and ``chance`` is 0.5 for every row.
    """
    examples = materialize(examples)
    is_train = col("second") < cutoff
    train_df = examples.filter(is_train)
    holdout_df = examples.filter(~is_train)
    if train_df.isEmpty():
        _log.warning(
            "no examples of %s before the cutoff, so no model was trained", label_col
        )
        return holdout_df.withColumn("chance", lit(0.5))
    model = train(train_df, feature_cols, label_col)
    model.save((output_dir / "model").path)
    return model.transform(holdout_df)
