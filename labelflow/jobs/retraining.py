"""Retraining job: fit a model on a corrected clean table and replace the saved model if the score improves."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from labelflow.jobs.etl import load_clean_table
from labelflow.jobs.training import analysed_split, reports_of
from labelflow.models.classifier import MessageModel
from labelflow.sources.storage import checkpoint
from labelflow.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


class ModelComparison(NamedTuple):
    """The test rows with ``old_predicted`` and ``new_predicted``, and each model's exact-match accuracy."""

    answers: DataFrame
    old_score: float
    new_score: float
    replaced: bool


def run_retraining(
    spark: SparkSession, clean_table: str, model_path: str
) -> ModelComparison:
    """Retrain with the saved model's settings, and replace it only if the new model scores strictly higher.

    Both are evaluated on the same test set. The split depends only on the id, so neither was trained on it.
    The result is also saved alongside the model, in ``comparisons``.
    """
    old_model = MessageModel.load(spark, model_path)
    table = load_clean_table(spark, clean_table)
    if table.labels != old_model.labels:
        raise ValueError("The table and the saved model have different labels")
    text_steps, train_df, test_df = analysed_split(table, old_model.steps)
    new_model = MessageModel.fit(train_df, table.labels, text_steps, old_model.params)
    new_predictions_df = new_model.predict_documents(
        test_df, probabilities=False
    ).withColumnRenamed("predicted", "new_predicted")
    combined_df = old_model.predict(
        new_predictions_df, probabilities=False
    ).withColumnRenamed("predicted", "old_predicted")
    predictions_df = checkpoint(
        combined_df.select(
            "id", "message", "label_values", "old_predicted", "new_predicted"
        )
    )
    accuracy_exprs = [
        f"nvl(avg(int({version}_predicted = label_values)), 0)"
        for version in ("old", "new")
    ]
    old_score, new_score = predictions_df.selectExpr(accuracy_exprs).first()
    result = old_score, new_score, new_score > old_score
    log.info(
        "Every label is right in %.3f of the test rows before and %.3f after; replaced: %s",
        *result,
    )
    if new_score > old_score:
        new_model.save(model_path)
    summary_df = create_local_dataframe(
        spark, [result], "old_score double, new_score double, replaced boolean"
    )
    reports_of(spark, model_path, "comparisons").write(summary_df)
    return ModelComparison(predictions_df, *result)
