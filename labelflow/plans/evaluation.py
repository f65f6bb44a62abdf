"""Model evaluation from logged cross-validation predictions, plus a majority-class baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.operators import metrics
from labelflow.operators.labels import with_label_name
from labelflow.operators.profiles import MAIN_GENRES
from labelflow.operators.splits import with_split
from labelflow.plans.dataset import Dataset
from labelflow.sources.csv_files import write_csv
from labelflow.sources.storage import checkpoint
from labelflow.sources.tables import read_table

MODEL_GROUP_COLUMNS = ["candidate"]


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        read_table(spark, data_dir, "past_predictions"), MODEL_GROUP_COLUMNS
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall and F1 per model and label.

    Also writes the report as CSV, rounded to three decimal places.
    """
    dataset = Dataset(spark, data_dir)
    metrics_df = metrics.label_metrics(
        _compute_confusion_counts(spark, data_dir), MODEL_GROUP_COLUMNS
    )
    report_df = checkpoint(with_label_name(metrics_df, dataset.labels))
    write_csv(metrics.to_three_decimals(report_df), f"{dataset.output}/report")
    return report_df


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each model and label, including zero-count cells."""
    return metrics.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), MODEL_GROUP_COLUMNS
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall and F1, which the averaged report does not show."""
    return metrics.class_metrics(
        _compute_confusion_counts(spark, data_dir), MODEL_GROUP_COLUMNS
    )


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct predicted classes per model and label, to detect constant predictors."""
    return metrics.predicted_classes(
        read_table(spark, data_dir, "past_predictions"), MODEL_GROUP_COLUMNS
    )


def exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of messages with all labels predicted correctly, per model and fold."""
    predictions_df = read_table(spark, data_dir, "past_predictions")
    return metrics.exact_match(predictions_df, [*MODEL_GROUP_COLUMNS, "fold"])


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean exact-match score across folds and flag the best model."""
    return metrics.rank_candidates(exact_match(spark, data_dir))


def evaluation_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-label metrics for the direct, news and social genres."""
    predictions_df = read_table(spark, data_dir, "past_predictions").filter(
        F.col("genre").isin(*MAIN_GENRES)
    )
    group_columns = [*MODEL_GROUP_COLUMNS, "genre"]
    return metrics.label_metrics(
        metrics.confusion_counts(predictions_df, group_columns), group_columns
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a baseline that always predicts each label's majority training class."""
    dataset = Dataset(spark, data_dir)
    return with_label_name(
        metrics.majority_baseline(with_split(dataset.usable_rows())), dataset.labels
    )


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction with its label's display name and an ``is_positive`` flag."""
    dataset = Dataset(spark, data_dir)
    return metrics.prediction_report(
        dataset.table("past_predictions"), dataset.labels, ["id", *MODEL_GROUP_COLUMNS]
    )
