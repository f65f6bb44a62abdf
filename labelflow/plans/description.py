"""Descriptive statistics for the dataset: genre counts, label distributions and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from labelflow.jobs.overview import run_overview
from labelflow.operators import estimates, profiles
from labelflow.plans.dataset import Dataset


def overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean table to the catalog, write its three charts as JSON, and read them back."""
    dataset = Dataset(spark, data_dir)
    with dataset.clean_in_catalog() as table_name:
        return run_overview(spark, table_name, f"{dataset.output}/overview").drop(
            "label_no"
        )


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per genre in the clean table."""
    return profiles.genre_counts(Dataset(spark, data_dir).tally())


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the values 0, 1 and 2 for each label."""
    dataset = Dataset(spark, data_dir)
    return profiles.label_distribution(dataset.tally(), dataset.labels)


def label_distribution_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's distribution of 0, 1 and 2 within the direct, news and social genres."""
    dataset = Dataset(spark, data_dir)
    return profiles.label_distribution_by_genre(
        dataset.tally(), dataset.labels, profiles.MAIN_GENRES
    )


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of messages that are positive for each label, per genre."""
    dataset = Dataset(spark, data_dir)
    return profiles.label_prevalence(dataset.tally(), dataset.labels)


def approx_label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate label prevalence in the main genres to within one percentage point."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_prevalence(
        dataset.table("messages"), dataset.table("categories"), dataset.labels
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise label co-occurrence, which independent classifiers ignore."""
    dataset = Dataset(spark, data_dir)
    return profiles.label_cooccurrence(dataset.tally(), dataset.labels)


def label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each distinct label vector, which indicates exact-match difficulty."""
    return profiles.label_combinations(Dataset(spark, data_dir).tally())
