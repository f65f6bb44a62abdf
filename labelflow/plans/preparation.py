"""ETL plans that build the clean table from raw exports, and their data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.jobs.corrections import CorrectedTable
from labelflow.jobs.deliveries import IncrementalTable, merge_delivery
from labelflow.jobs.etl import run_etl
from labelflow.operators import cleaning, labels, records
from labelflow.operators.cleaning import CLEAN_COLUMNS, CleanTable
from labelflow.operators.profiles import column_profile
from labelflow.plans.dataset import Dataset
from labelflow.sources.catalog import load_table, require_same_rows, save_table

# Label names of the emergency message dataset, in their order within the "categories" string.
EMERGENCY_LABELS = (
    "relevant asks_help offers_help eyewitness needs_supplies needs_water needs_food "
    "needs_shelter needs_clothes needs_cash needs_fuel needs_medicine first_aid sanitation "
    "people_trapped people_missing people_displaced fatalities illness unrest livestock_loss "
    "site_damage road_blocked bridge_down power_cut network_down clinic_damage school_damage "
    "natural_hazard high_water high_wind ground_shaking wildfire landslide frost volcanic_ash"
).split()


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both raw tables as CSV, run the ETL on the files, and return the saved clean table."""
    dataset = Dataset(spark, data_dir)
    return run_etl(spark, *dataset.export_csv(), f"{dataset.output}/clean").rows


def _split_at_median(df: DataFrame, order_expr: str) -> list[DataFrame]:
    """Split ``df`` into two batches at the approximate median of the numeric ``order_expr``.

    Rows equal to the median go in the first batch.
    """
    median = df.selectExpr(f"nvl(percentile_approx({order_expr}, 0.5), 0)").first()[0]
    return [
        df.filter(f"{order_expr} <= {median}"),
        df.filter(f"{order_expr} > {median}"),
    ]


def delivery_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean table, then merge the CSV deliveries in two batches by delivery time."""
    dataset = Dataset(spark, data_dir)
    table = IncrementalTable(spark, f"{dataset.output}/clean", dataset.labels)
    table.merge(dataset.table("messages"), dataset.table("categories"), batch_no=0)
    batches = _split_at_median(
        dataset.table("csv_records"), "to_unix_timestamp(delivered_at)"
    )
    for batch_no, batch_df in enumerate(batches, start=1):
        merge_delivery(table, batch_df, f"{dataset.output}/quarantine", batch_no)
    return table.read().rows


def label_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean table, then upsert the label corrections in two batches in upload order."""
    dataset = Dataset(spark, data_dir)
    table = CorrectedTable(spark, f"{dataset.output}/clean")
    table.start_from(dataset.clean())
    for batch_df in _split_at_median(
        dataset.table("label_corrections"), "correction_id"
    ):
        table.apply(batch_df)
    return table.read().rows.select(*CLEAN_COLUMNS, "correction_id")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records in the CSV deliveries into typed columns."""
    return records.parse_records(Dataset(spark, data_dir).spread("csv_records"))


def csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV records and count each file's records by validation status."""
    dataset = Dataset(spark, data_dir)
    records_df = dataset.table("csv_records")
    records.get_rejected_records(records_df).write.parquet(
        f"{dataset.output}/quarantine"
    )
    return records.count_records_by_status(records_df)


def outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join raw messages to their encoded labels, keeping duplicates and unmatched rows."""
    dataset = Dataset(spark, data_dir)
    return cleaning.outer_merge(dataset.table("messages"), dataset.table("categories"))


def label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered label names parsed from the first labelled row."""
    return labels.label_names(Dataset(spark, data_dir).table("categories"))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode label values into long format, with one row per annotation and label."""
    dataset = Dataset(spark, data_dir)
    decoded_df = labels.with_label_values(dataset.spread("categories"), dataset.labels)
    return labels.with_label_name(labels.one_row_per_label(decoded_df), dataset.labels)


def widen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode annotations into wide format, with an integer column for each of ``EMERGENCY_LABELS``."""
    categories_df = Dataset(spark, data_dir).spread("categories")
    decoded_df = labels.with_label_values(categories_df, EMERGENCY_LABELS)
    return labels.to_label_columns(decoded_df, EMERGENCY_LABELS)


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return label strings that would fail to decode or decode incorrectly."""
    dataset = Dataset(spark, data_dir)
    malformed_df = labels.find_malformed_labels(
        dataset.spread("categories"), dataset.labels
    )
    return save_table(malformed_df, f"{dataset.output}/quarantine")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows that had duplicates after the join, with their occurrence counts."""
    dataset = Dataset(spark, data_dir)
    counts_df = cleaning.deduplicate_with_counts(
        dataset.table("messages"), dataset.table("categories"), dataset.labels
    )
    return counts_df.filter("copies > 1")


def genre_extract(
    spark: SparkSession, data_dir: str, genre: str = "direct"
) -> DataFrame:
    """Save the clean table partitioned by genre and read back the partition for ``genre``."""
    dataset = Dataset(spark, data_dir)
    partitioned_df = save_table(
        dataset.clean().wide(), f"{dataset.output}/clean", partition_by=["genre"]
    )
    return CleanTable.from_wide(partitioned_df.filter(F.col("genre") == genre)).rows


def stored_table_profile(
    spark: SparkSession, data_dir: str, sql: str = "SELECT * FROM IDENTIFIER(:table)"
) -> DataFrame:
    """Save the clean table to the catalog, check that ``sql`` returns the same rows, and profile it."""
    with Dataset(spark, data_dir).clean_in_catalog() as table_name:
        table_df = load_table(spark, table_name)
        require_same_rows(table_df, spark.sql(sql, args={"table": table_name}))
        return column_profile(table_df)


def etl_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the raw, joined, deduplicated and usable stages."""
    dataset = Dataset(spark, data_dir)
    return cleaning.reconcile_counts(
        dataset.table("messages"), dataset.table("categories"), dataset.tally()
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join keys that cause fan-out or unmatched rows."""
    dataset = Dataset(spark, data_dir)
    return cleaning.find_non_one_to_one_ids(
        dataset.table("messages"), dataset.table("categories")
    )


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and labels with conflicting annotations, which deduplication does not remove."""
    dataset = Dataset(spark, data_dir)
    return labels.find_conflicts(dataset.spread("categories"), dataset.labels)
