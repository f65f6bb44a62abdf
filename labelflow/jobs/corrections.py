"""Apply label corrections to the stored clean table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.jobs.upserts import UpsertTable
from labelflow.operators.cleaning import CLEAN_COLUMNS, MESSAGE_COLUMNS, CleanTable
from labelflow.operators.labels import with_label_values
from labelflow.operators.skew import attach
from labelflow.sources.storage import checkpoint

CORRECTION_VERSION_COLUMNS = ["correction_id", "corrected_at"]


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest correction and the correction count per id, breaking ties by highest ``correction_id``."""
    return (
        corrections_df.groupBy("id")
        .agg(
            F.expr("max(struct(corrected_at, correction_id, categories)) AS winner"),
            F.expr("count(*) AS n_corrections"),
        )
        .select(
            "id",
            "winner.correction_id",
            "winner.corrected_at",
            "winner.categories",
            "n_corrections",
        )
    )


class CorrectedTable:
    """A stored clean table that tracks each row's applied correction in ``CORRECTION_VERSION_COLUMNS``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, "id")

    def start_from(self, table: CleanTable) -> None:
        """Write the uncorrected table as batch 0, unless the table is already initialised."""
        if not self._table.batches.finished():
            initial_df = table.rows.selectExpr(
                *CLEAN_COLUMNS,
                "cast(NULL AS bigint) AS correction_id",
                "cast(NULL AS timestamp_ntz) AS corrected_at",
            )
            self._table.upsert(CleanTable(initial_df, table.labels).wide(), 0)

    def read(self) -> CleanTable:
        return CleanTable.from_wide(self._table.read(), CORRECTION_VERSION_COLUMNS)

    def apply(self, corrections_df: DataFrame) -> None:
        """Upsert the latest correction for each id, unless a newer one has already been applied.

        An unmatched id is inserted without a message, a null label string clears the labels, and
        the updated rows are deduplicated. The operation is idempotent.
        """
        current_table = self.read()
        latest_df = checkpoint(
            with_label_values(
                get_latest_corrections(corrections_df), current_table.labels
            )
        )
        existing_df = current_table.rows.selectExpr(
            *MESSAGE_COLUMNS, "(corrected_at, correction_id) AS stamp"
        )
        matched_df = checkpoint(attach(existing_df, latest_df, "id", "inner"))
        unmatched_df = latest_df.join(
            matched_df.select("id").distinct(), "id", "left_anti"
        )
        changes_df = (
            matched_df.filter("stamp < (corrected_at, correction_id)")
            .unionByName(unmatched_df, allowMissingColumns=True)
            .select(*CLEAN_COLUMNS, *CORRECTION_VERSION_COLUMNS)
            .distinct()
        )
        batch_no = max(self._table.batches.finished()) + 1
        self._table.upsert(
            CleanTable(changes_df, current_table.labels).wide(), batch_no
        )
