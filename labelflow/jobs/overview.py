"""Overview job: compute the data series for three charts from the stored clean table."""

from pyspark.sql import DataFrame, SparkSession

from labelflow.jobs.etl import load_clean_table
from labelflow.operators.cleaning import tally
from labelflow.operators.profiles import overview_series
from labelflow.sources.storage import checkpoint
from labelflow.sources.versions import VersionStore

SERIES_SCHEMA = "chart int, genre string, label_no int, label string, amount double"


def run_overview(spark: SparkSession, clean_table: str, output_path: str) -> DataFrame:
    """Write the chart data as JSON Lines in plot order, replacing the previous overview.

    Chart 0 counts messages per genre. Chart 1 gives the percentage of rows with each label,
    and chart 2 the same within the main genres. ``clean_table`` is a path or a catalog name.
    """
    table = load_clean_table(spark, clean_table)
    series_df = overview_series(checkpoint(tally(table.rows)), table.labels)
    with VersionStore(spark, output_path).writing() as version_dir:
        series_df.orderBy("chart", "genre", "label_no").write.json(
            version_dir, ignoreNullFields=False
        )
    return read_overview(spark, output_path)


def read_overview(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(VersionStore(spark, path).latest(), SERIES_SCHEMA)
