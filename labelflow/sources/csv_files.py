"""Read and write CSV files with a header. Quoted fields may contain commas, quotes and newlines.

Multiline CSV files are not splittable in Spark, so large exports should be delivered as many files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Each file is read by a single task, so cap the file size regardless of the table size.
RECORDS_PER_FILE = 100_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file or folder, inferring the schema unless ``schema`` is given.

    Only empty fields and the strings in ``null_values`` become null, so a literal "NA" message
    is preserved by default. The read fails on a header/schema mismatch or a malformed record.
    """
    df = spark.read.options(**DIALECT).csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
    )
    return df.replace(list(null_values), None) if null_values else df


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder. Values round-trip through ``read_csv``, except empty strings."""
    df.write.options(**DIALECT, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        path, quoteAll=True
    )
