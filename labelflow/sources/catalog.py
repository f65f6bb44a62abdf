"""Helpers for tables accessed by path, catalog name, SQL query or JDBC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labelflow.functions.columns import quoted
from labelflow.sources import storage


def require_table_absent(
    spark: SparkSession, path: str, table_name: str | None = None
) -> None:
    """Raise ``FileExistsError`` if the path or catalog table already exists."""
    if table_name and spark.catalog.tableExists(table_name):
        raise FileExistsError(f"Table {table_name} already exists")
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def save_table(
    df: DataFrame,
    path: str,
    table_name: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    The table is registered in the catalog if ``table_name`` is given.
    """
    spark = df.sparkSession
    require_table_absent(spark, path, table_name)
    writer = df.write.format("parquet").partitionBy(*partition_by).option("path", path)
    if table_name:
        writer.saveAsTable(table_name)
    else:
        writer.save()
    return (
        spark.read.schema(df.schema).parquet(path).selectExpr(*map(quoted, df.columns))
    )


def load_table(spark: SparkSession, source: str) -> DataFrame:
    """Load a table from ``jdbc:URL#TABLE``, a Parquet path (must contain a slash) or a catalog name."""
    if source.startswith("jdbc:"):
        return load_jdbc_table(spark, *source.rsplit("#", 1))
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def require_same_rows(left_df: DataFrame, right_df: DataFrame) -> None:
    """Raise ``ValueError`` if the DataFrames differ in row count or checksum. Avoids shuffling rows."""
    checksum_exprs = ["count(*)", "sum(cast(xxhash64(*) AS decimal(28)))"]
    if (
        len(
            set(
                left_df.selectExpr(checksum_exprs)
                .union(right_df.selectExpr(checksum_exprs))
                .collect()
            )
        )
        > 1
    ):
        raise ValueError("The two loads of the table hold different rows")


def save_jdbc_table(
    df: DataFrame, url: str, table_name: str, n_partitions: int = 8
) -> None:
    """Write ``df`` to a new JDBC table, failing if the table already exists."""
    df.write.option("numPartitions", n_partitions).jdbc(
        url, table_name, mode="errorifexists"
    )


def load_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "id",
    n_partitions: int = 8,
) -> DataFrame:
    """Read a JDBC table or aliased subquery in parallel, range-partitioned on ``partition_column``."""
    bounds_query = f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(url, bounds_query).first()
    return spark.read.jdbc(
        url, table, partition_column, lower_bound or 0, upper_bound or 0, n_partitions
    )
