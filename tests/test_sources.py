from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from labelflow.sources import catalog, storage
from labelflow.sources.csv_files import read_csv, write_csv
from labelflow.sources.tables import SCHEMAS, spread
from labelflow.sources.versions import VersionStore
from tests.support import to_multiset, collect_column, final_plan

EDGE_CASE_TEXT = st.none() | st.text(
    alphabet="a ,\"\\\r\n\t#' é\U0001f30a", min_size=1, max_size=8
)


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.integers(-(2**62), 2**62), EDGE_CASE_TEXT), min_size=60
    )
)
@example(
    [
        (1, "a\r\nb"),
        (2, "\r"),
        (3, '\\"'),
        (4, '""'),
        (None, None),
        (5, "NA"),
        (6, "a\0b"),
    ]
)
def test_csv_round_trip_preserves_all_characters(spark, table, rows):
    path = f"{storage.create_scratch_folder(spark, 'test')}/rows"
    write_csv(table("categories", rows), path)
    assert to_multiset(read_csv(spark, path, SCHEMAS["categories"])) == to_multiset(
        rows
    )


def test_read_csv_supports_schema_inference_and_custom_null_values(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_bytes(b'id,message\r\n1,NA\r\n2,\r\n3,"a, ""b"""\r\n')
    assert to_multiset(read_csv(spark, str(path))) == to_multiset(
        [(1, "NA"), (2, None), (3, 'a, "b"')]
    )
    assert (
        collect_column(read_csv(spark, str(path), null_values=["NA"]), "message")[0]
        is None
    )


@pytest.mark.parametrize(
    "content", ["categories,id\na-1,1\n", "id,categories\nx,a-1\n"]
)
def test_read_csv_fails_on_header_mismatch_or_malformed_record(
    spark, tmp_path, content
):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMAS["categories"]).collect()


def test_catalog_table_is_write_once_and_readable_by_name_path_and_sql(
    spark, table, tmp_path
):
    df = table("categories", [(1, "a-1"), (None, None)])
    catalog.save_table(df, f"{tmp_path}/first", "written_once")
    for path, name in [("first", None), ("second", "written_once")]:
        with pytest.raises(FileExistsError):
            catalog.save_table(df.limit(1), f"{tmp_path}/{path}", name)
    assert not (tmp_path / "second").exists()
    assert to_multiset(catalog.load_table(spark, "written_once")) == to_multiset(df)
    assert to_multiset(catalog.load_table(spark, f"{tmp_path}/first")) == to_multiset(
        df
    )
    catalog.require_same_rows(spark.sql("SELECT * FROM written_once"), df)
    with pytest.raises(ValueError, match="different rows"):
        catalog.require_same_rows(
            spark.sql("SELECT id + 1, categories FROM written_once"), df
        )


def test_jdbc_reads_are_range_partitioned_and_writes_never_overwrite():
    # No database is involved: this checks only the arguments passed to Spark's JDBC source.
    mock_spark, mock_df = MagicMock(), MagicMock()
    mock_spark.read.jdbc.return_value.first.return_value = (3, 90)
    catalog.load_table(mock_spark, "jdbc:example://host/db#clean")
    mock_spark.read.jdbc.assert_called_with(
        "jdbc:example://host/db", "clean", "id", 3, 90, 8
    )
    catalog.save_jdbc_table(mock_df, "jdbc:example://host/db", "clean")
    assert mock_df.write.option.return_value.jdbc.call_args.kwargs == {
        "mode": "errorifexists"
    }


def test_genre_filter_uses_partition_pruning(table, tmp_path):
    rows = [
        (1, "a", None, "direct"),
        (2, "b", None, "Direct"),
        (3, "c", None, None),
        (4, "d", None, "007"),
    ]
    saved_df = catalog.save_table(
        table("messages", rows), f"{tmp_path}/t", partition_by=["genre"]
    )
    assert to_multiset(saved_df) == to_multiset(rows)
    assert len(list(tmp_path.glob("t/genre=*"))) == 4
    assert "PartitionFilters: [isnotnull(genre" in final_plan(
        saved_df.filter("genre = 'direct'")
    )


def test_uncommitted_version_is_never_read(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest()
    store.write(spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.writing() as version_dir:
        spark.range(5).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert store.read_latest().count() == 1
    store.write(spark.range(2))
    assert (store.read_latest().count(), store.read_all().count()) == (2, 3)


def test_writing_same_version_is_idempotent(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    for _ in range(2):
        store.write(spark.range(3), 0)
    assert store.read_all().count() == 3


def _make_fake_session(master, shared_folder):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(
        sparkContext=context, conf={storage.SHARED_FOLDER_SETTING: shared_folder}
    )


def test_shared_folder_must_be_configured_on_cluster():
    assert (
        storage.get_shared_folder(_make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(
        storage.get_shared_folder(_make_fake_session("local[2]", None))
    ).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(_make_fake_session("yarn", None))


def test_only_tables_with_few_files_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for name, n_files in [("few files", 1), ("many", parallelism)]:
        spark.range(0, 1000, 1, n_files).write.parquet(f"{tmp_path}/{name}")
    assert "Exchange" not in final_plan(spread(spark.read.parquet(f"{tmp_path}/many")))
    repartitioned_df = spread(spark.read.parquet(f"{tmp_path}/few files"))
    assert (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count()
        == parallelism
    )


def test_write_csv_limits_records_per_file(spark, tmp_path):
    write_csv(spark.range(0, 250_000, 1, 1), f"{tmp_path}/export")
    record_counts = [
        len(path.read_text().splitlines()) - 1 for path in tmp_path.glob("export/*.csv")
    ]
    assert sorted(record_counts) == [50_000, 100_000, 100_000]
    assert (
        read_csv(spark, f"{tmp_path}/export", "id bigint").distinct().count() == 250_000
    )
