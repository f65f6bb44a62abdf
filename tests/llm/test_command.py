from labelflow.llm import queries
from labelflow.llm.__main__ import main
from tests.support import to_multiset


def test_cli_runs_query_by_name(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, str(tmp_path / "verdicts")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "verdicts"))) == to_multiset(
        queries.url_verdicts(spark, sample_dir)
    )
