import json
from pathlib import Path

import pytest

from labelflow import cli
from labelflow.jobs import full_run
from labelflow.jobs.overview import run_overview
from labelflow.models.classifier import MessageModel, ModelParams
from labelflow.operators.cleaning import clean
from labelflow.plans import evaluation, preparation
from labelflow.sources.catalog import save_table
from labelflow.sources.versions import VersionStore
from tests.support import to_multiset, collect_column, make_synthetic_rows


@pytest.fixture
def raw(table, tmp_path):
    """Write the message, label and request inputs and return their paths. One message is unlabelled."""
    rows = make_synthetic_rows()
    message_lines = [
        "id,message,original,genre",
        *(f"{n},{text},,news" for n, text, _ in rows),
        "-1,x,,",
    ]
    category_lines = [
        "id,categories",
        *("{},wet-{};wind-{};ash-{}".format(n, *v) for n, _, v in rows),
    ]
    (tmp_path / "messages.csv").write_text("\n".join(message_lines))
    (tmp_path / "categories.csv").write_text("\n".join(category_lines))
    requests = table(
        "request_id bigint, message string", [(1, "water"), (1, "water"), (2, None)]
    )
    requests.write.parquet(f"{tmp_path}/requests")
    return [
        f"{tmp_path}/{name}" for name in ("messages.csv", "categories.csv", "requests")
    ]


def test_scoring_restores_english_steps_and_knn_from_saved_model(
    spark, raw, odd_dir, table, tmp_path
):
    clean_path, tagger_path, model_path = (
        f"{tmp_path}/{name}" for name in ("clean", "tagger", "model")
    )
    cli.main(["etl", *raw[:2], clean_path])
    cli.main(["train-tagger", f"{odd_dir}/tagged_sentences.parquet", tagger_path])
    cli.main(
        [
            "train",
            clean_path,
            model_path,
            "--tagger",
            tagger_path,
            *"--classifier neighbours --use-idf false --max-df-pct 25".split(),
        ]
    )
    assert MessageModel.load(spark, model_path).params == ModelParams(
        classifier="neighbours", use_idf=False
    )
    # Only the English rules lemmatise "storms" to the form used in the training data.
    table(
        "request_id bigint, message string", [(1, "Report STORMS"), (2, None)]
    ).write.parquet(f"{tmp_path}/inbox")
    cli.main(["score", model_path, f"{tmp_path}/inbox", f"{tmp_path}/answers"])
    cli.main(["watch", model_path, f"{tmp_path}/inbox", f"{tmp_path}/live"])
    for scored_df in (
        spark.read.parquet(f"{tmp_path}/answers"),
        VersionStore(spark, f"{tmp_path}/live/table").read_all(),
    ):
        assert dict(scored_df.select("request_id", "predicted").collect()) == {
            1: "010",
            2: "000",
        }


def test_rejected_records_are_quarantined_unchanged(spark, odd_dir, query_output):
    counts = preparation.csv_validation(spark, odd_dir).groupBy().sum().first()
    quarantined_df = spark.read.parquet(f"{query_output}/quarantine")
    reasons = ("bad_quoting", "bad_field_count", "bad_id")
    assert dict(quarantined_df.groupBy("reason").count().collect()) == {
        reason: counts[f"sum(n_{reason})"] for reason in reasons
    }
    source_df = spark.read.parquet(f"{odd_dir}/csv_records.parquet")
    assert to_multiset(quarantined_df.select("record_id", "csv_text")) < to_multiset(
        source_df.select("record_id", "csv_text")
    )


def test_evaluation_report_is_written_to_three_decimals(spark, odd_dir, query_output):
    report = evaluation.evaluation_report(spark, odd_dir).selectExpr(
        "string(candidate)", "label", "printf('%.3f', f1)"
    )
    assert to_multiset(
        spark.read.csv(f"{query_output}/report", header=True).select(
            "candidate", "label", "f1"
        )
    ) == to_multiset(report)


def test_pipeline_resumes_after_crash_and_skips_completed_stages(
    spark, raw, lexicon, tmp_path, monkeypatch
):
    def run():
        candidates = [ModelParams(n_trees=5)]
        return full_run.run_pipeline(
            spark, *raw, f"{tmp_path}/run", lexicon, candidates=candidates
        )

    def write_then_crash(*args):
        run_overview(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(full_run, "run_overview", write_then_crash)
        run()
    with pytest.raises(FileNotFoundError):
        full_run.get_stage_path(spark, f"{tmp_path}/run", "overview")

    for completed_stage in ("run_etl", "run_training"):
        monkeypatch.setattr(
            full_run,
            completed_stage,
            lambda *_: pytest.fail("A finished stage ran again"),
        )
    assert run().collect() == [
        (0, "etl", 401),
        (1, "training", 3),
        (2, "overview", 13),
        (3, "scoring", 2),
    ]


def test_overview_replaces_previous_version_and_preserves_label_order(
    spark, table, tmp_path
):
    for genre in ("direct", "news"):
        cleaned = clean(
            table("messages", [(1, "a", None, genre)]),
            table("categories", [(1, "z-1;a-0")]),
        )
        save_table(cleaned.wide(), f"{tmp_path}/{genre}", f"overview_of_{genre}")
        series_df = run_overview(spark, f"overview_of_{genre}", f"{tmp_path}/overview")
    assert collect_column(series_df.filter("chart = 0"), "genre") == ["news"]
    version_dir = Path(
        VersionStore(spark, f"{tmp_path}/overview").latest().removeprefix("file:")
    )
    lines = "".join(
        part.read_text() for part in sorted(version_dir.glob("part-*.json"))
    ).splitlines()
    points = [point for point in map(json.loads, lines) if point["chart"] == 1]
    assert [(point["label"], point["amount"]) for point in points] == [
        ("z", 100),
        ("a", None),
    ]
