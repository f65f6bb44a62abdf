"""Resumable end-to-end pipeline that runs all four stages in order from raw files."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from labelflow.jobs.etl import run_etl
from labelflow.jobs.overview import read_overview, run_overview
from labelflow.jobs.scoring import run_scoring
from labelflow.jobs.training import run_training
from labelflow.models.classifier import ModelParams
from labelflow.models.text_steps import TextSteps
from labelflow.models.tuning import DEFAULT_GRID
from labelflow.operators.splits import N_FOLDS
from labelflow.sources.tables import create_local_dataframe
from labelflow.sources.versions import VersionStore

log = logging.getLogger(__name__)

STAGES = ("etl", "training", "overview", "scoring")


class _Stage(NamedTuple):
    """Callbacks that write a stage's output to a directory and read it back."""

    write: Callable[[str], object]
    read: Callable[[str], DataFrame]


def get_stage_path(spark: SparkSession, output: str, stage: str) -> str:
    """Return a completed stage's output path. For training, it contains ``model`` and ``metrics``."""
    return VersionStore(spark, f"{output}/{stage}").latest()


def run_pipeline(
    spark: SparkSession,
    messages_path: str,
    categories_path: str,
    requests: str,
    output: str,
    text_steps: TextSteps,
    *,
    candidates: Sequence[ModelParams] = DEFAULT_GRID,
    n_folds: int = N_FOLDS,
    last_stage: str = STAGES[-1],
) -> DataFrame:
    """Run the incomplete stages up to ``last_stage``, and return each stage's output row count.

    Stages exchange data only through ``output``. A stage is complete once all of its output is
    written, so rerunning with the same directory resumes where the previous run stopped.
    """

    def get_output_path(stage: str) -> str:
        return get_stage_path(spark, output, stage)

    def train(path: str) -> None:
        metrics_df = run_training(
            spark,
            get_output_path("etl"),
            f"{path}/model",
            text_steps,
            candidates,
            n_folds,
        )
        metrics_df.write.parquet(f"{path}/metrics")

    stages = {
        "etl": _Stage(
            lambda path: run_etl(spark, messages_path, categories_path, path),
            lambda path: spark.read.parquet(path),
        ),
        "training": _Stage(train, lambda path: spark.read.parquet(f"{path}/metrics")),
        "overview": _Stage(
            lambda path: run_overview(spark, get_output_path("etl"), path),
            lambda path: read_overview(spark, path),
        ),
        "scoring": _Stage(
            lambda path: run_scoring(
                spark, f"{get_output_path('training')}/model", requests, path
            ),
            lambda path: spark.read.parquet(path),
        ),
    }
    summary = []
    for stage_no, name in enumerate(STAGES[: STAGES.index(last_stage) + 1]):
        versions = VersionStore(spark, f"{output}/{name}")
        if versions.finished():
            log.info("Skipping the finished stage %s", name)
        else:
            with versions.writing() as path:
                stages[name].write(path)
        summary.append((stage_no, name, stages[name].read(versions.latest()).count()))
    return create_local_dataframe(
        spark, summary, "stage_no int, stage string, n_rows bigint"
    )
