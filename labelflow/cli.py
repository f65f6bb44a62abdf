"""Command-line interface for the jobs: ``python -m labelflow COMMAND``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from labelflow.jobs.etl import run_etl
from labelflow.jobs.full_run import STAGES, run_pipeline
from labelflow.jobs.overview import run_overview
from labelflow.jobs.retraining import run_retraining
from labelflow.jobs.scoring import run_scoring
from labelflow.jobs.training import run_training
from labelflow.models.classifier import MessageModel, ModelParams
from labelflow.models.tagger import Tagger
from labelflow.models.text_steps import EnglishSteps, TextSteps
from labelflow.models.tuning import DEFAULT_GRID, parameter_grid
from labelflow.operators.lexicon import Lexicon
from labelflow.operators.metrics import to_three_decimals
from labelflow.operators.splits import N_FOLDS, train_test_split
from labelflow.session import build_session
from labelflow.sources.catalog import load_table, save_jdbc_table
from labelflow.sources.tables import create_local_dataframe
from labelflow.streaming.arrivals import UNTIL_CAUGHT_UP, read_arrivals
from labelflow.streaming.requests import ScoringStream

MAX_DISPLAY_ROWS = 200
TABLE_HELP = "a path with a slash, a catalog name, or jdbc:URL#TABLE"


def _parse_bool(word: str) -> bool:
    if word not in ("true", "false"):
        raise argparse.ArgumentTypeError("expected true or false")
    return word == "true"


TUNABLE_PARAMS = {
    "classifier": str,
    "max_ngram": int,
    "max_df_pct": int,
    "max_terms": int,
    "use_idf": _parse_bool,
    "n_trees": int,
    "min_split": float,
    "max_depth": int,
    "max_samples": int,
    "k": int,
}


def _etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the clean table from the message and label CSV files."""
    paths = args.messages, args.categories, args.target
    table = run_etl(
        spark, *paths, name=args.name, strict=args.strict, null_values=args.null_values
    )
    return table.rows.selectExpr(
        "count(*) AS n_rows", f"{len(table.labels)} AS n_labels"
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a stored table into a new table of an external database."""
    df = load_table(spark, args.table)
    save_jdbc_table(df, args.url, args.name)
    return df.selectExpr("count(*) AS n_rows")


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune, train and save the classifier, and show its hold-out metrics."""
    metrics_df = run_training(
        spark,
        args.clean_table,
        args.model,
        _build_text_steps(spark, args),
        _build_param_grid(args),
        args.folds,
    )
    return to_three_decimals(metrics_df).orderBy("label_no")


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain on a corrected table, and replace the saved model only if the new one scores higher."""
    _, *result = run_retraining(spark, args.clean_table, args.model)
    return create_local_dataframe(
        spark, [result], "old_score double, new_score double, replaced boolean"
    )


def _train_tagger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save a part-of-speech tagger, and show its accuracy on held-out sentences."""
    train_df, test_df = train_test_split(
        load_table(spark, args.sentences), "sentence_id"
    )
    Tagger.fit(train_df, Lexicon.load(spark, word_tags=args.word_tags).word_tags).save(
        args.tagger
    )
    predictions_df = Tagger.load(spark, args.tagger).judge(test_df)
    return predictions_df.selectExpr(
        "count(*) AS n_tokens", "round(avg(int(prediction = truth)), 3) AS accuracy"
    )


def _overview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the series of the overview charts as JSON."""
    return run_overview(spark, args.clean_table, args.target).orderBy(
        "chart", "genre", "label_no"
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify a table of requests with a saved model."""
    predictions_df = run_scoring(spark, args.model, args.requests, args.target)
    return predictions_df.selectExpr("count(*) AS n_requests")


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify the request files that arrive in a folder, each request once across restarts."""
    stream = ScoringStream(spark, args.target, args.model)
    trigger = {"processingTime": args.every} if args.every else UNTIL_CAUGHT_UP
    stream.start(
        read_arrivals(spark, args.inbox, "incoming"), trigger
    ).awaitTermination()
    return stream.read().selectExpr("count(*) AS n_requests")


def _classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify the given texts with a saved model."""
    messages_df = create_local_dataframe(
        spark, ([text] for text in args.texts), "message string"
    )
    return (
        MessageModel.load(spark, args.model).classify(messages_df).drop("predictions")
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run all stages in order, skipping those that an earlier call finished."""
    return run_pipeline(
        spark,
        args.messages,
        args.categories,
        args.requests,
        args.output,
        _build_text_steps(spark, args),
        candidates=_build_param_grid(args),
        n_folds=args.folds,
        last_stage=args.last_stage,
    )


def _build_text_steps(spark: SparkSession, args: argparse.Namespace) -> TextSteps:
    lexicon = Lexicon.load(spark, args.lemmas, args.word_tags)
    return (
        EnglishSteps(lexicon, Tagger.load(spark, args.tagger))
        if args.tagger
        else lexicon
    )


def _build_param_grid(args: argparse.Namespace) -> list[ModelParams]:
    return parameter_grid(**{name: getattr(args, name) for name in TUNABLE_PARAMS})


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lemmas", help=f"the noun dictionary (form, lemma): {TABLE_HELP}"
    )
    parser.add_argument(
        "--word-tags", help=f"the word classes (token, tag): {TABLE_HELP}"
    )
    parser.add_argument(
        "--tagger",
        help="a saved tagger; with it, the model uses the full English text rules",
    )
    parser.add_argument("--folds", type=int, default=N_FOLDS)
    for name, param_type in TUNABLE_PARAMS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=param_type,
            nargs="+",
            default=list(
                dict.fromkeys(getattr(params, name) for params in DEFAULT_GRID)
            ),
            help="the values to try (default: %(default)s)",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="labelflow")
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, /, **arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, help_text in arguments.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    csv_args = {
        "messages": "a CSV file or folder",
        "categories": "a CSV file or folder",
    }
    etl_parser = add_command("etl", _etl, **csv_args, target="a new folder")
    etl_parser.add_argument("--name", help="also register the table in the catalog")
    etl_parser.add_argument(
        "--strict", action="store_true", help="fail on undecodable label strings"
    )
    etl_parser.add_argument(
        "--null-values", nargs="+", default=(), help="texts to read as null"
    )
    add_command(
        "export",
        _export,
        table=TABLE_HELP,
        url="a JDBC URL",
        name="the new table's name",
    )
    _add_training_options(
        add_command("train", _train, clean_table=TABLE_HELP, model="a folder")
    )
    add_command("retrain", _retrain, clean_table=TABLE_HELP, model="a saved model")
    tagger_parser = add_command(
        "train-tagger", _train_tagger, sentences=TABLE_HELP, tagger="a folder"
    )
    tagger_parser.add_argument(
        "--word-tags", help=f"further evidence (token, tag): {TABLE_HELP}"
    )
    add_command("overview", _overview, clean_table=TABLE_HELP, target="a folder")
    add_command(
        "score",
        _score,
        model="a saved model",
        requests=TABLE_HELP,
        target="a new folder",
    )
    watch_parser = add_command(
        "watch",
        _watch,
        model="a saved model",
        inbox="a folder of Parquet",
        target="a folder",
    )
    watch_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    add_command("classify", _classify, model="a saved model").add_argument(
        "texts", nargs="+"
    )
    run_parser = add_command(
        "run", _run, **csv_args, requests=TABLE_HELP, output="a folder"
    )
    run_parser.add_argument("--last-stage", choices=STAGES, default=STAGES[-1])
    _add_training_options(run_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("labelflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.run(spark, args).show(MAX_DISPLAY_ROWS, truncate=False)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"labelflow: error: {error}") from error
