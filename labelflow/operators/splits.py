"""Select usable training rows and assign deterministic train/test splits and folds.

Assignment is based on a hash of the id, so duplicates of a message never leak across splits or
folds, and the result is independent of row order and partitioning.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from labelflow.functions.labels import is_fully_labelled
from labelflow.sources.storage import checkpoint

log = logging.getLogger(__name__)

TRAINING_COLUMNS = ["id", "message", "label_values"]
TEST_PCT = 20
N_FOLDS = 10
SPLIT_SEED = 42
FOLD_SEED = 43


def is_usable() -> Column:
    return F.expr("message IS NOT NULL") & is_fully_labelled("label_values")


def usable_rows(clean_df: DataFrame) -> DataFrame:
    """Select the training columns from rows that have a message and are fully labelled."""
    return clean_df.filter(is_usable()).select(TRAINING_COLUMNS)


def filter_usable_rows(clean_df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the usable rows and return them with the dropped row count, which is also logged."""
    observation = Observation()
    observed_df = clean_df.observe(
        observation, F.count_if(~is_usable()).alias("dropped")
    )
    usable_df = checkpoint(usable_rows(observed_df))
    n_dropped = observation.get.get("dropped", 0)
    log.log(
        logging.WARNING if n_dropped else logging.INFO,
        "Dropped %d rows without a message or with unknown label values",
        n_dropped,
    )
    return usable_df, n_dropped


def _id_hash(seed: int, key: str = "id") -> str:
    return f"bigint(conv(left(md5(concat('{seed}:', {key})), 8), 16, 10))"


def with_split(
    df: DataFrame, test_pct: int = TEST_PCT, seed: int = SPLIT_SEED, key: str = "id"
) -> DataFrame:
    """Add ``side``: ``test`` for about ``test_pct`` percent of the ids and ``train`` for the rest."""
    return df.selectExpr(
        "*", f"if({_id_hash(seed, key)} % 100 < {test_pct}, 'test', 'train') AS side"
    )


def train_test_split(df: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    split_df = with_split(df, key=key)
    return split_df.filter("side = 'train'").drop("side"), split_df.filter(
        "side = 'test'"
    ).drop("side")


def with_fold(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add the zero-based cross-validation ``fold``."""
    return df.selectExpr("*", f"int({_id_hash(seed)} % {n_folds}) AS fold")
