"""Train one random forest per label on sparse text features, fitting all labels together.

MLlib fits one label at a time and densifies each row, which inflates text data more than a hundredfold.
Here Spark does the bagging: each row gets a sample count for each tree, a shuffle groups each tree's
bootstrap sample, and a task fits that tree for all labels. Sample size is bounded, so task and model
sizes are bounded too, and the query plan is the same for any amount of data.
Multiple fits, such as all folds and candidates of a hyperparameter search, share a single shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.models.arrays import SparseRows, to_digit_matrix
from labelflow.models.forests import (
    TREE_GROUP_SCHEMA,
    Forests,
    tree_group_to_batch,
    resolve_min_split_rows,
)
from labelflow.models.trees import partition_features, grow
from labelflow.models.vectors import STORED_VECTORS, VectorSource
from labelflow.operators.labels import one_row_per_label
from labelflow.operators.vocabulary import Vocabulary
from labelflow.session import broadcast, task_slots
from labelflow.sources.storage import checkpoint

TASKS_PER_SLOT = 2


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters.

    ``min_split`` is the minimum number of rows needed to split a node or, if below 1, a fraction of the sample.
    ``max_samples`` caps the expected size of each tree's bootstrap sample, which otherwise equals the
    number of labelled rows.
    """

    n_trees: int = 100
    max_depth: int = 30
    min_split: float = 2
    seed: int = 42
    max_samples: int = 10_000

    def __post_init__(self):
        if min(self.n_trees, self.max_depth, self.min_split, self.max_samples) <= 0:
            raise ValueError(
                "n_trees, max_depth, min_split and max_samples must be positive"
            )


DEFAULT_FOREST = ForestParams()


@dataclass(frozen=True)
class Fit:
    """Specification of one model to fit on a shared dataset, excluding the ``held_out`` fold.

    When ``feature_nos`` and ``factors`` are set, rows contain term counts over a joint vocabulary. The arrays
    map each term to its feature index (-1 if unused) and IDF; the last element of each is for the verb flag.
    """

    n_features: int
    held_out: int = -1
    feature_nos: np.ndarray | None = None
    factors: np.ndarray | None = None

    @classmethod
    def within(
        cls,
        joint_vocabulary: Vocabulary,
        vocabulary: Vocabulary,
        use_idf: bool,
        held_out: int,
    ) -> "Fit":
        terms = set(vocabulary.terms)
        in_vocab = np.array([term in terms for term in joint_vocabulary.terms] + [True])
        factors = np.ones(len(in_vocab))
        if use_idf:
            factors[in_vocab] = [*vocabulary.idf, 1]
        return cls(
            len(terms) + 1,
            held_out,
            np.where(in_vocab, np.cumsum(in_vocab, dtype=np.int32) - 1, -1),
            factors,
        )

    def vectors(
        self, rows: pa.Table, source: VectorSource = STORED_VECTORS
    ) -> SparseRows:
        raw_vectors = source.read(*(rows[name] for name in source.columns))
        return (
            raw_vectors
            if self.feature_nos is None
            else raw_vectors.reweighted(self.feature_nos, self.factors)
        )


def describe_labels(df: DataFrame) -> tuple[list[list[int]], int]:
    """Return the distinct values of each label and the total row count."""
    label_stats = (
        one_row_per_label(df.groupBy("label_values").count())
        .groupBy("label_no")
        .agg(F.sort_array(F.collect_set("label_value")), F.sum("count"))
        .collect()
    )
    if not label_stats:
        raise ValueError("There are no labelled rows to learn from")
    return [values for _, values, _ in sorted(label_stats)], label_stats[0][2]


def bootstrap_sample(df: DataFrame, n_rows: int, params: ForestParams) -> DataFrame:
    """Return one copy of each row per ``tree`` that samples it, with a Poisson sample count in ``draws``.

    Sampling uses a hash of ``id`` and ``message``, so it is deterministic across repartitioning and retries.
    """
    rate = min(params.max_samples / n_rows, 1)
    poisson_cdf = np.cumsum(
        [math.exp(-rate) * rate**n / math.factorial(n) for n in range(12)]
    )
    draws_sql = " + ".join(f"int(chance >= {threshold}D)" for threshold in poisson_cdf)
    return (
        df.selectExpr(
            "* EXCEPT (id, message)",
            f"xxhash64({params.seed}, id, message) AS row_hash",
        )
        .selectExpr("*", f"explode(sequence(0, {params.n_trees - 1})) AS tree")
        .selectExpr(
            "* EXCEPT (row_hash)",
            f"shiftrightunsigned(xxhash64(row_hash, tree), 11) / {2**53}D AS chance",
        )
        .filter(f"chance >= {poisson_cdf[0]}D")
        .selectExpr("* EXCEPT (chance)", f"tinyint({draws_sql}) AS draws")
    )


def sample_tree_features(
    seed: int, tree_no: int, n_features: int
) -> tuple[int, np.ndarray]:
    """Return the random seed for a tree's nodes and the feature subsets they sample from."""
    rng = np.random.default_rng([seed, tree_no])
    return rng.integers(2**63), partition_features(rng, n_features)


def fit_tree_groups(
    df: DataFrame,
    fits: Sequence[Fit],
    classes: list[list[int]],
    n_rows: int,
    params: ForestParams,
    source: VectorSource = STORED_VECTORS,
) -> DataFrame:
    """Train the trees for all ``fits``, returning one row per ``fit`` and tree ``number``.

    ``df`` must contain ``id``, ``message``, ``fold``, ``label_values`` and the ``source`` columns.
    """
    spark = df.sparkSession
    fits_bc = broadcast(df.sparkSession, fits)
    class_index = np.array(
        [np.searchsorted(values, range(10)) for values in classes], np.uint8
    )
    min_split = resolve_min_split_rows(
        params.min_split, min(n_rows, params.max_samples)
    )

    def fit_tree(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_no = key[1].as_py()
        sample = pa.Table.from_batches(batches)
        for fit_no, fit in enumerate(fits_bc.value):
            train_rows = sample.filter(sample["fold"].to_numpy() != fit.held_out)
            targets = class_index[
                np.arange(len(classes)),
                to_digit_matrix(train_rows["label_values"], len(classes)),
            ]
            seed, feature_subsets = sample_tree_features(
                params.seed, tree_no, fit.n_features
            )
            draws = train_rows["draws"].to_numpy()
            tree_group = grow(
                fit.vectors(train_rows, source),
                targets,
                draws,
                feature_subsets,
                seed,
                params.max_depth,
                min_split,
            )
            yield tree_group_to_batch(tree_no, tree_group).append_column(
                "fit", pa.array([fit_no], pa.int32())
            )

    n_tasks = min(TASKS_PER_SLOT * task_slots(spark), params.n_trees)
    return (
        bootstrap_sample(
            df.select("id", "message", "fold", "label_values", *source.columns),
            n_rows,
            params,
        )
        .withColumn("task", F.col("tree") % n_tasks)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tree")
        .applyInArrow(fit_tree, f"{TREE_GROUP_SCHEMA}, fit int")
    )


def fit_forests(
    labelled_df: DataFrame,
    n_features: int,
    params: ForestParams = DEFAULT_FOREST,
    source: VectorSource = STORED_VECTORS,
) -> Forests:
    """Fit one forest per digit of ``label_values`` on the ``source`` vectors, whose weights must be positive.

    Trees split by Gini impurity, considering sqrt(n_features) features at each node. Each label's forest
    is independent of the other labels' values. The input is read twice, so persist it if it is expensive to compute.
    """
    train_df = labelled_df.selectExpr(
        "id", "message", "0 AS fold", "label_values", *source.columns
    )
    classes, n_rows = describe_labels(train_df)
    tree_groups = fit_tree_groups(
        train_df, [Fit(n_features)], classes, n_rows, params, source
    ).drop("fit")
    return Forests(checkpoint(tree_groups), classes, n_features, n_rows)
