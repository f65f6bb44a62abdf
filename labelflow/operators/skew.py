"""Join and top-k operators that handle data skew.

Adaptive query execution splits skewed partitions for some joins, but not for full outer joins or
when a downstream step relies on the join's partitioning. Salting has neither limitation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.functions.columns import with_pushdown_barrier, quoted
from labelflow.session import shuffle_partitions

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_ROWS_PER_SALT = 500
# Salt buckets hash to arbitrary partitions, so keep them small enough for several to fit in one.
SALTS_PER_SHARE = 8
MAX_BROADCAST_ROWS = 1_000_000
# The Bloom filter uses one 64-bit word per few keys, capped at a size that is safe to broadcast.
KEYS_PER_WORD, MAX_SIEVE_WORDS = 4, 2_000_000


def key_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one ``(_key, n_left, n_right)`` row per input row, to be summed by key."""
    return left.selectExpr(
        f"{quoted(key)} AS _key", "1L AS n_left", "0L AS n_right"
    ).union(right.selectExpr(quoted(key), "0L", "1L"))


def find_hot_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Find join keys larger than half an average shuffle partition, with a salt count for each side.

    A key can be hot by input rows or by output pairs. Each criterion selects at most twice as many
    keys as there are partitions, so the result is safe to broadcast. Only the join key columns are
    read.
    """
    max_hot_keys = 2 * shuffle_partitions(left.sparkSession)
    counts = (
        key_counts(left, right, key)
        .groupBy("_key")
        .agg(F.expr("sum(n_left) AS n_left"), F.expr("sum(n_right) AS n_right"))
        .selectExpr("*", "if(_key IS NULL, 0, double(n_left) * n_right) AS n_pairs")
    )
    thresholds = counts.selectExpr(
        f"(sum(n_left + n_right) / {max_hot_keys} AS rows, sum(n_pairs) / {max_hot_keys} AS pairs)"
    )
    rows_per_salt, pairs_per_salt = (
        f"greatest(share.{metric} / {SALTS_PER_SHARE}, {MIN_ROWS_PER_SALT})"
        for metric in ("rows", "pairs")
    )

    def build_salt_count_sql(side_count: str, other_count: str) -> str:
        """Size one side's salts for both input rows and output pairs, on a grid proportional to the two sides."""
        n_cells = f"n_pairs / {pairs_per_salt}"
        salts_for_pairs = f"least(sqrt({n_cells} * {side_count} / greatest({other_count}, 1)), {n_cells})"
        return f"ceil(greatest({side_count} / {rows_per_salt}, {salts_for_pairs}))"

    return (
        counts.filter(f"greatest(n_left, n_right, n_pairs) > {MIN_ROWS_PER_SALT}")
        .withColumn("share", with_pushdown_barrier(thresholds.scalar()))
        .filter("greatest(n_left, n_right) > share.rows OR n_pairs > share.pairs")
        .selectExpr(
            "_key",
            f"{build_salt_count_sql('n_left', 'n_right')} AS _across",
            f"{build_salt_count_sql('n_right', 'n_left')} AS _down",
        )
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: DataFrame | None = None,
    indicator: str | None = None,
    match_nulls: bool = False,
    has_repeats: bool = True,
) -> DataFrame:
    """Perform an inner or outer equi-join that distributes each hot key over a grid of salts.

    Left rows are replicated along one grid axis and right rows along the other, so each pair matches
    exactly once. Other keys are not replicated. ``hot_keys`` can be precomputed from cheaper tables
    with the same keys as the inputs. ``indicator`` names an output column set to ``both``, ``left``
    or ``right``. Overlapping non-key columns get the suffixes ``_x`` and ``_y``.

    Salts are derived from a row hash. With ``has_repeats``, the partition id is also hashed to spread
    duplicate rows. Unlike a random number it is stable across retries, but it blocks predicate pushdown.
    """
    broadcast_hot_keys = F.broadcast(
        find_hot_keys(left, right, key) if hot_keys is None else hot_keys
    )
    overlapping_columns = (set(left.columns) & set(right.columns)) - {key}
    left = left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_columns})
    right = right.withColumnsRenamed(
        {name: f"{name}_y" for name in overlapping_columns}
    )
    is_replicated = f"_across > 0 AND _down > 0 AND ({match_nulls} OR _key IS NOT NULL)"

    def add_salt(
        df: DataFrame, side: str, n_salts: str, replica_salts: str
    ) -> DataFrame:
        columns = [quoted(name) for name in df.columns]
        hash_inputs = [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
        if has_repeats:
            hash_inputs.append("spark_partition_id()")
        base_salt = f"pmod(hash({', '.join(hash_inputs)}), greatest({n_salts}, 1))"
        return (
            df.join(broadcast_hot_keys, F.expr(f"{quoted(key)} <=> _key"), "left")
            .selectExpr("*", f"{base_salt} AS _own")
            .selectExpr(
                *columns,
                f"({is_replicated}) IS TRUE AS _{side}_copied",
                f"explode(if({is_replicated}, {replica_salts}, array(_own))) AS _{side}_salt",
            )
            .withColumnRenamed(key, f"_{side}_key")
        )

    equality_op = "<=>" if match_nulls else "="
    joined = add_salt(
        left, "left", "_across", "sequence(_own, _across * _down - 1, _across)"
    ).join(
        add_salt(
            right,
            "right",
            "_down",
            "sequence(_own * _across, (_own + 1) * _across - 1)",
        ),
        F.expr(f"_left_key {equality_op} _right_key AND _left_salt = _right_salt"),
        how,
    )
    # A replicated row always matches in some grid cell, so drop its unmatched replicas from outer joins.
    joined = joined.filter(
        "_left_salt = _right_salt OR NOT coalesce(_left_copied, _right_copied)"
    )
    columns = [quoted(name) for name in left.columns + right.columns if name != key]
    if indicator:
        columns.append(
            "CASE WHEN _left_salt IS NULL THEN 'right' WHEN _right_salt IS NULL THEN 'left' "
            f"ELSE 'both' END AS {quoted(indicator)}"
        )
    return joined.selectExpr(
        f"coalesce(_left_key, _right_key) AS {quoted(key)}", *columns
    )


def attach(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Broadcast-join ``table`` if it has few rows, otherwise use a salted join. Assumes its rows are narrow."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, how)


def having_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df`` (a left semi join).

    A small key set is broadcast to avoid a shuffle. Otherwise each side is Bloom-filtered by the other's keys first.
    """
    keys = keys_df.select(key)
    n_keys = keys.count()
    if n_keys <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), key, "left_semi")
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    candidates = _apply_bloom_filter(rows, keys, key, n_words)
    return salted_join(
        candidates,
        _apply_bloom_filter(keys, candidates.select(key), key, n_words).distinct(),
        key,
    )


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, n_words: int
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter of ``keys`` (two bits in one word per key). May keep false positives."""
    key_hash = f"xxhash64(try_cast({quoted(key)} AS {dict(rows.dtypes)[key]}))"
    word_index = f"shiftrightunsigned({key_hash}, 12) % {n_words}"
    mask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND bit_count({mask} & ~_bits) < 1"),
        "left_semi",
    )


def top_per_group(
    rows: DataFrame, group_columns: list[str], order: list[Column | str], k: int | str
) -> DataFrame:
    """Return the top ``k`` rows of each group, where ``k`` is an integer or a column name.

    Rows are ranked within salt buckets first, so no single task sorts an entire group.
    """
    n_salts = shuffle_partitions(rows.sparkSession)
    salted = rows.selectExpr(
        "*", f"pmod(hash(hash(*), spark_partition_id()), {n_salts}) AS _slice"
    )
    for partition_columns in ([*group_columns, "_slice"], group_columns):
        rank = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        salted = salted.withColumn("_rank", rank).filter(f"_rank <= {k}")
    return salted.drop("_slice", "_rank")
