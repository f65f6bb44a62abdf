"""Look up each element of an array column in a key-value table of any size."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import build_hash_lookup
from labelflow.operators.skew import salted_join
from labelflow.sources.storage import checkpoint

HEAD_ENTRIES = 50_000
MAX_BROADCAST_ENTRY_BYTES = 1024


class Lookup:
    """A lookup table of unique string keys, their values and optional usage counts.

    The most frequent entries (the head) are broadcast to every task. The rest (the tail) are joined
    only to keys missing from the head. Frequent keys are therefore never shuffled, and cost grows
    gradually with table size. A table with no tail needs no shuffle and supports streaming input.
    """

    def __init__(self, table: DataFrame, head_entries: int = HEAD_ENTRIES):
        with_counts = (
            table if len(table.columns) > 2 else table.withColumn("_uses", F.lit(0))
        )
        self._table = with_counts.toDF("_word", "_value", "_uses")
        self._head_entries = head_entries
        self._value_type = self._table.schema["_value"].dataType.simpleString()

    @cached_property
    def _leading(self) -> list[dict]:
        """The head entries, ending with a ``None`` sentinel if the table has a tail."""
        entry = F.struct("_word", "_value")
        small_entry = F.when(
            F.octet_length(F.to_json(entry)) <= MAX_BROADCAST_ENTRY_BYTES, entry
        ).alias("entry")
        ranked = self._table.select(small_entry, "_uses").orderBy(
            F.isnull("entry"), F.desc("_uses"), "entry._word"
        )
        entries = ranked.limit(self._head_entries + 1).toArrow()["entry"].to_pylist()
        return entries if len(entries) <= self._head_entries else [*entries[:-1], None]

    @cached_property
    def head(self) -> dict:
        return {entry["_word"]: entry["_value"] for entry in self._leading if entry}

    @cached_property
    def _in_head(self) -> Callable[[Column], Column]:
        return build_hash_lookup(self.head, self._value_type)

    def with_tail(self, df: DataFrame, keys: Column | str) -> DataFrame:
        """Add ``_tail``: a map of the tail entries matching the ``keys`` array, or null if none match."""
        if all(self._leading):
            return df.withColumn(
                "_tail", F.lit(None).cast(f"map<string, {self._value_type}>")
            )
        is_in_head = build_hash_lookup(dict.fromkeys(self.head, True), "boolean")
        missing_keys = F.array_distinct(
            F.filter(keys, lambda key: is_in_head(key).isNull())
        )
        with_row_ids = checkpoint(
            df.withColumns(
                {"_row": F.monotonically_increasing_id(), "_lacking": missing_keys}
            )
        )
        exploded_keys = with_row_ids.selectExpr("_row", "explode(_lacking) AS _word")
        tail_matches = (
            salted_join(exploded_keys, self._table, "_word", has_repeats=False)
            .groupBy("_row")
            .agg(F.expr("map_from_entries(collect_list((_word, _value))) AS _tail"))
        )
        return (
            with_row_ids.drop("_lacking")
            .join(tail_matches, "_row", "left")
            .drop("_row")
        )

    def apply(
        self, df: DataFrame, keys: Column | str, output: str, keep_unknown: bool = False
    ) -> DataFrame:
        """Look up each element of the ``keys`` array and write the values to the ``output`` column.

        Unknown keys map to null, or pass through unchanged if ``keep_unknown`` is set.
        """

        def lookup_value(key: Column) -> Column:
            return F.coalesce(
                self._in_head(key),
                F.col("_tail")[key],
                key if keep_unknown else F.lit(None),
            )

        return (
            self.with_tail(df, keys)
            .withColumn(output, F.transform(keys, lookup_value))
            .drop("_tail")
        )
