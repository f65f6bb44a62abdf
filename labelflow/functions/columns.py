"""Expression helpers: identifier quoting, literals, lookups and predicate pushdown barriers."""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRIES_PER_BUCKET = 8


def quoted(name: str) -> str:
    """Quote and escape a column name for SQL. Safe for names derived from data."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so downstream filters read the resulting column instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression into the filter and
    any lambda that uses it. Exploding a single-element array prevents this without changing the rows.
    """
    return F.explode(F.array(value))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single JSON string that the optimiser parses once."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def build_hash_lookup(
    entries: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Build a constant-time lookup that works inside array lambdas; missing keys return null.

    Spark map lookups are linear scans, so the entries are bucketed into many small maps by
    CRC32, which gives the same result in Python and Spark.
    """
    buckets: list[dict[str, Any]] = [
        {} for _ in range(len(entries) // ENTRIES_PER_BUCKET + 1)
    ]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = array_literal(buckets, f"map<string, {value_type}>")
    return lambda key: F.get(bucket_maps, (F.crc32(key) % len(buckets)).cast("int"))[
        key
    ]
