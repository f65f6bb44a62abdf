"""Comparing results with DuckDB and with plain Python."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(sql, data_dir):
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                database.read_parquet(str(path)).create_view(path.stem)
        return database.sql(sql).to_arrow_table()


def sql_rows(sql, data_dir):
    return list(zip(*run_sql(sql, data_dir).to_pydict().values()))


def assert_matches_sql(result, sql, data_dir):
    """Same columns, types and rows in any order; doubles may differ by rounding error."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    order = [(field.name, "ascending") for field in fields]
    for mine, theirs in zip(actual.sort_by(order), expected.sort_by(order)):
        if pa.types.is_floating(mine.type):
            np.testing.assert_allclose(
                mine.to_numpy(), theirs.to_numpy(), rtol=1e-9, atol=1e-12
            )
        else:
            assert mine.to_pylist() == theirs.to_pylist()


def to_multiset(rows):
    """A DataFrame or a list of rows as a multiset, with arrays as tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
    )


def collect_column(frame, name):
    return [row[0] for row in frame.select(name).collect()]


def executed_plan(frame):
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def final_plan(frame):
    """The physical plan as adaptive execution leaves it after running ``frame``."""
    frame.collect()
    return executed_plan(frame)


def make_synthetic_rows(n_rows=400):
    """Rows ``(id, message, label_values)`` in which single words decide the labels.

    "water" is in a fifth of the rows and sets the first label. "storm" and "quake" set the second
    to 1 and 2. The third is always 0.
    """
    rows = []
    for number in range(n_rows):
        water = int(number % 5 == 0)
        severity = number % 9 if number % 9 < 3 else 0
        words = ["report", "water" * water, ["", "storm", "quake"][severity]]
        rows.append((number, " ".join(filter(None, words)), f"{water}{severity}0"))
    return rows
