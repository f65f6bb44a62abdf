import hashlib
import math
import random
import re
from itertools import compress

import pytest

from labelflow.llm import queries
from labelflow.llm.anchors import find_shared_passages
from labelflow.llm.corpus import select_keyed_text
from labelflow.llm.expressions import utf8_bytes
from labelflow.llm.substring_dedup import remove_repeats
from tests.llm.corpora import edge_case_rows, apply_random_edits, generate_text
from tests.support import to_multiset


def brute_force(rows, width):
    rows, min_doc_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_doc_id_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window.get(data[start : start + width], math.inf)
                < doc_id
            ):
                keep_mask[start : start + width] = bytes(width)
        yield doc_id, len(data), tuple(
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ), bytes(compress(data, keep_mask))


def run_substring_dedup(docs_df, width, **limits):
    rows = remove_repeats(docs_df, width, **limits).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 40_000, "shard_bytes": 3_000}])
def test_duplicates_edits_and_skewed_passage_match_brute_force(documents, limits):
    footer = generate_text("footer", 14)
    exact_width_text = "0123456789" * 5
    rows = [
        *edge_case_rows(),
        *(
            (i, f"{generate_text(i, 9)} {footer} {generate_text(-i, i % 5)}")
            for i in range(200)
        ),
        *(
            (300 + i, apply_random_edits(generate_text(i % 2, 300), i, i % 7))
            for i in range(25)
        ),
        (400, f"<{exact_width_text}>"),
        (401, exact_width_text),
        (402, exact_width_text[1:]),
        (403, "a" * 49 + "b" + "a" * 51),
    ]
    assert run_substring_dedup(documents(rows), 50, **limits) == to_multiset(
        brute_force(rows, 50)
    )


@pytest.mark.parametrize("width", [3, 13])
def test_dense_random_repeats_match_brute_force(documents, width):
    rng = random.Random(width)
    rows = [
        (rng.randrange(90), "".join(rng.choices("ab", k=rng.randrange(70))))
        for _ in range(120)
    ]
    assert run_substring_dedup(documents(rows), width, shard_bytes=500) == to_multiset(
        brute_force(rows, width)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(documents, rows):
    assert run_substring_dedup(documents(rows), 50) == to_multiset(
        brute_force(rows, 50)
    )


def test_both_passes_share_one_text_shuffle(spark, sample_dir):
    texts_df = select_keyed_text(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).withColumn("text", utf8_bytes("text"))
    passages_df = find_shared_passages(texts_df, 50, 1 << 20)
    passages_df.collect()
    final_plan = (
        passages_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange", final_plan)) == 3


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(sample_texts, 50)
    ]
    assert to_multiset(queries.repeated_substrings(spark, sample_dir)) == to_multiset(
        expected
    )
