import re

import pytest

from labelflow.llm import queries, queries_sql
from labelflow.llm.decontamination import (
    WORD,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import assert_matches_sql, to_multiset

QUESTION = generate_text("question", 25)
ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[12:])),
    (3, "Red, green; BLUE!"),
    (4, "blue"),
    (5, None),
    (6, "?!"),
    (None, "no name"),
    (7, " ".join(generate_text("long", 25_000).split()[-10:])),
]
ROWS = [
    *edge_case_rows(),
    (1, f"Intro: {QUESTION.replace('k', 'K').replace(' ', ', ')}. Outro"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:18])),
    (4, " ".join(QUESTION.split()[1:11]) + " gap " + " ".join(QUESTION.split()[:10])),
    (5, "red green blue blue bluer red green"),
    (5, "red green blue blue bluer red green"),
    (6, "blue"),
    (None, "it has no_name"),
]


def brute_force(rows, items):
    def tokenize(text):
        return tuple(re.findall(WORD.encode(), (text or "").encode().lower()))

    ngrams = {
        (item_id, tokenize(text)[i : i + 10])
        for item_id, text in items
        for i in range(max(len(tokenize(text)) - 9, 1))
    }
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for item_id, ngram in ngrams:
            for i in range(len(words) if ngram else 0):
                if words[i : i + len(ngram)] == ngram:
                    hit_positions.update(range(i, i + len(ngram)))
                    item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, item_ids - {None}))
        ), bool(hit_positions)


@pytest.fixture(scope="module")
def benchmark(table):
    return table("item_id bigint, text string", ITEMS)


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 100, "phrase_block_bytes": 2_500}]
)
def test_find_contamination_matches_brute_force(documents, benchmark, limits):
    rows = find_contamination(documents(ROWS), benchmark, **limits).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force(ROWS, ITEMS))
    assert [list(map(tuple, row.word_spans)) for row in rows if row.doc_id == 4] == [
        [(0, 10), (11, 21)]
    ]
    assert [list(map(tuple, row.byte_spans)) for row in rows if row.doc_id == 5] == [
        [(0, 20)]
    ] * 2


def test_removes_contaminated_documents_or_spans(documents, benchmark):
    docs = documents(ROWS)
    clean_rows = [
        row
        for row, finding in zip(ROWS, brute_force(ROWS, ITEMS), strict=True)
        if not finding[-1]
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)
    trimmed_rows = [
        (1, "Intro: Outro"),
        (4, "gap "),
        (5, "bluer red green"),
        (6, ""),
        (None, "it has "),
    ]
    assert to_multiset(remove_contaminated_spans(docs, benchmark)) >= to_multiset(
        clean_rows + trimmed_rows
    )


def test_handles_empty_documents_or_benchmark(documents, benchmark):
    assert find_contamination(documents([]), benchmark).collect() == []
    unmatched_df = find_contamination(
        documents([(1, "blue"), (2, None)]), benchmark.limit(0)
    )
    assert to_multiset(
        unmatched_df.select("doc_id", "n_words", "n_hit")
    ) == to_multiset([(1, 1, 0), (2, 0, 0)])


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_dir),
        queries_sql.BENCHMARK_OVERLAP,
        sample_dir,
    )
