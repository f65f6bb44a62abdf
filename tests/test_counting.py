from labelflow.functions import labels
from labelflow.operators import vocabulary
from tests.support import to_multiset


def test_partial_aggregation_merges_batches_within_byte_limit(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "200"})
    docs_df = spark.range(0, 200, 1, 1).selectExpr(
        "array('a', string(id % 2)) AS tokens"
    )
    expected = to_multiset(
        [("a", 200, 200), *((term, 100, 100) for term in ("0", "1", "a 0", "a 1"))]
    )
    assert to_multiset(vocabulary._partial_statistics(docs_df, 2, [])) == expected
    monkeypatch.setattr(vocabulary, "BYTES_PER_COUNT", 500)
    assert vocabulary._partial_statistics(docs_df, 2, []).count() > len(expected)
    assert to_multiset(vocabulary.term_statistics(docs_df)) == expected


def test_decode_extracts_trailing_digit_of_each_packed_label(table):
    expected = {
        None: "???",
        "": "???",
        ";1;": "?1?",
        "a-1;b-😀;c-22;d-3": "1?2",
        "a-1\n;b-٣;7": "??7",
        "é0;1 ": "0??",
    }
    df = table("packed string", [[packed] for packed in expected])
    assert dict(df.select("packed", labels.decode("packed", 3)).collect()) == expected
