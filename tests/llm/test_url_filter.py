import re
from fnmatch import fnmatchcase
from itertools import product

import pytest

from labelflow.llm import queries, queries_sql
from labelflow.llm.url_filter import (
    RULE_SCHEMA,
    compile_rules,
    index_rules,
    apply_url_rules,
)
from tests.support import assert_matches_sql, to_multiset

RULES = [
    *queries.URL_RULES,
    ("Example.org", None, "block"),
    ("example.org", "/e", "allow"),
    ("ads*.org", "/*/a+b", "block"),
    ("*", "/*.x", "block"),
    ("example.net", "/tie", "allow"),
    ("example.net", "/tie", "block"),
    (None, "/", "block"),
]
# Synthetic URLs for testing.
HOSTS = [
    "com",
    "WWW.Example.com",
    "a.b.example.com",
    "badexample.com",
    "example.com.net",
    "example.com:80",
    "É.net",
]
HOSTS += [
    "example.org",
    "example.organic",
    "ads7.org",
    "example.net",
    "",
    ".com",
    "x\n.com",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/1?a=/es/",
    "/EN/",
    "/es/#/en/",
    "?/en/",
    "/x/fr/",
    "/1/2/a+b",
]
URL_SUFFIXES += ["/f.xml", "/tie", "/a://b.com/"]
URLS = [None, "", "example.com/en/", "http://a.net/fr/" + "x/" * 20_000]
URLS += [f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]


def brute_force(url):
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = host.encode().lower().decode(), slash + rest
    rules = [
        (rule_host.lower(), prefix or "", verdict)
        for rule_host, prefix, verdict in RULES
        if rule_host
    ]
    matching_rules = [
        (len(rule_host + prefix), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if fnmatchcase(f".{host}", f"*.{rule_host}") and fnmatchcase(path, f"{prefix}*")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, "extra", host, path, rule, verdict


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_indexed_rules_match_brute_force(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("labelflow.llm.corpus.MAX_BROADCAST_BYTES", broadcast_bytes)
    pages_df = table(
        "url string, address string, rule string",
        [(url, "extra", "old") for url in URLS * 2],
    )
    assert to_multiset(
        apply_url_rules(pages_df, table(RULE_SCHEMA, RULES * 2))
    ) == to_multiset(map(brute_force, URLS * 2))


def test_rules_are_indexed_by_rarest_complete_token(table):
    rules = [
        ("example.com", "/en/", "block"),
        ("example.com", "/en", "block"),
        ("*", "/", "block"),
    ]
    tokens_df = table(
        "token string",
        [(token,) for token in [""] * 4 + ["com"] * 3 + ["example"] * 2 + ["en"]],
    )
    index_df = index_rules(compile_rules(table(RULE_SCHEMA, rules)), tokens_df)
    assert dict(index_df.select("rule", "token").collect()) == {
        "example.com/en/": "en",
        "example.com/en": "example",
        "*/": "",
    }


def test_accepts_empty_inputs_and_rejects_malformed_rules(table):
    pages_df = table("url string", [("http://a.com/",)])
    assert apply_url_rules(pages_df.limit(0), table(RULE_SCHEMA, RULES)).collect() == []
    assert (
        apply_url_rules(pages_df, table(RULE_SCHEMA, []), default="block")
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(Exception, match="must allow or block"):
        apply_url_rules(pages_df, table(RULE_SCHEMA, [("com", "/", "deny")]))


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), queries_sql.URL_VERDICTS, sample_dir
    )
