"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewtally.llm import queries
from crewtally.llm.secret_scan import DEFAULT_RULES, Rule, scan_secrets
from crewtally.llm.trigram_index import (
    ANY_DOCUMENT,
    AllOf,
    build_index,
    search_index,
    build_trigram_query,
)
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_scan(doc_id, text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in matches)
    counts = (sum(rule_index == i for _, rule_index, _ in matches) for i in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_query_matches_reference_scan(spark, documents, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "apikey",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "İ",
    ]
    fragments += [
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "0123456789abcdef01234567",
        "short",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "token: token: abcdefgh", "é secret=abcdef " * 20_000]
    rows = [
        *enumerate(texts, -300),
        (None, "secret=abcdef"),
        (7, "token='zzzzzz'"),
        (7, None),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secrets(spark, str(tmp_path))
    assert_same_rows(result_df.collect(), [reference_scan(*row) for row in rows])
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert scan_secrets(documents([])).collect() == []


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in DEFAULT_RULES),
        "ab(cd|e)?f+gh",
        "(abc)*d[ex]f{2}",
        "abc|d.f",
    ],
)
@settings(max_examples=25, deadline=None, database=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|de", r"\p{L}abc", "[a[b]]cde"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == ANY_DOCUMENT


def test_index_returns_only_documents_with_all_required_trigrams(documents):
    docs_df = documents(
        [(1, "SECRET"), (2, "sec ecr cre ret"), (3, "secre"), (-70, "a token")]
    )
    index = build_index(docs_df)
    assert collect_sorted_tuples(
        search_index(index, {"q": build_trigram_query("secret|token")}), "doc_id"
    ) == [
        (-70,),
        (1,),
        (2,),
    ]
    result_df = scan_secrets(docs_df, [Rule("word", "(?i)secret")], index).filter(
        "size(spans) > 0"
    )
    assert collect_sorted_tuples(result_df) == [(1, [("word", 0, 6)])]


def count_shuffle_bytes(plan) -> int:
    """Return the total bytes shuffled by an executed physical plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return count_shuffle_bytes(
            plan.plan() if name.endswith("Stage") else plan.executedPlan()
        )
    node_bytes = plan.metrics().apply("dataSize").value() if name == "Exchange" else 0
    children = plan.children()
    return node_bytes + sum(
        count_shuffle_bytes(children.apply(n)) for n in range(children.size())
    )


def test_shuffles_only_candidate_texts(documents, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    filler = "plain words " * 500
    rows = [
        (n, filler + ("token=abcdef" if n % 50 == 0 else "f" * 24)) for n in range(500)
    ]
    result_df = scan_secrets(documents(rows))
    kinds = [span.kind for row in result_df.collect() for span in row.spans]
    assert (kinds.count("assign"), kinds.count("hex")) == (10, 490)
    assert (
        10 * len(filler)
        < count_shuffle_bytes(result_df._jdf.queryExecution().executedPlan())
        < 200_000
    )


def test_detects_github_tokens_url_credentials_and_private_keys(documents):
    text = f"ghp_{'Z' * 36} ftp://ann:pw@host.example -----BEGIN RSA PRIVATE KEY-----"
    spans = scan_secrets(documents([(1, text)])).first().spans
    assert [span.kind for span in spans] == ["github_token", "url_login", "private_key"]
