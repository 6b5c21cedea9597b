import random

import numpy as np
import pytest

from crewtally.llm import queries, sql, substring_dedup
from crewtally.llm.substring_dedup import dedup_substrings
from crewtally.llm.window_exchange import Exchange, Windows
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, assert_agrees_with_sql, make_random_words


def brute_force(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        duplicate_starts = (
            s for s in starts if first_doc_ids[tuple(words[s : s + window])] < doc_id
        )
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def summary(result_df):
    return [
        (r.doc_id, r.n_words, r.n_removed, r.text.encode().split())
        for r in result_df.collect()
    ]


@pytest.mark.parametrize(
    ("window", "first_window", "fan_out"),
    [(13, 4, 99), (13, 1, 99), (8, 2, 99), (3, 4, 99), (13, 4, 6), (9, 5, 3)],
)
def test_deduplication_matches_brute_force(documents, window, first_window, fan_out):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("aAb", [8, 1, 3], k=rng.randrange(60))) for _ in range(150)
    ]
    rows = list(enumerate(texts, -20))
    result_df = dedup_substrings(documents(rows), window, first_window, 500, fan_out)
    assert_same_rows(summary(result_df), brute_force(rows, window))


def test_deduplicates_common_passage_across_many_small_blocks(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MAX_TASKS", 8)
    passage = make_random_words(0, 20)
    rows = [
        (n, " ".join([*make_random_words(n, 5), *passage[n % 9 :], f"end{n}"]))
        for n in range(1, 300)
    ]
    result_df = dedup_substrings(documents(rows), block_bytes=50)
    assert_same_rows(summary(result_df), brute_force(rows, 13))


@pytest.mark.parametrize("blocks", [200, 8192, 8193, 1 << 25, 1 << 30])
def test_block_fan_out_is_bounded_regardless_of_corpus_size(blocks):
    exchange = Exchange.between(blocks, max_fan_out=8192, tasks=1)
    rng = np.random.default_rng(0)
    routes, fingerprints = (
        rng.integers(n, size=300_000) for n in (exchange.stations, 1 << 32)
    )
    windows = Windows(
        exchange, routes, fingerprints.astype(np.uint32), np.zeros(len(routes))
    )
    destinations = windows.questions(sender=blocks - 1)["station"].to_numpy()
    assert blocks <= exchange.stations < 1.1 * blocks
    assert len(set(destinations)) == len(destinations) <= 8192
    assert 0 <= destinations.min() <= destinations.max() < exchange.stations


def test_duplicate_rows_do_not_create_oversized_blocks(documents, monkeypatch):
    def sort_with_size_check(block, original_sort=substring_dedup._sorted):
        assert sum(block["copies"].to_pylist()) < 200
        return original_sort(block)

    monkeypatch.setattr(substring_dedup, "_sorted", sort_with_size_check)
    text = " ".join(make_random_words(3, 20))
    rows = [(1, f"{text} one"), *[(2, text)] * 700, *[(None, text)] * 300, (3, text)]
    result_df = dedup_substrings(documents(rows), block_bytes=8_000)
    assert_same_rows(summary(result_df), brute_force(rows, 13))


def test_handles_edge_cases(documents):
    long_text = " ".join(make_random_words(1, 100_000))
    passage = " ".join(make_random_words(2, 13))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, f"x {long_text}"),
        (None, long_text[:900]),
    ]
    rows += [(22, passage), (22, passage), (23, f"{passage} y {passage}")]
    assert_same_rows(summary(dedup_substrings(documents(rows))), brute_force(rows, 13))
    assert dedup_substrings(documents([])).collect() == []
    assert summary(dedup_substrings(documents([(1, None)]))) == [(1, 0, 0, [])]


def test_preserves_remaining_whitespace_and_reports_removed_spans(documents):
    docs_df = documents([(1, "a b c"), (2, "x\n\na\tb  c y\tz a b c")])
    deduped_row = dedup_substrings(docs_df, window=3).filter("doc_id = 2").first()
    assert deduped_row.text == "x\n\ny\tz "
    assert list(map(tuple, deduped_row.removed_spans)) == [(1, 4), (6, 9)]


def test_query_matches_sql_and_scans_input_once(spark, data_dir):
    result_df = queries.repeated_passages(spark, str(data_dir / "sf0.001"))
    assert_agrees_with_sql(
        result_df, sql.REPEATED_PASSAGES, data_dir / "sf0.001", "documents"
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
