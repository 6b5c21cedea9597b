import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from crewtally.llm import gram_table, queries
from crewtally.llm.gram_table import NgramTable, iter_ngram_batches
from crewtally.llm.importance import (
    HashedNgramFeatures,
    select_sampled_documents,
    importance_sample,
)
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_words


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def extract_ngrams(text: str | None, max_n: int) -> list[bytes]:
    words = tokenize(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [" ".join(ngram).encode() for ngram in ngrams]


def brute_force(
    rows, target, percent=25, min_words=20, seed=7, max_n=2, n_buckets=10_000
):
    def hash_to_buckets(text):
        return [zlib.crc32(ngram) % n_buckets for ngram in extract_ngrams(text, max_n)]

    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_to_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_to_buckets(text)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    ratios = {
        b: (target_counts[b] + 1)
        * source_total
        / ((source_counts[b] + 1) * target_total)
        for b in source_counts
    }
    log_ratios = {b: math.floor(1000 * math.log(ratio)) for b, ratio in ratios.items()}
    result, eligible = [], []
    for doc_id, text in rows:
        doc_buckets = hash_to_buckets(text)
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        id_hash = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        result.append(
            [doc_id, len(doc_buckets), weight, None if doc_id is None else score, None]
        )
        if doc_id is not None and len(tokenize(text)) >= min_words:
            eligible.append(result[-1])
    eligible.sort(key=lambda row: (-row[3], row[0], row[1]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return result


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=2)), st.sampled_from([xxhash.xxh64_intdigest, len]))
def test_ngram_table_handles_hash_collisions(ngrams, hash_fn):
    table = NgramTable(ngrams, 7, hash_fn)
    slots = table.slots.tolist()
    assert (
        len(set(slots)) == len(set(ngrams)) == len(set(zip(slots, ngrams, strict=True)))
    )
    assert table.counts[slots].tolist() == list(map(ngrams.count, ngrams))
    assert table.buckets[slots].tolist() == [zlib.crc32(ngram) % 7 for ngram in ngrams]
    assert table.counts.sum() == len(ngrams)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB1É_ ,\n") | st.text()), st.integers(1, 4))
def test_chunking_and_batching_preserve_ngrams_and_document_boundaries(texts, max_n):
    actual = [[] for _ in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(gram_table, "_STRETCH", re.compile(rb".{1,3}[^ ]*"))
        patch.setattr(gram_table, "BATCH_GRAMS", 5)
        for batch in iter_ngram_batches((text.encode() for text in texts), max_n):
            for row_index, ngram in zip(
                batch.rows.repeat(batch.n_grams), batch.grams, strict=True
            ):
                actual[row_index].append(ngram)
    assert list(map(sorted, actual)) == [
        sorted(extract_ngrams(text, max_n)) for text in texts
    ]


def test_query_matches_brute_force(spark, data_dir):
    docs, items = (
        pq.read_table(data_dir / f"sf0.01/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    result_df = queries.benchmark_like_sample(spark, str(data_dir / "sf0.01"))
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    rows = list(zip(docs["doc_id"], docs["text"], strict=True))
    assert_same_rows(result_df.collect(), brute_force(rows, items["text"]))


@pytest.mark.usefixtures("many_partitions")
def test_tied_scores_rank_by_id_across_partitions(documents):
    rows = [(n, "One and the same text") for n in range(-1_500, 1_500)]
    result_df = importance_sample(
        documents(rows), documents(rows[:1]), 90, 5, 1, HashedNgramFeatures(3, 11)
    )
    assert_same_rows(
        result_df.collect(), brute_force(rows, [rows[0][1]], 90, 5, 1, 3, 11)
    )


def test_handles_edge_case_rows_and_empty_inputs(documents):
    text = " ".join(make_random_words(1, 20))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (10, text),
        (10, text),
        (10, text + " more"),
    ]
    rows += [
        (11, " ".join(make_random_words(1, 19))),
        (12, ", ".join(make_random_words(2, 40_000))),
        (13, "x" * 200_000),
    ]
    for target in ([], EDGE_CASE_TEXTS):
        result_df = importance_sample(
            documents(rows), documents(enumerate(target)), percent=75
        )
        assert_same_rows(result_df.collect(), brute_force(rows, target, percent=75))
    assert importance_sample(documents([]), documents(rows)).collect() == []


def test_sample_is_biased_towards_target_distribution(documents):
    target_text, other_text = (" ".join(make_random_words(seed, 30)) for seed in (1, 2))
    docs_df = documents(
        (n, target_text if n % 4 == 0 else other_text) for n in range(400)
    )
    sampled_df = select_sampled_documents(
        docs_df, importance_sample(docs_df, documents([(0, target_text)] * 100))
    )
    assert sampled_df.columns == docs_df.columns
    counts = dict(collect_sorted_tuples(sampled_df.groupBy("text").count()))
    assert counts[target_text] >= 85
    assert sum(counts.values()) == 100
