import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewtally.llm import decontamination, queries
from crewtally.llm.alignment import GAP, MATCH, MISMATCH, align
from crewtally.llm.decontamination import (
    score_contamination,
    find_leaks,
    remove_contaminated_documents,
)
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, replace_words, make_random_words

ITEM = make_random_words(100, 40)
OTHER_ITEM = make_random_words(101, 15)


@pytest.fixture
def benchmark_of(documents):
    return lambda rows: documents(rows).withColumnRenamed("doc_id", "item_id")


def embed_passage(seed, passage, before=50):
    return " ".join(
        [
            *make_random_words(seed, before),
            passage,
            *make_random_words(-seed - 1000, 50),
        ]
    )


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=20).map(np.array)] * 2)
def test_alignment_matches_full_smith_waterman(item, passage):
    score, start, end = align(item, passage)
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


def test_detects_exact_edited_and_partial_copies_but_not_incidental_overlap(
    documents, benchmark_of
):
    reworded = [
        *ITEM[:8],
        "put",
        "in",
        *ITEM[8:17],
        *ITEM[19:28],
        ITEM[29],
        ITEM[28],
        *ITEM[30:],
    ]
    docs = [
        (1, embed_passage(1, " ".join(ITEM))),
        (2, embed_passage(2, "“" + ",\n".join(ITEM).upper() + "”")),
        (3, embed_passage(3, replace_words(ITEM, range(3, 39, 4), "a"))),
        (4, embed_passage(4, " ".join(reworded))),
        (5, embed_passage(5, " ".join(ITEM[10:26]))),
        (6, embed_passage(6, " ".join(ITEM[10:16]))),
        (7, embed_passage(7, " ".join(sorted(ITEM)))),
        (8, embed_passage(8, " ".join(OTHER_ITEM), before=150_000)),
    ]
    items_df = benchmark_of([(0, " ".join(ITEM)), (1, " ".join(OTHER_ITEM))])
    assert_same_rows(
        find_leaks(documents(docs), items_df).collect(),
        [
            (1, 0, 1.0, 50, 90),
            (2, 0, 1.0, 50, 90),
            (3, 0, (62 - 9) / 80, 50, 90),
            (4, 0, (74 - 6) / 80, 50, 90),
            (5, 0, 0.4, 50, 66),
            (8, 1, 1.0, 150_000, 150_015),
        ],
    )


def test_reports_document_relative_offsets_of_first_match(documents, benchmark_of):
    item_text = " ".join(OTHER_ITEM)
    docs = [(n, embed_passage(n, item_text)) for n in range(1, 4)]
    docs += [
        (4, embed_passage(4, f"{item_text} {item_text}")),
        (5, embed_passage(5, f"{item_text} {embed_passage(6, item_text, 900)}")),
    ]
    leaks_df = find_leaks(documents(docs).coalesce(1), benchmark_of([(0, item_text)]))
    assert collect_sorted_tuples(leaks_df, "doc_id", "start", "end") == [
        (n, 50, 65) for n in range(1, 6)
    ]


def read_tokenized_texts(input_dir, table_name):
    columns = pq.read_table(input_dir / f"{table_name}.parquet").to_pydict()
    return [re.findall(r"[^\W_]+", text.lower()) for text in columns["text"]]


def find_leaks_by_alignment(docs, items):
    """Return all (doc_id, item_id) pairs whose alignment score meets the leak threshold."""
    hashed_docs = [np.array(list(map(hash, words))) for words in docs]
    leaks = set()
    for item_id, item in enumerate(items):
        min_matches = min(len(item), max(len(item) / 2, 8), 13)
        hashed_item = np.array(list(map(hash, item)))
        for doc_id, doc in enumerate(hashed_docs):
            if (
                np.isin(hashed_item, doc).sum() >= min_matches
                and align(hashed_item, doc).score >= MATCH * min_matches
            ):
                leaks.add((doc_id, item_id))
    return leaks


# Each edit maps (position, original word, alternative word, random number) to the output words.
EDITS = {
    "a fifth changed": lambda pos, word, other, rand: [other if rand < 0.2 else word],
    "two fifths changed": lambda pos, word, other, rand: [
        other if rand < 0.4 else word
    ],
    "every third changed": lambda pos, word, other, rand: [word if pos % 3 else other],
    "every second changed": lambda pos, word, other, rand: [word if pos % 2 else other],
    "every third dropped": lambda pos, word, other, rand: [word] if pos % 3 else [],
    "one put after every second": lambda pos, word, other, rand: [word, other][
        : 1 + pos % 2
    ],
    "two of four changed": lambda pos, word, other, rand: [
        word if pos % 4 < 2 else other
    ],
    "two of four dropped": lambda pos, word, other, rand: [word] if pos % 4 < 2 else [],
    "two put after every second": lambda pos, word, other, rand: [word]
    + pos % 2 * 2 * [other],
}


def test_recall_on_edited_copies_is_close_to_all_pairs_alignment(
    documents, benchmark_of, data_dir, record_property
):
    items, corpus = (
        read_tokenized_texts(data_dir / "sf0.01", name)
        for name in ("benchmark", "documents")
    )
    rng = random.Random(0)
    vocabulary = [word for words in corpus for word in words]
    docs, edit_types = [], []
    for edit_type, edit in EDITS.items():
        for start, item in enumerate(items * 3):
            indexed_words = enumerate(item, start)
            chunks = [
                edit(*entry, rng.choice(vocabulary), rng.random())
                for entry in indexed_words
            ]
            filler = rng.choices(vocabulary, k=100)
            docs.append(
                [
                    *filler[:start],
                    *(w for chunk in chunks for w in chunk),
                    *filler[start:],
                ]
            )
            edit_types.append(edit_type)

    tables = (enumerate(map(" ".join, texts)) for texts in (docs, items))
    leaks_df = find_leaks(documents(next(tables)), benchmark_of(next(tables)))
    actual = set(collect_sorted_tuples(leaks_df, "doc_id", "item_id"))
    expected = find_leaks_by_alignment(docs, items)
    assert actual <= expected
    for edit_type in EDITS:
        expected_for_edit = {
            pair for pair in expected if edit_types[pair[0]] == edit_type
        }
        record_property(
            edit_type, f"{len(expected_for_edit & actual)} of {len(expected_for_edit)}"
        )
        assert (
            len(expected_for_edit & actual) >= 0.95 * len(expected_for_edit) > 0
        ), edit_type


def test_query_matches_all_pairs_alignment(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    leaks = find_leaks_by_alignment(
        read_tokenized_texts(input_dir, "documents"),
        read_tokenized_texts(input_dir, "benchmark"),
    )
    flagged_df = queries.benchmark_contamination(spark, str(input_dir)).filter(
        "contaminated"
    )
    assert (
        {row.doc_id for row in flagged_df.collect()}
        == {doc_id for doc_id, _ in leaks}
        != set()
    )


def test_million_unmatched_seeds_extract_almost_no_candidate_text(
    documents, benchmark_of, monkeypatch
):
    rng = random.Random(0)
    vocabulary = make_random_words(0, 5_000)
    materialized = {}

    def make_text_rows(count, n_words):
        return enumerate(
            " ".join(rng.choices(vocabulary, k=n_words)) for _ in range(count)
        )

    def materialize_spy(df, materialize=decontamination.materialize_as_table):
        materialized[df.columns[-1]] = table_df = materialize(df)
        return table_df

    monkeypatch.setattr(decontamination, "materialize_as_table", materialize_spy)
    assert find_leaks(
        documents(make_text_rows(400, 500)), benchmark_of(make_text_rows(10_000, 40))
    ).isEmpty()
    assert materialized["is_decisive"].count() > 1_000_000
    assert "zone" in materialized["words"].columns
    assert (
        sum(len(row.words) for row in materialized["words"].collect())
        < 0.01 * 400 * 500
    )


def test_retains_seeds_for_item_present_in_every_document(documents, benchmark_of):
    docs_df = documents((n, " ".join(ITEM)) for n in range(300))
    assert find_leaks(docs_df, benchmark_of([(0, " ".join(ITEM))])).count() == 300


@pytest.mark.parametrize("count", [9, 200])
def test_shared_passage_matches_every_item_containing_it(
    documents, benchmark_of, count
):
    context = " ".join(ITEM)
    questions = [make_random_words(200 + n, 10) for n in range(count)]
    items = [
        (n, " ".join([context, *question])) for n, question in enumerate(questions)
    ]
    # Include every question's words in the corpus, but out of order.
    sorted_question_text = " ".join(
        sorted(word for question in questions for word in question)
    )
    docs = [
        (1, embed_passage(1, context)),
        (2, embed_passage(2, items[0][1])),
        (3, embed_passage(3, " ".join(ITEM[:12]))),
        (4, embed_passage(4, sorted_question_text, before=5_000)),
    ]
    expected = [(1, n, 0.8) for n in range(count)]
    expected += [(2, 0, 1.0), *((2, n, 0.8) for n in range(1, count))]
    leaks_df = find_leaks(documents(docs), benchmark_of(items))
    assert_same_rows(
        collect_sorted_tuples(leaks_df, "doc_id", "item_id", "similarity"), expected
    )
    clean_df = remove_contaminated_documents(documents(docs), benchmark_of(items))
    assert_same_rows(collect_sorted_tuples(clean_df, "doc_id"), [(3,), (4,)])


def test_detects_all_verbatim_leaks_regardless_of_word_frequency(
    documents, benchmark_of
):
    items, docs, expected = [], [], []
    for item_id, (size, min_matches) in enumerate([(40, 13), (19, 10), (15, 8)]):
        words = make_random_words(500 + item_id, size)
        items.append((item_id, " ".join(words)))
        # Make every word except the first frequent, so the rarest n-grams are at the start.
        frequent_words = [
            word for pos, word in enumerate(words) for _ in range(300 + pos) if pos
        ]
        docs.append((len(docs), " ".join(frequent_words)))
        for start in range(size - min_matches + 1):
            expected.append((len(docs), item_id, min_matches / size))
            docs.append((len(docs), " ".join(words[start : start + min_matches])))
            docs.append((len(docs), " ".join(words[start : start + min_matches - 1])))
    leaks_df = find_leaks(documents(docs), benchmark_of(items))
    assert_same_rows(
        collect_sorted_tuples(leaks_df, "doc_id", "item_id", "similarity"), expected
    )


def test_counts_duplicate_documents_and_items_without_join_explosion(spark):
    text_col = F.lit(" ".join(OTHER_ITEM)).alias("text")
    docs_df = spark.range(5_000).select(F.col("id").alias("doc_id"), text_col)
    items_df = spark.range(100_000).select(F.col("id").alias("item_id"), text_col)
    assert collect_sorted_tuples(
        score_contamination(docs_df, items_df).groupBy("n_items").count()
    ) == [(100_000, 5_000)]


def test_detects_long_and_short_items_in_same_document(documents, benchmark_of):
    long_words = make_random_words(102, 900)
    short_text = " ".join(OTHER_ITEM)
    edited_text = replace_words(long_words, range(2, 895, 3), "a")
    docs_df = documents(
        [
            (1, f"{short_text} {edited_text} {short_text}"),
            (2, embed_passage(2, short_text)),
            (3, embed_passage(3, "")),
        ]
    )
    items_df = benchmark_of([(0, " ".join(long_words)), (1, short_text)])
    expected = [
        (1, 0, (2 * 602 - 298) / 1800, 15, 915),
        (1, 1, 1.0, 0, 15),
        (2, 1, 1.0, 50, 65),
    ]
    assert_same_rows(find_leaks(docs_df, items_df).collect(), expected)
    assert collect_sorted_tuples(
        remove_contaminated_documents(docs_df, items_df), "doc_id"
    ) == [(3,)]


def test_handles_edge_case_rows_and_empty_inputs(documents, benchmark_of):
    text = " ".join(ITEM)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (10, text),
        (10, text),
        (10, "clean"),
    ]
    items_df = benchmark_of(
        [(0, text), (0, text), (None, text), (1, None), (2, ""), (3, "one")]
    )
    clean_rows = [
        (doc_id, False, 0, 0.0) for doc_id in [*range(len(EDGE_CASE_TEXTS)), None]
    ]
    actual = score_contamination(documents(docs), items_df).collect()
    assert_same_rows(actual, clean_rows + [(10, True, 2, 1.0)] * 3)
    assert score_contamination(documents([]), items_df).collect() == []
    assert collect_sorted_tuples(
        score_contamination(documents([(1, text)]), benchmark_of([]))
    ) == [(1, False, 0, 0.0)]
