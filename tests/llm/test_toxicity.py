"""Tests for toxicity scoring. The abusive sentences and invented words are synthetic test data."""

import math
import random
import re
import string
import zlib
from itertools import islice, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewtally.llm import queries, toxicity
from crewtally.llm.abuse_evidence import LexiconEntry
from crewtally.llm.fuzzy_lexicon import FuzzyLexicon, Term
from crewtally.llm.toxicity import ToxicityModel, train_toxicity
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_words

LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(term: Term, word: str) -> int:
    row = list(range(len(word) + 1))
    for i, a in enumerate(term.text, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(word):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return min(row) if term.is_stem else row[-1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.builds(Term, st.text("ab", min_size=1, max_size=9), st.booleans()),
        max_size=6,
    ),
    st.lists(st.text("abc", max_size=12)),
)
def test_automaton_finds_closest_term(terms, words):
    automaton = FuzzyLexicon(terms)
    for word in words:
        distances = [(edit_distance(term, word), i) for i, term in enumerate(terms)]
        candidates = [
            (edits, i) for edits, i in distances if edits <= terms[i].max_edits
        ]
        assert automaton.match(word) == min(candidates, default=None)


def test_distinguishes_abuse_from_quotations_and_harmless_fuzzy_matches(
    spark, documents
):
    abusive = [
        "You idiot.",
        "what an IDIOOT",
        "you 1d10t",
        "such a stupd plan",
        "go away, m*ron",
    ]
    harmless = [
        'The note read "you idiot" and nothing else.',
        "He was fined for shouting “stupid moron” at a referee.",
        "> you idiot\nPlease be civil.",
        "come closer",
        "It's the boys' turn.",
    ]
    docs_df = documents(enumerate(abusive + harmless))
    model = train_toxicity(
        docs_df, spark.createDataFrame([(len(abusive) + 3, 0)], LABEL_SCHEMA)
    )
    assert sorted(row.text for row in model.without_toxic(docs_df).collect()) == sorted(
        harmless
    )


def find_quoted_positions(text: str) -> set[int]:
    """Return the offsets inside quotations, using a character-by-character scan."""
    positions, open_quotes = set(), {}
    for i, char in enumerate(text):
        prev_is_alnum = text[max(i - 1, 0) : i].isalnum()
        next_is_alnum = text[i + 1 : i + 2].isalnum()
        if char == '"' or (char == "'" and not (prev_is_alnum and next_is_alnum)):
            start = open_quotes.pop(char, None)
            if start is not None and (prev_is_alnum or not next_is_alnum):
                positions.update(range(start, i))
            elif next_is_alnum or not prev_is_alnum:
                open_quotes[char] = i
    return positions.union(
        *(range(*line.span()) for line in re.finditer("(?m)^>.*", text))
    )


def reference_score(model: ToxicityModel, text: str) -> tuple:
    words = list(re.finditer(r"\w+", text.lower()))
    quoted_positions = find_quoted_positions(text)
    hits = []
    for i, word in enumerate(words):
        distances = (
            (edit_distance(entry.term, word[0]), entry) for entry in model.lexicon
        )
        candidates = [
            (edits, entry)
            for edits, entry in distances
            if edits <= entry.term.max_edits
        ]
        if candidates and word[0] not in model.harmless:
            edits, entry = min(candidates, key=lambda match: match[0])
            context = {token[0] for token in words[max(i - 4, 0) : i + 5]}
            context_factor = (
                0.15
                if word.start() in quoted_positions
                else 1.5 if "you" in context else 1
            )
            weight = entry.misspelt_weight if edits else entry.weight
            score = weight * context_factor * (0.5 if "said" in context else 1)
            hits.append((score, edits > 0, word.start() in quoted_positions))
    scores, misspelt, in_quotes = zip((0, 0, 0), *hits, strict=True)
    features = [1, *map(math.log1p, (sum(scores), max(scores), len(words)))]
    logit = sum(
        coef * feature for coef, feature in zip(model.curve, features, strict=True)
    )
    return 1 / (1 + math.exp(-logit)), len(hits), sum(misspelt), sum(in_quotes)


def test_scores_and_hit_counts_match_reference_scorer(documents):
    lexicon = (
        LexiconEntry(Term("idiot"), 0.9, 0.6),
        LexiconEntry(Term("zlofti", is_stem=True), 0.7, 0.2),
    )
    model = ToxicityModel(lexicon, frozenset({"idiom"}), (-3.0, 4.0, 2.0, -0.1))
    fragments = [
        *"Idiot idiut idiom zloftiqq zlafti you said fine né 5".split(),
        *"\"\"''>\n,",
    ]
    rng = random.Random(0)
    texts = (
        "".join(rng.choices(fragments + [" "] * 12, k=size % 90)) for size in range(900)
    )
    rows = list(enumerate(texts))
    expected = [(doc_id, *reference_score(model, text)) for doc_id, text in rows]
    assert_same_rows(model.score(documents(rows)).collect(), expected)


@pytest.mark.parametrize("marks", ['""', "''", "“”", "‘’", ("« ", " »")])
def test_quote_detection_is_independent_of_length(documents, marks):
    (opening, closing), abusive, quoted = marks, [], []
    for size in (100, 1_000, 100_000):
        filler = "it's a fine day\nindeed " * (size // 23)
        quoted.append(
            f"It read {opening}{filler}you idiot, {filler}the end{closing} in ink."
        )
        abusive.append(
            f"{opening}{filler}end{closing} you idiot, see {opening}this{closing}"
        )
        abusive.append(
            f"A stray {opening}mark, {filler}you idiot, see {opening}this{closing}"
        )
        abusive.append(f"Never {opening}closed, {filler}you idiot")
    model = ToxicityModel((LexiconEntry(Term("idiot"), 0.9),))
    non_toxic_df = model.without_toxic(
        documents(enumerate(abusive + quoted)).coalesce(1)
    )
    assert [row.text for row in non_toxic_df.collect()] == quoted


def test_training_learns_all_supported_terms_or_raises_on_size_limit(
    spark, documents, monkeypatch
):
    terms = list(map("".join, islice(product(string.ascii_lowercase, repeat=3), 6_000)))
    docs_df = documents(
        enumerate(term + punctuation for term in terms for punctuation in ".!?")
    )
    labels_df = docs_df.selectExpr("doc_id", "1 AS toxic")
    model = train_toxicity(docs_df, labels_df, known_terms=[])
    assert {entry.term for entry in model.lexicon} == set(map(Term, terms))
    assert model.without_toxic(docs_df).isEmpty()

    monkeypatch.setattr(toxicity, "MAX_LIST_BYTES", 100_000)
    with pytest.raises(ValueError, match="too large"):
        train_toxicity(docs_df, labels_df)


def test_learns_long_stems_and_treats_conflicting_labels_as_toxic(spark, documents):
    stem = "zlofti" * 50
    docs_df = documents(enumerate(f"{stem}{letter}x" for letter in "abcdef"))
    labels_df = spark.createDataFrame(
        [(n, toxic) for n in range(6) for toxic in (0, 1, 0)], LABEL_SCHEMA
    )
    model = train_toxicity(docs_df, labels_df, known_terms=[])
    assert [entry.term for entry in model.lexicon] == [Term(stem, is_stem=True)]


def test_max_examples_limits_labels_by_id_only(documents):
    docs_df = documents((n, f"zlofti {'!' * n}") for n in range(50))
    labels_df = docs_df.selectExpr("doc_id", "1 AS toxic")
    model = train_toxicity(docs_df, labels_df, known_terms=[], max_examples=9)
    assert [(entry.term, entry.weight) for entry in model.lexicon] == [
        (Term("zlofti"), 0.9)
    ]
    assert model.score(docs_df).filter("score >= 0.5").count() == 50


def test_detects_unseen_forms_of_learned_stem(spark, documents):
    def make_text(seed, *extra_words):
        return " ".join([*make_random_words(seed, 40), *extra_words])

    rows = [
        (
            n,
            make_text(
                n, *(f"zlofti{suffix}" for suffix in make_random_words(-n - 500, 2))
            ),
        )
        for n in range(15)
    ]
    rows += [(n, make_text(n)) for n in range(15, 80)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 15)) for n in range(80)], LABEL_SCHEMA
    )
    model = train_toxicity(documents(rows), labels_df, known_terms=[])
    assert [entry.term for entry in model.lexicon] == [Term("zlofti", is_stem=True)]
    unseen_df = documents(
        [
            (1, make_text(100, "Zloftiqq!")),
            (2, make_text(101)),
            (3, make_text(102, "zlofxi " * 2)),
        ]
    )
    assert collect_sorted_tuples(model.without_toxic(unseen_df), "doc_id") == [(2,)]


def test_handles_edge_cases(spark, documents):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "idiot"),
        (7, "idiot"),
        (7, "idiot"),
        (7, "fine"),
    ]
    rows.append((8, " ".join(["fine"] * 200_000 + ["you stupid moron"])))
    labels_df = spark.createDataFrame(
        [(None, 1), (0, None), (1, 0), (3, 0), (3, 0), (99, 1)], LABEL_SCHEMA
    )
    scored_df = train_toxicity(documents(rows), labels_df).score(documents(rows))
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert collect_sorted_tuples(scored_df.filter("score >= 0.5"), "doc_id") == [
        (7,),
        (7,),
        (8,),
        (None,),
    ]
    assert (
        train_toxicity(documents([]), labels_df.limit(0)).score(documents([])).collect()
        == []
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.85), ("sf0.1", 0.97)])
def test_held_out_accuracy_and_f1_meet_thresholds(spark, data_dir, scale, least):
    input_dir = str(data_dir / scale)
    docs_df, labels_df = (
        queries.read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    # Some English samples are labelled toxic but contain none of the dataset's English insults.
    insult_pattern = (
        "clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless"
    )
    is_mislabelled = F.expr(
        f"toxic = 1 AND lang = 'en' AND NOT lower(text) RLIKE '{insult_pattern}'"
    )
    ground_truth_df = labels_df.join(docs_df, "doc_id").select(
        "doc_id", "toxic", is_mislabelled.alias("mislabelled")
    )
    rows = (
        queries.toxicity_scores(spark, input_dir)
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )

    held_out = [row for row in rows if row.held_out]
    assert sum(row.toxic == row.predicted for row in held_out) >= 0.98 * len(held_out)
    valid_rows = [row for row in held_out if not row.mislabelled]
    true_positives = sum(row.toxic * row.predicted for row in valid_rows)
    assert (
        2 * true_positives / sum(row.toxic + row.predicted for row in valid_rows)
        >= least
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.001"
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, str(input_dir), "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(input_dir / "documents.parquet")
    before, after = (
        collect_sorted_tuples(queries.toxicity_scores(spark, str(path)))
        for path in (input_dir, tmp_path)
    )
    assert before == after
