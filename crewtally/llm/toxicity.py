"""Lexicon-based toxicity scoring that accounts for misspellings and quoted text.

Training uses labelled documents to learn abusive terms and stems, plus an allowlist of similar but
harmless words. Levenshtein automata over the lexicon's trie then find the hits in a text
(:mod:`crewtally.llm.fuzzy_lexicon`), each hit is scored by its context
(:mod:`crewtally.llm.abuse_evidence`), and logistic regression converts the scores to a probability.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.llm.abuse_evidence import (
    EVIDENCE_SCHEMA,
    LexiconEntry,
    EvidenceFinder,
    tokenize_and_normalize,
)
from crewtally.llm.fuzzy_lexicon import FuzzyLexicon, Term
from crewtally.llm.support.batches import batch_udf, document_text
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize_as_table

# Common English insults that seed the lexicon, unless the labels contradict them.
COMMON_INSULTS = tuple(
    "asshole bastard cretin dumbass idiot imbecile loser moron scum scumbag stupid".split()
)

#: The model is sent to every executor, so training fails if any of its word lists exceeds this.
MAX_LIST_BYTES = 128 << 20
_ENTRY_OVERHEAD = 64

# Stems of these lengths are always generated; longer ones only if they could be selected.
_COMMON_STEM_LENGTHS = range(3, 12)
# The toxic occurrences cancelled by each clean one, and the net count that a candidate needs.
_CLEAN_USE_COST, _MIN_STRENGTH = 3, 3
# Minimum total vote share a term must receive, where each toxic example has one vote.
_MIN_CREDIT = 0.75
# Maximum weight of a misspelt hit relative to an exact match.
_MISSPELLING_FACTOR = 0.9

_FEATURES = ("evidence", "strongest", "n_words")
# Coefficients used without labels: a single unquoted hit is toxic, and a quoted one is not.
_PRIOR_COEFFICIENTS = (-3.0, 4.0, 4.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: tuple[LexiconEntry, ...]
    harmless: frozenset[str] = frozenset()
    #: The logistic regression intercept, then the coefficient for ``log(1 + x)`` of each feature.
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``n_hits``, ``n_misspelt`` and ``n_quoted`` for each row.

        Scores range from 0 to 1 and depend only on the full text. Null or empty texts have no hits.
        """
        evidence_df = docs.select("doc_id", self.evidence().alias("found"))
        score = self._probability(F.col("found")).alias("score")
        return evidence_df.select(
            "doc_id", score, "found.n_hits", "found.n_misspelt", "found.n_quoted"
        )

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring below the threshold, keeping all columns. Needs no shuffle."""
        return docs.filter(self._probability(self.evidence()) < threshold)

    def evidence(self) -> Column:
        finder = EvidenceFinder(self.lexicon, self.harmless)
        return batch_udf(finder.find, EVIDENCE_SCHEMA)(document_text())

    def _probability(self, found: Column) -> Column:
        intercept, *weights = self.curve
        terms = (
            w * F.log1p(found[name]) for w, name in zip(weights, _FEATURES, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = COMMON_INSULTS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` documents are sampled, by a hash of their ids. Null ids and labels are
    ignored, texts are deduplicated, and conflicting labels resolve to toxic. Without any labels,
    the lexicon contains only ``known_terms``. Every term supported by the examples is kept, and
    ``ValueError`` is raised if that makes the model too large to send to the executors.
    """
    examples_df = materialize_as_table(_sample_examples(docs, labels, max_examples))
    distinct_words = F.array_distinct(batch_udf(_tokenize, "array<string>")("text"))
    occurrences_df = examples_df.select(
        "example", "toxic", F.explode(distinct_words).alias("word")
    )
    word_counts = materialize_as_table(
        occurrences_df.groupBy("word").agg(
            *alias_columns(abusive="sum(toxic)", clean="sum(1 - toxic)")
        )
    )
    term_counts = _count_known_terms(word_counts, list(known_terms)) | _learn_terms(
        occurrences_df, word_counts
    )
    model = ToxicityModel(*_build_weighted_lexicon(term_counts, word_counts))

    evidence_df = examples_df.select("toxic", model.evidence().alias("found")).select(
        "toxic", "found.*"
    )
    # Safe to collect: one row per example, so at most max_examples rows.
    table = evidence_df.toArrow()
    features = np.log1p([table[name].to_numpy() for name in _FEATURES]).T
    return ToxicityModel(
        model.lexicon,
        model.harmless,
        _fit_logistic_regression(features, table["toxic"].to_numpy()),
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` labelled documents and deduplicate them by text."""
    valid_labels_df = labels.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        *alias_columns(toxic="max(int(int(toxic) > 0))")
    )
    sample_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts_df = docs.select("doc_id", document_text().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    deduped_df = texts_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    by_text = deduped_df.groupBy("text")
    return by_text.agg(*alias_columns(example="min(doc_id)", toxic="max(toxic)"))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    words, vocabulary, codes = tokenize_and_normalize(texts)
    tokens = pa.array(vocabulary, pa.string()).take(codes)
    return pa.ListArray.from_arrays(words.bounds.astype(np.int32), tokens)


def _count_known_terms(
    word_counts: DataFrame, terms: list[str]
) -> dict[Term, tuple[int, int]]:
    """Return each term's (abusive, clean) counts, adding an abusive pseudocount of 10."""
    observed = {
        word: counts
        for word, *counts in word_counts.filter(F.col("word").isin(terms)).collect()
    }
    term_counts = {term: observed.get(term, (0, 0)) for term in terms}
    return {
        Term(term): (abusive + 10, clean)
        for term, (abusive, clean) in term_counts.items()
    }


def _learn_terms(
    uses: DataFrame, word_counts: DataFrame
) -> dict[Term, tuple[int, int]]:
    """Select the words and stems that predict toxicity, with their (abusive, clean) counts.

    Many rare words occur only in toxic texts by chance, or because one such text was duplicated.
    To filter them out, each toxic example splits one vote among its candidates by strength. A
    candidate that always co-occurs with a much stronger one then falls below ``_MIN_CREDIT``.
    """
    forms_df = _expand_stems(word_counts)
    by_form = forms_df.groupBy("text", "is_stem")
    # A stem's support excludes its most frequent word, which is a separate candidate.
    support = F.sum("abusive") - F.when(F.col("is_stem"), F.max("abusive")).otherwise(0)
    strength = (support - _CLEAN_USE_COST * F.sum("clean")).alias("strength")
    candidates_df = by_form.agg(*sum_columns("abusive", "clean"), strength)
    candidates_df = candidates_df.filter(F.col("strength") >= _MIN_STRENGTH)
    forms_df = forms_df.filter("abusive > 0").select("word", "text", "is_stem")
    # Pick each word's strongest form, preferring the longest on ties.
    best_form = alias_columns(
        form="max(struct(strength, text, is_stem, abusive, clean))"
    )
    best_forms_df = (
        lookup_join(forms_df, candidates_df, ["text", "is_stem"], "inner")
        .groupBy("word")
        .agg(*best_form)
    )
    example_forms_df = lookup_join(
        uses.filter("toxic = 1"), best_forms_df, ["word"], "inner"
    )
    example_forms_df = example_forms_df.select("example", "form").distinct()
    vote = F.col("form.strength") / F.sum("form.strength").over(
        Window.partitionBy("example")
    )
    credits_df = (
        example_forms_df.withColumn("vote", vote)
        .groupBy("form")
        .agg(F.sum("vote").alias("credit"))
    )
    terms = _collect_entries(
        credits_df.filter(F.round("credit", 9) >= _MIN_CREDIT).select("form.*")
    )
    rows = terms.sort_by(
        [(name, "descending") for name in terms.column_names]
    ).to_pylist()
    return {
        Term(row["text"], row["is_stem"]): (row["abusive"], row["clean"])
        for row in rows
    }


def _expand_stems(word_counts: DataFrame) -> DataFrame:
    """Explode each word into one row for the word itself and one per candidate stem.

    A longer stem is preferred over a shorter one that covers the same abusive words, so only the
    longest common prefix (LCP) lengths of such words matter. Comparing adjacent words in sorted
    order finds all of those lengths.
    """
    long_words_df = word_counts.filter(
        f"abusive > 0 AND length(word) > {_COMMON_STEM_LENGTHS.stop}"
    )
    prefixes_df = long_words_df.selectExpr("left(word, length(word) - 1) AS trunk")
    window = Window.partitionBy(
        F.left("trunk", F.lit(_COMMON_STEM_LENGTHS.stop))
    ).orderBy("trunk")
    pairs_df = prefixes_df.withColumn("before", F.lag("trunk").over(window)).dropna()
    char_matches = "zip_with(split(trunk, ''), split(before, ''), (a, b) -> a <=> b)"
    lcp_df = pairs_df.selectExpr(
        f"array_position(array_append({char_matches}, false), false) - 1"
    )
    # Safe to collect: n distinct lengths require about n * n / 2 characters of input.
    lengths = F.lit(
        [*_COMMON_STEM_LENGTHS, *(length for (length,) in lcp_df.distinct().collect())]
    )

    def make_form(text: Column, is_stem: bool) -> Column:
        return F.struct(*alias_columns(text=text, is_stem=F.lit(is_stem)))

    stem_lengths = F.filter(lengths, lambda length: length < F.length("word"))
    stems = F.transform(
        stem_lengths, lambda length: make_form(F.left("word", length), is_stem=True)
    )
    return word_counts.select(
        "*", F.inline(F.array_append(stems, make_form(F.col("word"), is_stem=False)))
    )


def _collect_entries(entries: DataFrame) -> pa.Table:
    """Collect a word list to the driver, after checking its size against ``MAX_LIST_BYTES``."""
    materialized_df = materialize_as_table(entries)
    size = (
        materialized_df.agg(F.sum(F.octet_length("text") + _ENTRY_OVERHEAD)).first()[0]
        or 0
    )
    if size > MAX_LIST_BYTES:
        raise ValueError(
            f"a word list of {size} bytes is too large to send; lower max_examples"
        )
    return materialized_df.toArrow()


def _build_weighted_lexicon(
    term_counts: dict[Term, tuple[int, int]], word_counts: DataFrame
) -> tuple[tuple[LexiconEntry, ...], frozenset[str]]:
    """Build the weighted lexicon and the allowlist of harmless words that it would also match.

    A term with many such false positives likely has more in the corpus that the examples miss, so
    its misspellings get a lower weight.
    """
    terms = list(term_counts)
    automaton = FuzzyLexicon(terms)

    def find_similar_terms(word: str) -> list[int]:
        match = automaton.match(word)
        return [match.term] if match and terms[match.term] != Term(word) else []

    def match_batch(words: pa.Array) -> pa.Array:
        return pa.array(
            map(find_similar_terms, words.to_pylist()), pa.list_(pa.int32())
        )

    match_cols = alias_columns(
        text="word", term=F.explode(batch_udf(match_batch, "array<int>")("word"))
    )
    allowlist = _collect_entries(
        word_counts.filter("clean > abusive").select(*match_cols)
    )
    harmless_counts = np.bincount(
        allowlist["term"].to_numpy(), minlength=len(term_counts)
    ).tolist()
    lexicon = []
    for (term, (abusive, clean)), n_harmless in zip(
        term_counts.items(), harmless_counts, strict=True
    ):
        weight = abusive / (abusive + _CLEAN_USE_COST * clean + 1)
        lexicon.append(
            LexiconEntry(
                term, weight, weight * _MISSPELLING_FACTOR / (1 + (n_harmless / 3) ** 2)
            )
        )
    return tuple(lexicon), frozenset(allowlist["text"].to_pylist())


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a unit Gaussian prior centred on ``_PRIOR_COEFFICIENTS``.

    Updates use the Hessian bound of Böhning and Lindsay (1988), so they cannot overshoot.
    """
    inputs = np.column_stack([np.ones(len(toxic)), features])
    inv_hessian_bound = np.linalg.inv(
        inputs.T @ inputs / 4 + np.eye(len(_PRIOR_COEFFICIENTS))
    )
    coefs = np.array(_PRIOR_COEFFICIENTS)
    step = np.inf
    while np.abs(step).max() > 1e-5:
        predicted = (1 + np.tanh(inputs @ coefs / 2)) / 2
        step = inv_hessian_bound @ (
            inputs.T @ (toxic - predicted) - (coefs - _PRIOR_COEFFICIENTS)
        )
        coefs += step
    return tuple(coefs.round(4).tolist())
