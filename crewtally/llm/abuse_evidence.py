"""Score lexicon matches in a batch of texts based on their surrounding context."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crewtally.llm.fuzzy_lexicon import FuzzyLexicon, Term
from crewtally.llm.quotations import is_quoted, normalize_quotes
from crewtally.llm.support.arrays import sizes_to_offsets
from crewtally.llm.support.words import Words

EVIDENCE_SCHEMA = """n_words long, n_hits long, n_misspelt long, n_quoted long,
    evidence double, strongest double"""

#: Context window size, in words on each side of a hit.
CONTEXT_WORDS = 4
# Score multipliers for hits that are quoted, in reported speech, or directed at someone.
_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.5, 1.5

# Second-person and reported-speech cue words in English, French, German and Spanish.
_SECOND_PERSON_WORDS = frozenset(
    "you your youre yours yourself tu toi vous du dich dir eres usted".split()
)
_REPORTED_SPEECH_WORDS = frozenset(
    """called calling quote quoted reported said says slur term word words wrote
    dit mot nannte sagte wort dijo palabra""".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_IN_WORD_SYMBOLS = "*@$"


class LexiconEntry(NamedTuple):
    """A lexicon term with its weights for exact and misspelt matches."""

    term: Term
    weight: float
    misspelt_weight: float = 0.0


def tokenize_and_normalize(texts: pa.Array) -> tuple[Words, list[str], np.ndarray]:
    """Return the words, their leetspeak-normalized vocabulary, and each word's vocabulary index."""
    words = Words.plain(texts, keep=_IN_WORD_SYMBOLS)
    vocab, codes = words.distinct()
    normalized_vocab = [
        w if w.isalpha() else w.strip("*").translate(_LEETSPEAK_TABLE) for w in vocab
    ]
    return words, normalized_vocab, codes


class EvidenceFinder:
    """Scores texts against a lexicon. ``allowlist`` holds benign words that resemble its terms."""

    def __init__(self, lexicon: Sequence[LexiconEntry], allowlist: Collection[str]):
        self._entries = lexicon
        self._harmless = frozenset(allowlist)
        self._automaton = FuzzyLexicon([entry.term for entry in lexicon])

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return the word and hit counts, and the total and maximum hit score, for each text."""
        words, vocab, codes = tokenize_and_normalize(texts)
        weights, misspelt = self._weigh(vocab)
        hits = np.flatnonzero((weights > 0)[codes])
        rows = np.searchsorted(words.bounds, hits, "right") - 1

        windows = hits[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
        windows = windows.clip(
            words.bounds[rows, None], words.bounds[rows + 1, None] - 1
        )
        contexts = [
            {vocab[code] for code in window} for window in codes[windows].tolist()
        ]
        addressed = np.array(
            [not _SECOND_PERSON_WORDS.isdisjoint(c) for c in contexts], bool
        )
        reported = np.array(
            [not _REPORTED_SPEECH_WORDS.isdisjoint(c) for c in contexts], bool
        )
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        words_with_quotes = Words.plain(
            normalize_quotes(texts.take(unique_rows)), keep=_IN_WORD_SYMBOLS
        )
        quoted = is_quoted(
            words_with_quotes,
            hits - words.bounds[rows] + words_with_quotes.bounds[inverse],
        )
        scores = weights[codes[hits]] * np.where(reported, _REPORTED, 1)
        scores *= np.select([quoted, addressed], [_QUOTED, _ADDRESSED], 1)

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, rows, scores)
        hit_offsets = np.searchsorted(hits, words.bounds)
        columns = {
            "n_words": words.counts,
            "n_hits": np.diff(hit_offsets),
            "n_misspelt": np.diff(sizes_to_offsets(misspelt[codes[hits]])[hit_offsets]),
            "n_quoted": np.diff(sizes_to_offsets(quoted)[hit_offsets]),
            "evidence": np.bincount(rows, scores, len(texts)).astype(np.float64),
            "strongest": max_scores,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _weigh(self, vocab: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's match weight and whether it matched as a misspelling."""
        weights = np.zeros(len(vocab))
        misspelt = np.zeros(len(vocab), bool)
        for code, match in enumerate(map(self._automaton.match, vocab)):
            if match is not None and vocab[code] not in self._harmless:
                entry = self._entries[match.term]
                weights[code] = entry.misspelt_weight if match.edits else entry.weight
                misspelt[code] = match.edits > 0
        return weights, misspelt
