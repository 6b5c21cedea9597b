"""Fuzzy lexicon lookup by edit distance.

A state of a term's Levenshtein automaton is a position in the term and the edit count to reach it.
Intersecting with the lexicon's trie turns positions into trie nodes, so one automaton matches all
terms at once. The DFA is built lazily: once a transition is cached, a character costs one lookup.
"""

from collections.abc import Sequence
from typing import NamedTuple

# Reset the automaton once it has cached more than this many transitions.
MAX_TRANSITIONS = 200_000
_ROOT = 0


class Term(NamedTuple):
    text: str
    #: A stem also matches any word that has it as a prefix.
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """Maximum edit distance allowed for this term.

        Short terms, especially stems, allow no edits because they are too close to ordinary words.
        """
        effective_length = len(self.text) - self.is_stem
        return 0 if effective_length < 5 else 1 if effective_length < 9 else 2


class Match(NamedTuple):
    edits: int
    #: Index of the term in the lexicon.
    term: int


class _State:
    def __init__(self, places: dict[int, int], match: Match | None):
        self.places, self.match = places, match
        self.following: dict[str, _State] = {}


class FuzzyLexicon:
    def __init__(self, terms: Sequence[Term]):
        self._terms = list(terms)
        self._edges: list[dict[str, int]] = [{}]
        # Per trie node: the largest max_edits in its subtree, and the terms that end at the node.
        self._allowance: dict[int, int] = {
            _ROOT: max((t.max_edits for t in terms), default=0)
        }
        self._endings: dict[int, list[int]] = {}
        for term_index, term in enumerate(terms):
            self._insert(term_index, term)
        self._restart()

    def match(self, word: str) -> Match | None:
        """Return the closest term within its ``max_edits``, breaking ties by lexicon order."""
        if self._transitions > MAX_TRANSITIONS:
            self._restart()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._step(state, char)
            if not state.places:
                return None
        return state.match

    def _insert(self, term_index: int, term: Term) -> None:
        node = _ROOT
        # A stem ends in an extra node whose wildcard edge ("") consumes any character at no cost.
        for char in [*term.text, *[""] * term.is_stem]:
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({} if char else {"": node})
            self._allowance[node] = max(self._allowance.get(node, 0), term.max_edits)
        self._endings.setdefault(node, []).append(term_index)

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._transitions = 0
        self._start = self._state([(_ROOT, 0)])

    def _step(self, state: _State, char: str) -> _State:
        """Consume a character as an insertion, substitution or match, and cache the transition."""
        frontier = []
        for node, edits in state.places.items():
            frontier.append((node, edits + 1))
            for expected, child in self._edges[node].items():
                frontier.append((child, edits + (expected not in (char, ""))))
        self._transitions += 1
        state.following[char] = self._state(frontier)
        return state.following[char]

    def _state(self, frontier: list[tuple[int, int]]) -> _State:
        """Get or create the DFA state for these (node, edits) pairs, closed under deletions."""
        edits_by_node: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < edits_by_node.get(node, self._allowance[node] + 1):
                edits_by_node[node] = edits
                frontier += [
                    (child, edits + len(char))
                    for char, child in self._edges[node].items()
                ]
        key = frozenset(edits_by_node.items())
        if key not in self._states:
            candidates = (
                Match(distance, term)
                for node, distance in key
                for term in self._endings.get(node, ())
            )
            matches = (
                match
                for match in candidates
                if match.edits <= self._terms[match.term].max_edits
            )
            self._states[key] = _State(edits_by_node, min(matches, default=None))
        return self._states[key]
