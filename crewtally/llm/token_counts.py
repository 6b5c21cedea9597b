"""Count greedy WordPiece tokens in linear time, without materialising the tokens.

The vocabulary is a trie with failure links, following Song et al., "Fast WordPiece Tokenization"
(EMNLP 2021). When the next byte has no edge, longest-match-first would emit tokens from the start
of the matched input and continue with the remaining suffix. Each node stores only the number of
those tokens and the node for that suffix, so no byte is read twice.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crewtally.llm.support.arrays import sizes_to_offsets
from crewtally.llm.support.batches import batch_udf, document_text
from crewtally.llm.support.tokenizer_files import read_tokenizer, token_bytes
from crewtally.llm.support.words import Words

_COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_ROOT = 0


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    ``pieces`` is the UTF-8 vocabulary, with word-initial pieces prefixed by a space (see
    :func:`read_pieces`). Words are split on whitespace, and each punctuation mark is its own word.
    A word that cannot be tokenized is unknown and counts as one token; there is no maximum word
    length. Null or empty texts get zero counts. Rows are counted independently, regardless of id.
    """
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    count_udf = batch_udf(PieceCounter(pieces).count_texts, schema)
    counts_df = docs.select("doc_id", count_udf(document_text()).alias("counts"))
    return counts_df.select("doc_id", "counts.*")


def read_pieces(tokenizer_file: str) -> list[bytes]:
    """Read the vocabulary from a WordPiece or byte-level BPE tokenizer file."""
    model = read_tokenizer(tokenizer_file)["model"]
    if model["type"] == "WordPiece":
        prefix = model["continuing_subword_prefix"]
        pieces = (
            p[len(prefix) :] if p.startswith(prefix) else f" {p}"
            for p in model["vocab"]
        )
        return [piece.encode() for piece in pieces]
    if model["type"] == "BPE" and not model.get("end_of_word_suffix"):
        return [token_bytes(token) for token in model["vocab"]]
    raise ValueError(
        "the vocabulary must mark the pieces that begin or continue a word"
    )


class PieceCounter:
    """A longest-match-first automaton that counts tokens for a given vocabulary."""

    def __init__(self, pieces: Iterable[bytes]):
        self._edges: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        # Failure links point to shallower nodes, which breadth-first traversal resolves first.
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                link = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._inherited_link(parent, byte)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of tokens in a word, or None if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, n_tokens = _ROOT, 0
        for byte in b" " + word.encode():
            while byte not in edges[node]:
                n_tokens += pop_counts[node]
                if (node := failure_links[node]) is None:
                    return None
            node = edges[node][byte]
        while node != _ROOT:
            n_tokens += pop_counts[node]
            if (node := failure_links[node]) is None:
                return None
        return n_tokens

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        chunks = Words.split(texts)
        unique_chunks, codes = chunks.distinct()
        counts = np.array(
            list(map(self._count_chunk, unique_chunks)), np.int64
        ).reshape(-1, 3)
        totals = [
            np.diff(sizes_to_offsets(column[codes])[chunks.bounds])
            for column in counts.T
        ]
        return pa.StructArray.from_arrays(totals, _COUNT_COLUMNS)

    def _count_chunk(self, chunk: str) -> tuple[int, int, int]:
        counts = list(
            map(
                self.count, [chunk] if chunk.isalpha() else _WORD_PATTERN.findall(chunk)
            )
        )
        n_unknown = counts.count(None)
        return len(counts), sum(filter(None, counts)) + n_unknown, n_unknown

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _inherited_link(self, parent: int, byte: int) -> tuple[int | None, int]:
        """Follow the parent's failure links, summing token counts, until ``byte`` has an edge."""
        node = self._failure[parent]
        n_popped = self._popped[parent]
        while node is not None and byte not in self._edges[node]:
            node, n_popped = self._failure[node], n_popped + self._popped[node]
        return (None, 0) if node is None else (self._edges[node][byte], n_popped)
