"""MaxScore retrieval within one shard of an inverted index.

Follows Turtle and Flood, "Query evaluation: strategies and optimizations" (1995). A term's *upper
bound* is its maximum contribution to a score. The lowest-bound terms, whose bounds sum to at most
the current k-th best score, are *non-essential*: they alone cannot put a vector in the top k. Only
the essential posting lists are traversed. The non-essential lists are then probed in descending
order of upper bound, only for candidates that can still exceed the threshold.

Weights may be negative. A shard is searched in ascending id order, in segments of increasing size,
so the threshold rises during the search and vectors that only tie with it can be pruned.
"""

import numpy as np

from crewtally.llm.support.arrays import sizes_to_offsets, concat_ranges

_FIRST_SEGMENT, _SEGMENT_GROWTH = 128, 8
_LONG = np.iinfo(np.int64)


class Shard:
    """An inverted index over vectors with ascending ``ids``, given in CSR form with ``offsets``.

    Scores are computed in the dtype of ``weights``, which must represent them exactly.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ):
        self._vocabulary, term_ids = np.unique(terms, return_inverse=True)
        rows = np.repeat(np.arange(len(ids)), np.diff(offsets))
        self._segments, start = [], 0
        while start < len(ids):
            end = min(len(ids), max(_FIRST_SEGMENT, _SEGMENT_GROWTH * start))
            entry_slice = slice(offsets[start], offsets[end])
            postings = (
                rows[entry_slice] - start,
                term_ids[entry_slice],
                weights[entry_slice],
            )
            self._segments.append(
                _Segment(ids[start:end], *postings, len(self._vocabulary))
            )
            start = end

    @property
    def postings_read(self) -> int:
        """Total number of postings traversed or probed across all searches."""
        return sum(segment.postings_read for segment in self._segments)

    def search(
        self, terms: np.ndarray, query_weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of a query's top ``k`` vectors, breaking ties by smaller id."""
        term_ids = np.searchsorted(self._vocabulary, terms)
        in_vocabulary = np.searchsorted(self._vocabulary, terms, "right") > term_ids
        term_ids = term_ids[in_vocabulary]
        query_weights = query_weights[in_vocabulary]
        ids = np.empty(0, np.int64)
        scores = query_weights[:0]
        for segment in self._segments:
            threshold = scores[-1] if len(scores) == k else -np.inf
            new_ids, new_scores = segment.above(threshold, term_ids, query_weights)
            scores = np.concatenate([scores, new_scores.clip(_LONG.min, _LONG.max)])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            ids = np.concatenate([ids, new_ids])[top_indices]
            scores = scores[top_indices]
        return ids, scores.astype(np.int64)


class _Segment:
    """Posting lists for a contiguous range of vectors, with per-term weight bounds.

    A list containing more than half of the vectors is stored as a dense, zero-filled array in
    ``_full``, without row indices.
    """

    def __init__(
        self,
        ids: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        size: int,
    ):
        self.postings_read = 0
        self._ids = ids
        self._high, self._low = np.zeros((2, size), weights.dtype)
        np.maximum.at(self._high, terms, weights)
        np.minimum.at(self._low, terms, weights)

        lengths = np.bincount(terms, minlength=size)
        self._is_full = 2 * lengths > len(ids)
        self._line = np.cumsum(self._is_full) - 1
        self._full = np.zeros((self._is_full.sum(), len(ids)), weights.dtype)
        is_dense = self._is_full[terms]
        self._full[self._line[terms[is_dense]], rows[is_dense]] = weights[is_dense]

        order = np.flatnonzero(~is_dense)[np.argsort(terms[~is_dense], kind="stable")]
        self._rows = rows[order]
        self._weights = weights[order]
        self._starts = sizes_to_offsets(lengths * ~self._is_full)

    def above(
        self, threshold: float, terms: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of vectors scoring strictly above the threshold."""
        upper_bounds = np.maximum(
            query_weights * self._high[terms], query_weights * self._low[terms]
        )
        order = np.argsort(upper_bounds)
        terms = terms[order]
        query_weights = query_weights[order]
        # Entry n is the maximum total contribution of the n lowest-bound terms.
        cumulative_bounds = np.append(0, np.cumsum(upper_bounds[order]))
        n_nonessential = np.count_nonzero(cumulative_bounds[1:] <= threshold)

        scores = self._traverse(terms[n_nonessential:], query_weights[n_nonessential:])
        rows = np.flatnonzero(scores > threshold - cumulative_bounds[n_nonessential])
        scores = scores[rows]
        while n_nonessential and len(rows):
            n_nonessential -= 1
            scores += query_weights[n_nonessential] * self._probe(
                terms[n_nonessential], rows
            )
            competitive = scores > threshold - cumulative_bounds[n_nonessential]
            rows = rows[competitive]
            scores = scores[competitive]
        return self._ids[rows], scores

    def _traverse(self, terms: np.ndarray, query_weights: np.ndarray) -> np.ndarray:
        """Scan the given terms' posting lists and return each vector's partial score."""
        is_dense = self._is_full[terms]
        dense_weights = self._full[self._line[terms[is_dense]]]
        scores = (
            query_weights[is_dense] @ dense_weights
            if len(dense_weights)
            else np.zeros(len(self._ids), dense_weights.dtype)
        )
        starts = self._starts[terms[~is_dense]]
        lengths = self._starts[terms[~is_dense] + 1] - starts
        postings = concat_ranges(starts, lengths)
        products = self._weights[postings] * np.repeat(
            query_weights[~is_dense], lengths
        )
        np.add.at(scores, self._rows[postings], products)
        self.postings_read += dense_weights.size + len(postings)
        return scores

    def _probe(self, term: int, rows: np.ndarray) -> np.ndarray | int:
        """Look up a term's weights for the given rows without scanning its whole posting list."""
        self.postings_read += len(rows)
        if self._is_full[term]:
            return self._full[self._line[term]].take(rows)
        start, end = self._starts[term : term + 2]
        if start == end:
            return 0
        postings = start + np.searchsorted(self._rows[start : end - 1], rows)
        return np.where(self._rows[postings] == rows, self._weights[postings], 0)
