"""Detect which positions in a text are inside a quotation.

Quotation marks are paired in order, at any distance and across lines. A mark adjacent only to the
following word can only open a quotation, and one adjacent only to the preceding word can only close
one. A single quote inside a word is an apostrophe. A mark that is never closed, or is followed by
another opening mark, is ignored. A line starting with ``>`` is treated as fully quoted.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewtally.llm.support.words import Words

# W is a placeholder for a word byte. No pattern rescans the text between two quotation marks.
_QUOTATION_PATTERNS = [
    re.compile(pattern.replace(b"W", rb"[a-z0-9\x80-\xff]"))
    for pattern in (
        rb'"(?:(?<!W")|(?=W))[^"]*+"(?:(?!W)|(?<=W"))',
        rb"'(?<!W')(?:[^']++|(?<=W)'(?=W))*+'(?!W)",
        rb">(?<![^\n]>)[^\n]*",
    )
]
# Strip French-style spacing inside guillemets, then convert all quotation marks to ASCII.
_QUOTE_REPLACEMENTS = {
    r"(^|[\s\pZ(])«\pZ+": r"\1«",
    r"\pZ+»([^\pL\pN]|$)": r"»\1",
    "[“”„«»]": '"',
    "[‘’‚‹›]": "'",
}


def normalize_quotes(texts: pa.Array) -> pa.Array:
    """Replace typographic quotation marks with ASCII equivalents, leaving words unchanged."""
    for pattern, replacement in _QUOTE_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def is_quoted(words: Words, word_indices: np.ndarray) -> np.ndarray:
    """Return whether each indexed word is quoted. Expects lowercase words and ascending indices."""
    rows = np.unique(np.searchsorted(words.bounds, word_indices, "right") - 1)
    text_spans = np.column_stack(
        [words.text_starts[rows], words.text_starts[rows + 1]]
    ).tolist()
    quoted = np.zeros(len(word_indices), bool)
    for pattern in _QUOTATION_PATTERNS:
        matches = (
            match
            for start, end in text_spans
            for match in pattern.finditer(words.data, start, end)
        )
        boundaries = [offset for match in matches for offset in match.span()]
        quoted |= (
            np.searchsorted(boundaries, words.starts[word_indices], "right") % 2 == 1
        )
    return quoted
