"""Pre-tokenize text into words as configured by a byte-level tokenizer file."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crewtally.llm.support.words import WHITESPACE, is_any_of, text_bytes

# The pattern that a ByteLevel step applies when the file does not specify one.
_SPACE_RULES = r"|\s+(?!\S)|\s+"
_DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+" + _SPACE_RULES
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_VISIBLE_LATIN_1 = r"^ ?[!-~\xa1-\xff]+$"


def split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text where whitespace follows a visible character, which never splits a word."""
    data, text_starts = text_bytes(texts)
    is_visible_end = is_any_of(data, _VISIBLE_ASCII).copy()
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    lead_bytes = np.frombuffer(data, np.uint8)[:-1]
    is_visible_end[1:] |= (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_end[:-1] & is_any_of(data, WHITESPACE)[1:]
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_starts).astype(np.int32), chunks
    )


class Pretokenizer:
    """Applies a tokenizer file's special tokens, normalizer and split pattern.

    Raises ``ValueError`` if the file has steps under which :func:`split_into_chunks` could split
    a word.
    """

    def __init__(self, spec: dict):
        normalizers = _flatten_steps(spec["normalizer"], "normalizers")
        *splits, byte_level = _flatten_steps(
            spec["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        patterns = [
            step.get("invert") and step["pattern"].get("Regex") for step in splits
        ]
        patterns += [_DEFAULT_PATTERN] * byte_level.get("use_regex", False)
        special_tokens = sorted(
            (t["content"] for t in spec["added_tokens"]), key=len, reverse=True
        )
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            byte_level.get("type") != "ByteLevel"
            or byte_level["add_prefix_space"]
            or patterns not in ([_DEFAULT_PATTERN], [_WORD_PATTERN])
            or any(step not in _NORMALIZERS for step in normalizers)
            or any(
                token[option]
                for token in spec["added_tokens"]
                for option in unsupported_options
            )
            or not all(
                re.fullmatch(r"[<\[]\S*[A-Za-z]\S*", token) for token in special_tokens
            )
        ):
            raise ValueError(
                "the tokenizer prepares its text in a way that is not supported"
            )

        # Only the library's normalizer and pre-tokenizer are used, so the model can be empty.
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._lowercase = {"type": "Lowercase"} in normalizers
        self._pattern = patterns[0].removesuffix(_SPACE_RULES)
        self._dropped = " " if patterns == [_WORD_PATTERN] else ""
        self._specials = special_tokens
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into normalized words.

        A special token is a single word and never collides with an ordinary one.
        """
        # Latin-1 is stable across Unicode versions. Other text needs the library's own tables.
        is_plain = pc.match_substring_regex(chunks, _VISIBLE_LATIN_1)
        for special_token in self._specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(chunks, special_token))
        fallback_words = map(
            self._words, chunks.filter(pc.invert(is_plain)).to_pylist()
        )
        word_arrays = [
            pa.array(fallback_words, pa.list_(pa.string())),
            self._plain_words(chunks.filter(is_plain)),
        ]
        return pa.concat_arrays(word_arrays).take(
            pc.sort_indices(pc.sort_indices(is_plain))
        )

    def _plain_words(self, chunks: pa.Array) -> pa.ListArray:
        chunks = pc.ascii_ltrim(chunks.cast(pa.string()), self._dropped)
        chunks = pc.utf8_lower(chunks) if self._lowercase else chunks
        newline_delimited = pc.replace_substring_regex(chunks, self._pattern, "\\0\n")
        return pc.split_pattern(pc.ascii_rtrim(newline_delimited, "\n"), "\n")

    def _words(self, chunk: str) -> list[str]:
        first, *rest = self._special.split(chunk)
        words = self._ordinary_words(first)
        for index in range(0, len(rest), 2):
            words += [rest[index], *self._ordinary_words(rest[index + 1])]
        return words

    def _ordinary_words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])
