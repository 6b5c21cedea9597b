"""Byte-pair encoding (BPE) with forced-boundary splitting, and the matching decoder.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so there is always a
token boundary between them, regardless of context. Words are split at these boundaries, the
fragments are encoded independently, and their tokens are concatenated. This lets each merge step be
vectorized across all fragments in a batch, and avoids processing long runs of junk text as a single
sequence.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crewtally.llm.support.arrays import sizes_to_offsets, changes, to_list_array
from crewtally.llm.support.batches import batch_udf, document_text, flat_map_texts
from crewtally.llm.support.pretokenizer import Pretokenizer, split_into_chunks
from crewtally.llm.support.tokenizer_files import (
    BYTE_CHARACTERS,
    read_tokenizer,
    token_bytes,
)
from crewtally.llm.support.words import text_bytes

_NO_MERGE = np.iinfo(np.int32).max
_MERGED_TOKEN = -1


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode each full text with a byte-level BPE tokenizer, adding or replacing ``token_ids``.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding.
    Null or empty texts produce no tokens. Rows are encoded independently, regardless of their ids.
    """
    encoder = Encoder(read_tokenizer(tokenizer_file))
    return docs.withColumn(
        "token_ids", batch_udf(encoder.encode, "array<int>")(document_text())
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, adding or replacing ``decoded_text``.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    decoder = Decoder(read_tokenizer(tokenizer_file))
    return df.withColumn(
        "decoded_text", batch_udf(decoder.decode, "string")("token_ids")
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to check what a tokenizer preserves.

    Returns ``doc_id``, ``token_ids``, ``packed_ids`` (the ids as little-endian 32-bit integers,
    the format that training code memory-maps) and ``decoded_text`` for each row.
    """
    spec = read_tokenizer(tokenizer_file)
    encoder, decoder = Encoder(spec), Decoder(spec)

    def round_trip_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        tokens = encoder.encode(texts)
        packed = [
            row.astype("<u4").tobytes() for row in tokens.to_numpy(zero_copy_only=False)
        ]
        columns = [
            doc_ids,
            tokens,
            pa.array(packed, pa.binary()),
            decoder.decode(tokens),
        ]
        return pa.record_batch(
            columns, ["doc_id", "token_ids", "packed_ids", "decoded_text"]
        )

    schema = "doc_id long, token_ids array<int>, packed_ids binary, decoded_text string"
    return flat_map_texts(docs, round_trip_batch, schema)


class Encoder:
    """Vectorized byte-level BPE encoder that stores its merge rules as arrays."""

    def __init__(self, spec: dict):
        model = spec["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("only plain byte-level BPE models are supported")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._pretokenizer = Pretokenizer(spec)
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._inner_byte = np.array([vocab[byte] for byte in BYTE_CHARACTERS])
        self._final_byte = np.array(
            [vocab[byte + word_suffix] for byte in BYTE_CHARACTERS]
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        left, right, self._merged = merges.reshape(-1, 3).T
        token_ranks = np.full(max(vocab.values()) + 1, -1)
        token_ranks[self._merged] = np.arange(len(merges))
        if (
            np.maximum(token_ranks[left], token_ranks[right]) >= np.arange(len(merges))
        ).any():
            raise ValueError("every merge must come after those that make its parts")
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

        data, offsets = text_bytes(
            pa.array([token_bytes(t.removesuffix(word_suffix)) for t in vocab])
        )
        byte_values = np.frombuffer(data, np.uint8)
        inner_positions = np.setdiff1d(np.arange(len(byte_values)), offsets)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[
            byte_values[inner_positions - 1], byte_values[inner_positions]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _encode_and_concat(self._encode_chunks, split_into_chunks(texts))

    def forced_cuts(self, byte_values: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that are followed by a forced token boundary."""
        is_boundary = np.ones(len(byte_values), bool)
        is_boundary[:-1] = ~self._joinable[byte_values[:-1], byte_values[1:]]
        return is_boundary

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        return _encode_and_concat(self._encode_words, self._pretokenizer.words(chunks))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        byte_values = np.frombuffer(data, np.uint8)
        word_ends = offsets[1:] - 1
        tokens = self._inner_byte[byte_values]
        ends_fragment = self.forced_cuts(byte_values)
        tokens[word_ends], ends_fragment[word_ends] = (
            self._final_byte[byte_values[word_ends]],
            True,
        )
        self._merge_fragments(tokens, ends_fragment)
        for special_token, token_id in self._specials.items():
            if (word_index := words.index(special_token).as_py()) >= 0:
                tokens[offsets[word_index] : offsets[word_index + 1]] = _MERGED_TOKEN
                tokens[offsets[word_index]] = token_id
        keep_mask = tokens != _MERGED_TOKEN
        return to_list_array(
            sizes_to_offsets(keep_mask)[offsets], tokens[keep_mask].astype(np.int32)
        )

    def _merge_fragments(self, tokens: np.ndarray, is_last: np.ndarray) -> None:
        """Merge tokens in place. Each pass applies the lowest-rank merge in every active fragment."""
        positions = np.arange(len(tokens))
        ranks = np.zeros(len(tokens), np.int32)
        stale = np.ones(len(tokens), bool)
        while len(positions):
            pair_starts = np.flatnonzero(stale & ~is_last)
            ranks[pair_starts] = self._rank(
                tokens[positions[pair_starts]], tokens[positions[pair_starts + 1]]
            )
            ranks[is_last] = _NO_MERGE
            fragment_offsets = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, fragment_offsets[:-1]),
                np.diff(fragment_offsets),
            )
            is_active = min_ranks != _NO_MERGE
            selected = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )

            tokens[positions[selected]] = self._merged[ranks[selected]]
            tokens[positions[selected + 1]] = _MERGED_TOKEN
            is_last[selected] = is_last[selected + 1]
            is_active[selected + 1] = False
            stale = np.zeros(len(positions), bool)
            stale[selected] = stale[selected - 1] = True
            active = np.flatnonzero(is_active)
            positions = positions[active]
            ranks = ranks[active]
            is_last = is_last[active]
            stale = stale[active]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)


class Decoder:
    """Maps token ids back to text. Tokens are joined with spaces if no decoder is configured."""

    def __init__(self, spec: dict):
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"the decoder {spec['decoder']['type']} is not supported")
        to_bytes, self._separator = (
            (token_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        # The trailing null entry is a sentinel for out-of-vocabulary ids.
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 2)]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        oov_index = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > oov_index), oov_index, ids)
        )
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        valid_tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        texts = pc.binary_join(valid_tokens, pa.scalar(self._separator)).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _encode_and_concat(
    encode_fn: Callable[[pa.Array], pa.ListArray], string_lists: pa.ListArray
) -> pa.ListArray:
    """Encode each list of strings and concatenate its tokens. Duplicate strings are encoded once."""
    dict_array = string_lists.values.dictionary_encode()
    tokens = encode_fn(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        tokens.offsets.take(string_lists.offsets), tokens.values
    )


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each overlapping run such as "aaaa"."""
    indices = np.arange(len(pair_starts))
    run_start = np.maximum.accumulate(
        np.where(changes(pair_starts - indices), indices, 0)
    )
    return pair_starts[(indices - run_start) % 2 == 0]
