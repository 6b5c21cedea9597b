"""Deduplicate passages across documents by iteratively doubling the window length.

Two documents can share a window of words only if they share both of its halves. All short windows
are compared first, and the duplicates are extended to twice the length. This repeats until no
candidates remain or the target length is reached.

Documents are hash-partitioned into blocks once. At each level, a block sends lookup requests for
its distinct candidate windows (:mod:`crewtally.llm.window_exchange`). Documents with no candidates
are not tokenized or hashed at later levels.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.llm.support.arrays import sizes_to_offsets
from crewtally.llm.support.batches import MAX_TASKS, document_text
from crewtally.llm.support.words import Words, hash_ngrams
from crewtally.llm.window_exchange import REQUEST_SCHEMA, Exchange, Windows
from crewtally.sources.scratch import materialize_as_table

_RESULT_SCHEMA = """doc_id long, text string, n_words long, n_removed long,
    removed_spans array<struct<start: long, end: long>>"""
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ROW_BYTES = "(octet_length(text) + 32L)"
_BLOCKS_PER_TASK = 4
_BUNDLES_PER_BLOCK = 4


def dedup_substrings(
    docs: DataFrame,
    window: int = 13,
    first_window: int = 4,
    block_bytes: int = 4 << 20,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and are not normalized. Windows are equal if their route and
    a separate 64-bit fingerprint match. Duplicates are detected on the original input, and repeats
    within a document are kept. ``first_window`` is the initial window length, ``block_bytes`` is
    how much text a task holds at a time (texts are never split), and ``fan_out`` is the maximum
    number of rows a block sends per level. None of these three affects the result.

    Returns per row ``doc_id``, the remaining ``text`` (words are removed with their trailing
    whitespace), ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word offsets, end
    exclusive). Null text is treated as empty. Rows with a null id pass through without being
    compared, and rows that share an id are not deduplicated against each other.
    """
    if min(window, first_window, block_bytes) < 1 or fan_out < 2:
        raise ValueError(
            "window, first_window and block_bytes must be at least 1, and fan_out 2"
        )
    texts = docs.select(F.col("doc_id").cast("long"), document_text().alias("text"))
    bundles, total_bytes = _bundle_duplicate_rows(
        texts, math.ceil(block_bytes / _BUNDLES_PER_BLOCK)
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(num_partitions, math.ceil(total_bytes / block_bytes))
    num_tasks = max(
        num_partitions, min(math.ceil(num_blocks / _BLOCKS_PER_TASK), MAX_TASKS)
    )
    level = _Level(
        min(first_window, window),
        window,
        Exchange.between(num_blocks, fan_out, num_tasks),
    )

    def group_by_block() -> GroupedData:
        # Every level reads the blocks through the same plan, so Spark shuffles the texts only once.
        block_expr = f"int(pmod(xxhash64(doc_id, text, bundle), {num_blocks}))"
        with_block = bundles.select(
            *alias_columns(
                block=block_expr, doc_id="doc_id", text="text", copies="copies"
            )
        )
        return level.exchange.grouped(with_block, "block")

    requests = group_by_block().applyInArrow(_start(level), REQUEST_SCHEMA)
    while True:
        cogrouped = group_by_block().cogroup(level.exchange.answers(requests))
        if level.is_last:
            return cogrouped.applyInArrow(_make_removal_step(level), _RESULT_SCHEMA)
        requests = cogrouped.applyInArrow(_make_extend_step(level), REQUEST_SCHEMA)
        level = level.doubled()


def _bundle_duplicate_rows(
    texts: DataFrame, bundle_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with a ``bundle`` id and ``copies`` count, and the total input size in bytes.

    Identical rows hash to the same block. To avoid skew, large groups of duplicates are collapsed
    into bundles whose ids act as a salt that spreads them across blocks.
    """
    keyed = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    sizes = keyed.groupBy("row").agg(
        *alias_columns(size=f"sum({_ROW_BYTES})", copies="count(*)")
    )
    hot_key_columns = alias_columns(
        row=f"if(copies > 1 AND size > {bundle_bytes}, row, NULL)"
    )
    sizes = materialize_as_table(
        sizes.groupBy(*hot_key_columns).agg(*sum_columns("size"))
    )
    total_bytes, num_hot_keys = sizes.selectExpr(
        "zeroifnull(sum(size))", "count(row)"
    ).first()
    singleton_exprs = ("doc_id", "text", "0L AS bundle", "1L AS copies")
    if not num_hot_keys:
        return texts.selectExpr(*singleton_exprs), total_bytes

    rows_per_bundle = f"greatest({bundle_bytes} DIV {_ROW_BYTES}, 1)"
    bundled = (
        keyed.join(sizes, "row", "left_semi")
        .groupBy("doc_id", "text")
        .count()
        .withColumn(
            "bundle", F.expr(f"explode(sequence(0L, count - 1, {rows_per_bundle}))")
        )
        .selectExpr(
            "doc_id", "text", "bundle", f"least({rows_per_bundle}, count - bundle)"
        )
    )
    return (
        keyed.join(sizes, "row", "left_anti")
        .selectExpr(*singleton_exprs)
        .union(bundled),
        total_bytes,
    )


@dataclass(frozen=True)
class _Level:
    length: int
    last_length: int
    way: Exchange

    @property
    def is_last(self) -> bool:
        return self.length == self.last_length

    @property
    def exchange(self) -> Exchange:
        """This level's exchange. Earlier levels are prefilters, so only the last one is exact."""
        return replace(self.way, is_exact=self.is_last)

    def doubled(self) -> "_Level":
        """Return the next level. Its length is capped at ``last_length``, so halves may overlap."""
        return replace(self, length=min(2 * self.length, self.last_length))


class _Block:
    """Per-word arrays for the documents that the ``live`` mask selects from a block's sorted rows."""

    def __init__(self, rows: pa.Table, live: np.ndarray):
        self.rows, self.live = rows, live
        self.words = Words.split(rows["text"].combine_chunks().filter(live))
        self._hashes = self.words.hashes()
        self._ids = self.words.per_word(rows["doc_id"].filter(live).to_numpy())

    @classmethod
    def answered(
        cls, rows: pa.Table, level: _Level, responses: pa.Table
    ) -> tuple[Self, np.ndarray]:
        """Return the restored block and a per-word mask of duplicate window starts."""
        # A block that sent no requests gets no state (``note``) back and has no live documents.
        state = next(iter(responses["note"].drop_null().to_pylist()), bytes(len(rows)))
        state_bits = np.unpackbits(np.frombuffer(state, np.uint8)).view(bool)
        block = cls(_sorted(rows), state_bits[: len(rows)])
        is_duplicate = state_bits[len(rows) :][: len(block._hashes)].copy()
        if is_duplicate.any():
            is_duplicate[is_duplicate] = block._windows(level, is_duplicate).repeated(
                responses
            )
        return block, is_duplicate

    def ask(self, level: _Level, hopeful: np.ndarray | bool) -> pa.Table:
        """Build lookup requests for the windows whose start is set in the ``hopeful`` mask.

        The requests carry a state bitmap of the live documents and candidate positions.
        """
        candidates = hopeful & (self.words.remaining() >= level.length)
        has_candidates = np.diff(sizes_to_offsets(candidates)[self.words.bounds]) > 0
        live = self.live.copy()
        live[self.live] = has_candidates
        state = np.packbits(
            np.append(live, candidates[self.words.per_word(has_candidates)])
        ).tobytes()
        return self._windows(level, candidates).questions(
            self.rows["block"][0].as_py(), state
        )

    def _windows(self, level: _Level, candidates: np.ndarray) -> Windows:
        exchange = level.exchange
        starts = np.flatnonzero(candidates)
        hashes = hash_ngrams(self._hashes, starts, range(level.length))
        routes = (hashes >> 32) * exchange.route_count >> 32
        if exchange.is_exact:
            hashes = hash_ngrams(self._hashes, starts, range(level.length), seed=2)
        fingerprints = hashes.astype(exchange.fingerprint_type)
        return Windows(exchange, routes, fingerprints, self._ids[starts])


def _sorted(rows: pa.Table) -> pa.Table:
    """Sort rows deterministically so the state bitmap lines up with them at every level."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _start(level: _Level):
    """Build the initial step, which looks up every window of the documents with a non-null id."""

    def step(rows: pa.Table) -> pa.Table:
        rows = _sorted(rows)
        return _Block(rows, rows["doc_id"].is_valid().to_numpy()).ask(
            level, hopeful=True
        )

    return step


def _make_extend_step(level: _Level):
    """Build the step that looks up the next level's windows whose halves are both duplicates."""
    next_level = level.doubled()

    def step(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block, is_duplicate = _Block.answered(rows, level, responses)
        return block.ask(
            next_level,
            is_duplicate & np.roll(is_duplicate, level.length - next_level.length),
        )

    return step


def _make_removal_step(level: _Level):
    """Build the step that removes the words covered by the last level's duplicate windows."""

    def step(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block, is_duplicate = _Block.answered(rows, level, responses)
        start_counts = np.cumsum(is_duplicate)
        covered = (
            start_counts
            > np.append(np.zeros(level.length, np.int64), start_counts)[
                : len(start_counts)
            ]
        )
        words = block.words
        live_rows = block.rows.filter(block.live)
        unchanged_rows = block.rows.filter(~block.live)
        deduped = [
            _remove_covered_words(words, row, covered) for row in range(len(live_rows))
        ]
        unchanged_texts = block.rows["text"].combine_chunks().filter(~block.live)
        texts = pa.array([text for text, _ in deduped], unchanged_texts.type)
        removed_counts = np.diff(sizes_to_offsets(covered)[words.bounds])
        all_rows = pa.concat_tables([live_rows, unchanged_rows])
        result = {
            "doc_id": all_rows["doc_id"],
            "text": pa.concat_arrays([texts, unchanged_texts]),
            "n_words": np.append(words.counts, Words.split(unchanged_texts).counts),
            "n_removed": np.pad(removed_counts, (0, len(unchanged_rows))),
            "removed_spans": pa.array(
                [spans for _, spans in deduped] + [[]] * len(unchanged_rows),
                _SPANS_TYPE,
            ),
        }
        return pa.table(result).take(
            np.repeat(np.arange(len(all_rows)), all_rows["copies"].to_numpy())
        )

    return step


def _remove_covered_words(
    words: Words, row: int, covered: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return one row's text with the covered words removed, and the removed word spans."""
    word_slice = slice(words.bounds[row], words.bounds[row + 1])
    start = words.text_starts[row]
    end = words.text_starts[row + 1] - 1
    span_bounds = np.flatnonzero(
        np.diff(covered[word_slice], prepend=False, append=False)
    )
    offsets = [start, *np.append(words.starts[word_slice], end)[span_bounds], end]
    retained_segments = (
        words.data[a:b] for a, b in zip(offsets[0::2], offsets[1::2], strict=True)
    )
    return b"".join(retained_segments), list(
        map(tuple, span_bounds.reshape(-1, 2).tolist())
    )
