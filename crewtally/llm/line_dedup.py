"""Deduplicate repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a repeat, so unique lines split documents into candidate segments,
and only those are sorted. Text is read twice, once to hash lines and once to remove duplicates; all
intermediate steps shuffle only numeric columns. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally.llm.suffix_array import (
    build_lcp_array,
    find_repeat_occurrences,
    rank_suffixes,
    build_suffix_array,
)
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize_as_table

# Low bits of a position hold the line number; high bits hash the text to disambiguate shared ids.
_LINE_BITS = 32

_HAS_CONTENT = r"line RLIKE '[\\p{L}\\p{N}]'"

_KEPT_TEXT = r"""
    array_join(transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]), '\n')
"""


def dedup_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = 20) -> DataFrame:
    """Remove repeated runs of lines that meet the minimum length, keeping the first occurrence.

    Lines are split on line feeds and compared by 64-bit hash, without normalization. A run needs at
    least ``min_lines`` lines. If it has no letter or digit it also needs ``min_chars`` characters,
    counting one per line ending, so blank lines and closing braces are only removed as part of a
    larger run. Occurrences are ordered by document id, then by line number. Duplicates are detected
    on the original input and are not re-evaluated after removal.

    Returns ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_lines``
    (zero-based) for each row. Null text stays null and, like empty text, has no lines. Rows with a
    null id pass through unchanged. Rows with the same id and text are treated as one document and
    get the same result; other rows that share an id are ordered by text hash.
    """
    deduped = _strip_duplicate_lines(
        docs.select("doc_id", "text"), min_lines, min_chars
    )
    return deduped.selectExpr(
        "document.*",
        "bigint(if(document.text IS NULL, 0, size(lines))) AS n_lines",
        "bigint(size(removed)) AS n_removed",
        "removed AS removed_lines",
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 20
) -> DataFrame:
    """Deduplicate text as in :func:`dedup_lines`, preserving all input columns.

    Documents left with only whitespace after lines are removed are dropped.
    """
    deduped = _strip_duplicate_lines(docs, min_lines, min_chars)
    return deduped.filter(r"size(removed) = 0 OR document.text RLIKE '\\S'").select(
        "document.*"
    )


def _strip_duplicate_lines(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return each deduplicated ``document``, its original ``lines`` and the ``removed`` indices."""
    if min(min_lines, min_chars) < 1:
        raise ValueError("min_lines and min_chars must be at least 1")
    rows = docs.select(
        F.struct("*").alias("document"), "doc_id", _base_position().alias("origin")
    )
    rows = lookup_join(
        rows, _find_lines_to_remove(docs, min_lines, min_chars), ["doc_id", "origin"]
    ).select(
        "document",
        _split_lines(F.col("document.text")).alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    text = F.when(F.size("removed") > 0, F.expr(_KEPT_TEXT)).otherwise(
        F.col("document.text")
    )
    return rows.withColumn("document", F.col("document").withField("text", text))


def _find_lines_to_remove(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    segments = materialize_as_table(_stretches(docs, min_lines, min_chars))
    suffixes = rank_suffixes(segments)
    suffix_array = build_suffix_array(suffixes)
    # A run of this many lines always qualifies, so longer runs are covered by overlapping matches.
    occurrences = find_repeat_occurrences(
        build_lcp_array(suffix_array, suffixes), max_depth=max(min_lines, min_chars)
    )
    by_position = occurrences.union(suffix_array.select("place", F.lit(0))).groupBy(
        "place.doc_id", "place.position"
    )
    repeats = by_position.agg(F.max("length").alias("repeated"))

    # A suffix represented by another position in the suffix array is a full-length duplicate.
    repeat_length = F.coalesce("repeated", "remaining")
    run_end = F.when(
        repeat_length >= F.col("needed"), F.col("position") + repeat_length
    )
    running_window = Window.partitionBy("doc_id").orderBy("position")
    line_number = F.pmod("position", F.lit(1 << _LINE_BITS))
    return (
        segments.join(repeats.hint("merge"), ["doc_id", "position"], "left")
        .withColumn("covered", F.max(run_end).over(running_window) > F.col("position"))
        .filter("covered")
        .groupBy("doc_id", (F.col("position") - line_number).alias("origin"))
        .agg(F.sort_array(F.collect_list(line_number.cast("int"))).alias("removed"))
    )


def _stretches(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return segments of consecutive non-unique lines as input sequences for the suffix array.

    ``needed`` is the minimum line count of a qualifying run starting at that line, or null if none.
    """
    split_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        _base_position().alias("origin"),
        _split_lines(F.col("text")).alias("lines"),
    )
    lines = materialize_as_table(
        split_docs.selectExpr(
            "doc_id", "origin", "posexplode(lines) AS (number, line)"
        ).selectExpr(
            "doc_id",
            "origin + number AS position",
            "xxhash64(line) AS symbol",
            # A line with a letter or digit satisfies min_chars on its own.
            f"if({_HAS_CONTENT}, {min_chars}, length(line) + 1) AS chars",
        )
    )
    duplicate_hashes = (
        lines.groupBy("symbol").count().filter("count > 1").drop("count").hint("merge")
    )
    duplicate_lines = (
        lookup_join(lines, duplicate_hashes, ["symbol"], "left_semi")
        .repartition("doc_id")
        .distinct()
    )

    # Gaps and islands: position minus row number is constant across consecutive lines.
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("position"))
    segment_window = Window.partitionBy("doc_id", "stretch")
    reverse_window = segment_window.orderBy(F.desc("position"))
    lookahead_window = segment_window.orderBy(F.desc("chars_left")).rangeBetween(
        0, min_chars - 1
    )
    min_run_length = F.greatest(F.count("*").over(lookahead_window), F.lit(min_lines))
    return (
        duplicate_lines.withColumn("stretch", F.col("position") - row_number)
        .withColumns(
            {
                "remaining": F.row_number().over(reverse_window),
                "chars_left": F.sum("chars").over(reverse_window),
                "length": F.count("*").over(segment_window),
            }
        )
        .withColumn("needed", F.when(F.col("chars_left") >= min_chars, min_run_length))
        .drop("stretch", "chars", "chars_left")
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _base_position() -> Column:
    return F.shiftleft(F.hash("text").cast("long"), _LINE_BITS)
