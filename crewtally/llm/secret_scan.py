"""Detect credentials with regular expressions, using a trigram index to prefilter documents.

Rules with no required trigram run in the scan stage. A Bloom filter of the index candidates then
blanks the other texts, so only candidate texts go through the join. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.llm.support.key_filter import with_bloom_match
from crewtally.llm.trigram_index import (
    ANY_DOCUMENT,
    build_index,
    search_index,
    build_trigram_query,
    trigrams_in,
)
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize_as_table


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match whose ``group`` is shorter than
    ``min_length`` is dropped, but still consumes its input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer +[A-Za-z0-9._~+/-]{32,}=*"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row, with each secret's ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by
    rule. A rule with no required trigram runs on every text. Pass a materialized ``index`` of the
    same documents (``trigram_index.build_index``) to try new rules without reindexing.

    Null text is treated as empty. Rows are scanned independently; those with a null id are checked
    against every rule because the index cannot reference them.
    """
    queries = {rule.pattern: build_trigram_query(rule.pattern) for rule in rules}
    queries = {
        pattern: query for pattern, query in queries.items() if query != ANY_DOCUMENT
    }
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def span_column(rule_index: int, rule: Rule) -> Column:
        has_match = F.col("text").rlike(rule.pattern)
        if rule.pattern in queries:
            is_candidate = F.col("doc_id").isNull() | F.array_contains(
                "names", rule.pattern
            )
            has_match = F.when(is_candidate, has_match)
        return F.when(has_match, _find_spans(rule, rule_index)).alias(
            f"spans_{rule_index}"
        )

    def span_columns(indexed: bool) -> list[Column]:
        return [
            span_column(i, r)
            for i, r in enumerate(rules)
            if (r.pattern in queries) == indexed
        ]

    scanned = texts.select("*", *span_columns(indexed=False))
    if queries:
        if index is None:
            index = build_index(texts, set().union(*map(trigrams_in, queries.values())))
        candidates = materialize_as_table(search_index(index, queries))
        scanned = with_bloom_match(scanned, candidates.select("doc_id"), "is_likely")
        scanned = scanned.withColumn(
            "text", F.expr("if(is_likely OR doc_id IS NULL, text, '')")
        )
        scanned = lookup_join(scanned, candidates, ["doc_id"]).select(
            "*", *span_columns(indexed=True)
        )

    span_column_names = [f"spans_{rule_index}" for rule_index in range(len(rules))]
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*span_column_names))))
    spans = F.transform(
        sorted_spans,
        lambda s: F.struct(*alias_columns(kind=s.kind, start=s.start, end=s.end)),
    )
    return scanned.select("doc_id", spans.alias("spans"))


def _find_spans(rule: Rule, rule_index: int) -> Column:
    """Return the match spans of a rule in a text known to contain a match.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    segments = F.transform(
        matches,
        lambda match: F.struct(
            (F.length(match.gap) + F.length(match.whole)).alias("end"),
            F.length(match.whole).alias("size"),
            (F.length(match.value) >= rule.min_length).alias("passes"),
        ),
    )
    return F.transform(
        F.filter(_cumulative_ends(segments), lambda span: span.passes),
        lambda span: F.struct(
            *alias_columns(
                start=span.end - span.size,
                nth=F.lit(rule_index),
                kind=F.lit(rule.kind),
                end=span.end,
            )
        ),
    )


def _cumulative_ends(segments: Column) -> Column:
    """Compute the prefix sum of ``end`` by stride doubling, as appending takes quadratic time."""

    def prefix_sum_step(sums: Column, stride: Column) -> Column:
        def add_preceding(segment: Column, index: Column) -> Column:
            return segment.withField(
                "end", segment.end + F.zeroifnull(F.get(sums, index - stride).end)
            )

        return F.when(
            stride < F.size(sums), F.transform(sums, add_preceding)
        ).otherwise(sums)

    return F.aggregate(
        F.lit([1 << power for power in range(31)]), segments, prefix_sum_step
    )
