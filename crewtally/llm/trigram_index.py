"""A trigram inverted index, with Boolean trigram queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): every match of
``secret|token`` contains either sec, ecr, cre and ret, or tok, oke and ken, so other documents can
be skipped. Trigrams are lowercase ASCII, so one index serves all rules regardless of case.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns

# A subpattern that expands to more literal strings than this is treated as unknown text.
_MAX_EXPANSIONS = 12
# Syntax that Java and Python parse differently: class intersections, nested classes and \v.
_AMBIGUOUS = re.compile(r"&&|\[[^\]]*\[|\\v")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
ANY_DOCUMENT = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, falling back to ``ANY_DOCUMENT``."""
    try:
        return (
            ANY_DOCUMENT
            if _AMBIGUOUS.search(pattern)
            else _sequence_to_query(syntax.parse(pattern))
        )
    except re.error:
        return ANY_DOCUMENT


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build posting lists (``trigram``, ``block``, ``members``) for the given trigrams, or all.

    Each list is a bitmap of ids, stored 64 per row: bit ``i`` of ``members`` represents document
    ``64 * block + i``. This spreads even the most frequent trigram across rows, avoiding skew.
    """
    # Cast to binary because bytes, unlike characters, can be indexed in constant time.
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(lower(text)) AS octets"
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("octets") - 2, F.lit(1)))
    )
    postings_df = texts_df.withColumn("start", starts).selectExpr(
        "string(substring(octets, start, 3)) AS trigram", "doc_id"
    )
    if trigrams is not None:
        postings_df = postings_df.filter(F.col("trigram").isin(sorted(trigrams)))
    blocks = postings_df.groupBy("trigram", F.shiftright("doc_id", 6).alias("block"))
    return blocks.agg(F.expr("bit_or(shiftleft(1L, int(doc_id & 63))) AS members"))


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with the ``names`` of the matching queries."""
    posting_lists = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    results = [
        F.struct(*alias_columns(name=F.lit(n), members=_match_bitmap(q)))
        for n, q in queries.items()
    ]
    return (
        index.filter(
            F.col("trigram").isin(
                sorted(set().union(*map(trigrams_in, queries.values())))
            )
        )
        .groupBy("block")
        .agg(posting_lists.alias("lists"))
        .select("block", F.inline(F.array(*results)))
        .filter("members <> 0")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("getbit(members, bit) = 1")
        .groupBy(F.expr("block * 64 + bit").alias("doc_id"))
        .agg(F.collect_list("name").alias("names"))
    )


def _match_bitmap(query: Query) -> Column:
    """Compute a block's bitmap of matching documents by bitwise AND/OR of its posting lists."""
    if isinstance(query, str):
        return F.zeroifnull(F.try_element_at("lists", F.lit(query)))
    bitmaps = map(
        _match_bitmap,
        sorted(query.parts, key=lambda clause: sorted(trigrams_in(clause))),
    )
    if isinstance(query, AllOf):
        return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps)
    return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps)


def _sequence_to_query(sequence: Iterable[tuple]) -> Query:
    """Convert a parsed pattern to a query requiring one literal per expandable run of nodes."""
    clauses, literals = [], {""}
    for node in sequence:
        expansions = _expand_literals(*node)
        if (
            expansions is not None
            and len(literals) * len(expansions) <= _MAX_EXPANSIONS
        ):
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        else:
            clauses += [_literals_to_query(literals), _node_to_query(*node)]
            literals = expansions or {""}
    return _and_query([*clauses, _literals_to_query(literals)])


def _node_to_query(opcode, argument) -> Query:
    if opcode is syntax.BRANCH:
        return _or_query(map(_sequence_to_query, argument[-1]))
    is_repeat = opcode in (
        syntax.MAX_REPEAT,
        syntax.MIN_REPEAT,
        syntax.POSSESSIVE_REPEAT,
    )
    if opcode is syntax.SUBPATTERN or (is_repeat and argument[0] > 0):
        return _sequence_to_query(argument[-1])
    return ANY_DOCUMENT


def _expand_literals(opcode, argument) -> set[str] | None:
    """Return the lowercase strings a node can match, or None if unknown, non-ASCII or too many."""
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.IN:
        return _union_expansions([node] for node in argument)
    if opcode is syntax.BRANCH:
        return _union_expansions(argument[-1])
    if opcode is syntax.SUBPATTERN:
        return _union_expansions([argument[-1]])
    if opcode is syntax.MAX_REPEAT and argument[1] <= 3:
        return _union_expansions(
            list(argument[-1]) * n for n in range(argument[0], argument[1] + 1)
        )
    return None


def _union_expansions(alternatives: Iterable[Iterable[tuple]]) -> set[str] | None:
    all_literals: set[str] = set()
    for sequence in alternatives:
        literals = {""}
        for node in sequence:
            expansions = _expand_literals(*node)
            if (
                expansions is None
                or len(all_literals) + len(literals) * len(expansions) > _MAX_EXPANSIONS
            ):
                return None
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        all_literals |= literals
    return all_literals


def _literals_to_query(literals: set[str]) -> Query:
    minimal = (
        text
        for text in literals
        if not any(other in text for other in literals - {text})
    )
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    )


def _and_query(clauses: Iterable[Query]) -> Query:
    required = frozenset(clauses) - {ANY_DOCUMENT}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _or_query(clauses: Iterable[Query]) -> Query:
    alternatives = frozenset(clauses)
    if ANY_DOCUMENT in alternatives:
        return ANY_DOCUMENT
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)
