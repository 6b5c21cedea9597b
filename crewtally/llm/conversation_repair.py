"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Spark detects each row's fault and applies the edits. Python receives only one character per row,
which it parses with the repair grammar (:mod:`crewtally.llm.repair_grammar`).

Conversations are processed in size-bounded *parts*. Most fit in one part and need a single shuffle.
The parts of longer conversations are parsed in separate tasks. Their parse cells are merged by tree
reduction, and the globally optimal choice is propagated back down as each part's *goal*. Splitting
does not change the result.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.llm import repair_grammar as grammar
from crewtally.llm.repair_grammar import Cell, Parser, Repair
from crewtally.llm.support.batches import batch_udf
from crewtally.skewsafe.joins import lookup_join
from crewtally.skewsafe.running import running_sum
from crewtally.sources.scratch import materialize_as_table

COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Number of adjacent cells merged by one task.
FAN_IN = 1024

_PART_KEYS = ["conv_id", "part"]
_SORT_COLUMNS = ["turn", "role", "text"]
_ROW_BYTES = "256L + octet_length(role) + octet_length(text)"
_FAULT_EXPR = r"""CASE
    WHEN NOT text RLIKE '[^\\x20\\x09-\\x0D]' THEN 'blank'
    WHEN seen THEN 'duplicate'
    WHEN right(btrim(text, ' \t\n\013\014\r'), 1) NOT IN ('.', '!', '?') THEN 'truncated'
END"""

_CELL_SCHEMA = (
    "array<struct<cost: long, audit: string, trail: array<string>, name: string>>"
)
_TRAIL_TYPE = pa.list_(pa.string())
_ENTRY_TYPE = pa.struct(
    {"cost": "int64", "audit": "utf8", "trail": _TRAIL_TYPE, "name": "utf8"}
)
_PLAN_SCHEMA = (
    "cost long, edits array<struct<edit: string, place: int, yields: string>>"
)
_EDIT_TYPE = pa.struct({"edit": "utf8", "place": "int32", "yields": "utf8"})
_PLAN_TYPE = pa.struct({"cost": "int64", "edits": pa.list_(_EDIT_TYPE)})


def repair_conversations(turns: DataFrame, part_bytes: int = 1 << 20) -> DataFrame:
    """Apply minimum-cost edits to each conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Each row gets the first fault that applies: ``blank`` (only ASCII whitespace), ``duplicate``
    (same role and text as an earlier row) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    Keeping a row costs 0, changing its role 1, deleting it 2 and inserting an empty turn 5. Blank
    and duplicate rows are always deleted, and retaining a truncated row costs an extra 5. Ties are
    broken by the smallest ``audit`` (the edits' initials, in order). Roles are identified by their
    first letter.

    Returns one row per ``conv_id`` and ``part`` (which gives the reading order) with ``is_whole``
    (true for single-part conversations), the repaired ``turns`` (inserted turns have a null
    ``turn``), the ``audit``, and counts that can be summed across parts: the faults, ``gaps``
    (missing turn numbers), ``illegal`` (invalid role transitions) and ``cost``. ``part_bytes``
    only affects where conversations are split.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated
    as empty, and a null ``conv_id`` as a regular id. A row is never split, regardless of its size.
    """
    coalesce_exprs = (f"coalesce({name}, '') AS {name}" for name in ("role", "text"))
    rows = turns.selectExpr("conv_id", "bigint(turn) AS turn", *coalesce_exprs)
    sizes = rows.groupBy("conv_id").agg(*alias_columns(size=f"sum({_ROW_BYTES})"))
    oversized_ids = materialize_as_table(
        sizes.filter(F.col("size") > part_bytes).select("conv_id")
    )
    parts = _build_single_parts(
        lookup_join(rows, oversized_ids, ["conv_id"], "left_anti")
    )
    if not oversized_ids.isEmpty():
        oversized_rows = lookup_join(rows, oversized_ids, ["conv_id"], "left_semi")
        parts = parts.unionByName(
            _with_goals(_split_into_parts(oversized_rows, part_bytes))
        )
    return _apply_repairs(parts)


def repair_summary(parts: DataFrame) -> DataFrame:
    """Aggregate :func:`repair_conversations` output into counts and an ``audit`` per conversation.

    ``repaired_sha256`` is the digest of the ``role:text`` lines. Partial digests cannot be combined,
    so the parts of a long conversation are streamed through a single task, one batch at a time.
    """
    lines_expr = "array_join(transform(turns, t -> t.role || ':' || t.text), '\\n')"
    parts = parts.withColumn("lines", F.expr(lines_expr).cast("binary"))
    single_part = parts.filter("is_whole").withColumn(
        "repaired_sha256", F.sha2("lines", 256)
    )
    multi_part = parts.filter("NOT is_whole")
    partitioned = multi_part.select(*_PART_KEYS, "audit", "lines").repartition(
        "conv_id"
    )
    digest_schema = single_part.select("conv_id", "audit", "repaired_sha256").schema
    digests = partitioned.sortWithinPartitions(_PART_KEYS).mapInArrow(
        _digests, digest_schema
    )
    totals = lookup_join(
        digests,
        multi_part.groupBy("conv_id").agg(*sum_columns(*COUNT_COLUMNS)),
        ["conv_id"],
        "inner",
    )
    columns = ["conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"]
    return single_part.select(columns).union(totals.select(columns))


def _build_single_parts(rows: DataFrame) -> DataFrame:
    """Build one part per conversation, with no preceding row and any legal goal allowed."""
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flagged = rows.repartition("conv_id").select(
        "*", *alias_columns(part="0L", copies="1L", seen=row_number > 1)
    )
    null_columns = alias_columns(
        turn_before="bigint(NULL)", role_before="string(NULL)", goal="string(NULL)"
    )
    return _aggregate_parts(flagged).select(
        "*", *null_columns, *alias_columns(is_last="true")
    )


def _split_into_parts(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations of any length into parts, each with the preceding row's turn and role."""
    distinct = materialize_as_table(
        rows.groupBy(rows.columns).agg(*alias_columns(copies="count(*)"))
    )
    distinct = distinct.withColumn("said", F.sha2("text", 256))
    message_keys = ["conv_id", "role", "said"]
    # Wrap turn in a struct so that nulls sort first instead of being ignored by min.
    first_turns = distinct.groupBy(message_keys).agg(
        *alias_columns(first="min(struct(turn))", uses="count(*)")
    )
    flagged = lookup_join(
        distinct, first_turns.filter("uses > 1"), message_keys
    ).select(
        "conv_id",
        *_SORT_COLUMNS,
        "copies",
        *alias_columns(seen="(struct(turn) > first) IS TRUE"),
    )
    with_offsets = running_sum(
        flagged, ["conv_id"], _SORT_COLUMNS, reached=F.expr(_ROW_BYTES)
    )
    with_offsets = with_offsets.withColumn(
        "part", F.expr(f"(reached - ({_ROW_BYTES})) DIV {part_bytes}")
    )
    parts = materialize_as_table(
        _aggregate_parts(with_offsets, next_part=f"max(reached) DIV {part_bytes}")
    )

    preceding_rows = parts.filter("next_part > part").select(
        "conv_id",
        *alias_columns(part="next_part"),
        *alias_columns(
            turn_before="element_at(said.turn, -1)",
            role_before="element_at(said.role, -1)",
        ),
    )
    last_parts = parts.groupBy("conv_id").agg(
        *alias_columns(part="max(part)", is_last="true")
    )
    parts = lookup_join(parts.drop("next_part"), preceding_rows, _PART_KEYS)
    return materialize_as_table(
        lookup_join(parts, last_parts, _PART_KEYS).fillna({"is_last": False})
    )


def _aggregate_parts(flagged: DataFrame, **extra_aggs: str) -> DataFrame:
    """Count each part's faults and collect its sorted rows, with their ``terminal``, as ``said``.

    Each row represents ``copies`` identical rows. All but the first copy are always deleted.
    """
    initial = F.left("role", F.lit(1))
    fault = F.col("fault")
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(grammar.OTHER)
    terminal = F.when(fault.isNull(), role).when(fault == "truncated", F.upper(role))
    row = F.struct(
        *_SORT_COLUMNS,
        "seen",
        "copies",
        *alias_columns(terminal=terminal.otherwise(grammar.UNUSABLE)),
    )
    fault_counts = alias_columns(
        blank="sum(if(fault = 'blank', copies, 0))",
        duplicate="sum(if(fault = 'blank', 0, copies - int(NOT seen)))",
        truncated="count_if(fault = 'truncated')",
    )
    grouped = flagged.withColumn("fault", F.expr(_FAULT_EXPR)).groupBy(_PART_KEYS)
    return grouped.agg(
        *fault_counts,
        *alias_columns(said=F.sort_array(F.collect_list(row)), **extra_aggs),
    )


def _terminals() -> Column:
    end_marker = F.when(F.col("is_last"), grammar.END)
    return F.concat_ws("", "said.terminal", end_marker)


def _with_goals(parts: DataFrame) -> DataFrame:
    """Add ``goal``, the nonterminal each part yields in its conversation's optimal repair."""
    parse_udf = batch_udf(partial(_parse_cells, Parser()), _CELL_SCHEMA)
    cells = parts.select(*_PART_KEYS, parse_udf(_terminals()).alias("cell"))
    return lookup_join(
        parts,
        _resolve_goals(cells, parts.agg(F.max("part")).first()[0]),
        _PART_KEYS,
        "inner",
    )


def _resolve_goals(cells: DataFrame, last_part: int) -> DataFrame:
    """Merge adjacent cells into spans, resolve those recursively, and propagate goals to the parts."""
    members = F.sort_array(F.collect_list(F.struct("part", "cell"))).alias("members")
    spans = cells.groupBy("conv_id", *alias_columns(span=f"part DIV {FAN_IN}")).agg(
        members
    )
    merged_cell = batch_udf(_merge_span_cells, _CELL_SCHEMA)("members.cell")
    spans = materialize_as_table(
        spans.select(
            "conv_id",
            *alias_columns(part="span", parts="members.part", cell=merged_cell),
        )
    )
    if last_part < FAN_IN:
        candidates = F.filter(
            "cell", lambda repair: repair["name"].isin(*grammar.STARTS)
        )
    else:
        spans = lookup_join(
            spans, _resolve_goals(spans, last_part // FAN_IN), _PART_KEYS, "inner"
        )
        candidates = F.filter("cell", lambda repair: repair["name"] == F.col("goal"))
    goals = F.arrays_zip("parts", F.array_min(candidates)["trail"])
    return spans.select("conv_id", F.inline(goals).alias("part", "goal"))


def _apply_repairs(parts: DataFrame) -> DataFrame:
    """Plan each part's edits and apply them to its rows."""
    plan = batch_udf(partial(_plan_edits, Parser()), _PLAN_SCHEMA)(_terminals(), "goal")
    legal_transitions = ", ".join(map(repr, grammar.LEGAL_TRANSITIONS))
    new_role = f"if(e.yields = '{grammar.USER}', 'user', 'assistant')"
    turns = f"""transform(filter(plan.edits, e -> e.edit <> 'D'), e -> struct(
        if(e.edit = 'I', NULL, said[e.place].turn) AS turn,
        if(e.edit = 'K', said[e.place].role, {new_role}) AS role,
        if(e.edit = 'I', '', said[e.place].text) AS text
    ))"""
    copies_deleted = "if(e.edit = 'I', '', repeat('D', int(said[e.place].copies - 1)))"
    illegal_count = _sum_over_adjacent_pairs(
        "role", f"int(left(a, 1) || left(b, 1) NOT IN ({legal_transitions}))"
    )
    extra_copies = F.expr("aggregate(said.copies, 0L, (n, copies) -> n + copies - 1)")
    output_columns = alias_columns(
        is_whole="is_last AND part = 0",
        turns=turns,
        audit=f"array_join(transform(plan.edits, e -> e.edit || {copies_deleted}), '')",
        gaps=_sum_over_adjacent_pairs("turn", "if(b > a, try_subtract(b, a + 1), 0)"),
        illegal=illegal_count + extra_copies,
        cost=F.col("plan.cost") + grammar.DELETE_COST * extra_copies,
    )
    planned = parts.withColumn("plan", plan)
    return planned.select(
        *_PART_KEYS, *output_columns, "blank", "duplicate", "truncated"
    )


def _sum_over_adjacent_pairs(column: str, pair_expr: str) -> Column:
    """Sum ``pair_expr`` over a part, where ``b`` is a row's value and ``a`` is the previous row's."""
    lagged = f"array_prepend(said.{column}, {column}_before)"
    pair_values = f"zip_with({lagged}, said.{column}, (a, b) -> {pair_expr})"
    return F.aggregate(
        F.expr(pair_values), F.lit(0).cast("long"), lambda acc, x: acc + F.zeroifnull(x)
    )


def _parse_cells(parser: Parser, terminals: pa.Array) -> pa.Array:
    return _cells_to_arrow(map(parser.parse, terminals.to_pylist()))


def _merge_span_cells(spans: pa.Array) -> pa.Array:
    def to_cell(entries: list[dict]) -> Cell:
        return {
            entry["name"]: Repair(entry["cost"], entry["audit"], ())
            for entry in entries
        }

    return _cells_to_arrow(
        grammar.merge_cells(map(to_cell, span.as_py())) for span in spans
    )


def _cells_to_arrow(cells: Iterator[Cell]) -> pa.Array:
    entries = [[(*repair, name) for name, repair in cell.items()] for cell in cells]
    return pa.array(entries, pa.list_(_ENTRY_TYPE))


def _plan_edits(parser: Parser, terminals: pa.Array, goals: pa.Array) -> pa.Array:
    """Return each part's cost and edits, with each edit's row index and resulting nonterminal."""
    plans = []
    for cell, goal in zip(
        map(parser.parse, terminals.to_pylist()), goals.to_pylist(), strict=True
    ):
        allowed_goals = grammar.STARTS if goal is None else (goal,)
        cost, audit, trail = min(
            repair for name, repair in cell.items() if name in allowed_goals
        )
        row_indices = accumulate((edit != "I" for edit in audit), initial=0)
        plans.append((cost, list(zip(audit, row_indices, trail, strict=False))))
    return pa.array(plans, _PLAN_TYPE)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each conversation's full audit and the SHA-256 of its lines. Parts must be sorted."""
    parts = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for part in conv_parts:
            audits.append(part["audit"][0].as_py())
            if lines := part["lines"][0].as_py():
                digest.update(separator + lines)
                separator = b"\n"
        columns = [conv_id, ["".join(audits)], [digest.hexdigest()]]
        yield pa.record_batch(columns, ["conv_id", "audit", "repaired_sha256"])
