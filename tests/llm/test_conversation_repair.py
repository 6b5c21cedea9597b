"""Tests for conversation repair. All chat turns and their defects are synthetic."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewtally.llm import conversation_repair
from crewtally.llm.conversation_repair import repair_conversations, repair_summary
from crewtally.llm.repair_grammar import END, STARTS, Parser, merge_cells
from tests.comparison import assert_same_rows
from tests.llm.conversations import find_min_cost_repair, summarize_conversations

TERMINALS = "suaoSUAOx"
PARSER = Parser()


@pytest.fixture(scope="module")
def conversations(spark):
    conflicting_columns = dict.fromkeys(
        ["part", "said", "seen", "cost", "audit", "plan", "a"], F.lit("extra")
    )
    schema = "conv_id long, turn long, role string, text string"
    return lambda rows: spark.createDataFrame(rows, schema).withColumns(
        conflicting_columns
    )


def get_best_parse(cell):
    return min(cell[symbol] for symbol in STARTS if symbol in cell)


def brute_force_repair(terminals: str) -> tuple[int, str]:
    insertions = [
        (5 * len(roles), "I" * len(roles), roles) for roles in ("", "u", "a", "ua")
    ]
    choices = [insertions]
    for terminal in terminals:
        penalty = 5 * terminal.isupper()
        keep_or_relabel = [
            (penalty, "K", terminal.lower()),
            (penalty + 1, "R", "u"),
            (penalty + 1, "R", "a"),
        ]
        choices += [[(2, "D", ""), *keep_or_relabel * (terminal != "x")], insertions]
    edit_scripts = (zip(*script, strict=True) for script in product(*choices))
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(costs), "".join(audit))
        for costs, audit, roles in edit_scripts
        if is_valid("".join(roles))
    )


def make_malformed_rows(seed: int, sizes: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    endings = [".", "!", "? \n\v", "", ",", ". "]
    rows = []
    for conv_id, size in zip([None, *range(len(sizes) - 1)], sizes, strict=True):
        for _ in range(size):
            turn = rng.choice([None, *[rng.randrange(-3, 2 * size)] * 9])
            texts = [None, " \t", *[f"é{rng.randrange(size)}{rng.choice(endings)}"] * 9]
            rows.append((conv_id, turn, rng.choice(roles), rng.choice(texts)))
    return rows


@settings(max_examples=60, deadline=None, database=None)
@given(st.text(TERMINALS, max_size=3))
def test_chart_parser_matches_brute_force(terminals):
    assert get_best_parse(PARSER.parse(terminals + END))[:2] == brute_force_repair(
        terminals
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(TERMINALS + "uaua", min_size=1, max_size=15), min_size=1, max_size=5
    )
)
def test_long_spans_and_merged_cells_match_reference_repair(chunks):
    texts = (
        "" if t == "x" else f"{n}{'.' * t.islower()}"
        for n, t in enumerate("".join(chunks))
    )
    cost, audit, _ = find_min_cost_repair(
        list(zip("".join(chunks).lower(), texts, strict=True))
    )
    assert get_best_parse(PARSER.parse("".join(chunks) + END))[:2] == (cost, audit)

    cells = [*map(PARSER.parse, chunks[:-1]), PARSER.parse(chunks[-1] + END)]
    merged_parse = get_best_parse(merge_cells(cells))
    audits = (
        cell[symbol].audit
        for cell, symbol in zip(cells, merged_parse.trail, strict=True)
    )
    assert (merged_parse.cost, "".join(audits)) == (cost, audit)


def test_repair_matches_hand_computed_example(conversations):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "user", "Hello?"),
        (3, "user", "Good morning."),
        (6, "user", "What time is it? "),
        (7, "assistant", " \n"),
        (8, "assistant", "Noon."),
        (9, "user", "And what"),
    ]
    [part] = repair_conversations(conversations([(1, *row) for row in turns])).collect()
    assert (part.is_whole, part.audit, part.cost) == (True, "KKDRKDKD", 7)
    assert (part.gaps, part.blank, part.duplicate, part.truncated, part.illegal) == (
        2,
        1,
        1,
        1,
        4,
    )
    expected_turns = [
        turns[0],
        turns[1],
        (3, "assistant", "Good morning."),
        turns[4],
        turns[6],
    ]
    assert list(map(tuple, part.turns)) == expected_turns


def test_malformed_rows_match_reference_with_single_shuffle(conversations):
    rows = make_malformed_rows(0, [*range(1, 16)] * 12 + [300])
    rows += [
        *rows[::7],
        (-1, None, None, None),
        (-2, 0, "user", "long " * 100_000 + "."),
    ]
    summary_df = repair_summary(repair_conversations(conversations(rows)))
    assert_same_rows(summary_df.collect(), summarize_conversations(rows))
    plan = (
        summary_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert repair_summary(repair_conversations(conversations([]))).collect() == []


@pytest.mark.usefixtures("many_partitions")
def test_splits_long_conversations_into_small_parts_without_changing_result(
    conversations, monkeypatch
):
    monkeypatch.setattr(conversation_repair, "FAN_IN", 6)
    rows = make_malformed_rows(1, [40, 600, 3, 9, 25])
    rows += [
        *rows[::5],
        *[(1, 4, "user", "Again.")] * 500,
        (0, 77, "user", "long " * 9_000 + "."),
    ]
    parts_df = repair_conversations(conversations(rows), part_bytes=2_000)
    assert_same_rows(repair_summary(parts_df).collect(), summarize_conversations(rows))
    assert parts_df.agg(F.max(F.size("turns"))).first()[0] <= 9
