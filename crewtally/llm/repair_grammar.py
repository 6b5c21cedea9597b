"""Find the minimum-cost edits that make a conversation's role order valid, by weighted CYK parsing.

Valid sequences of role initials match ``(s?(ua)+)?``. The grammar is in Chomsky normal form. Each
nonterminal represents a valid span of roles and is named by its first and last initial; ``NOTHING``
represents a fully deleted span. Terminal rules are single-row edits.

A *cell* maps each nonterminal to the minimum (cost, audit) that transforms a span of rows into it.
Spans are combined bottom-up by length. Insertions consume no row, so they are handled by taking the
insertion closure of each terminal's cell, which also makes all longer cells closed under insertion.
Insertions go before a row or before ``END``. No audit of a span before ``END`` is therefore a
prefix of another, so concatenating lexicographically minimal audits gives a minimal audit.
"""

from collections.abc import Iterable
from typing import NamedTuple

KEEP_COST = 0
REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATED_COST = 5

# A terminal is a role initial or OTHER (uppercase if the row is truncated), UNUSABLE, or END.
OTHER, UNUSABLE, END = "o", "x", "$"

NOTHING = ""
SYSTEM = "ss"
USER = "uu"
ASSISTANT = "aa"
NONTERMINALS = (NOTHING, SYSTEM, USER, ASSISTANT, "su", "sa", "ua", "au")
#: Start symbols: the nonterminals accepted for a complete conversation.
STARTS = (NOTHING, "ua", "sa")
LEGAL_TRANSITIONS = ("su", "ua", "au")

# Binary production rules, as (head, left, right).
_RULES = [
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left in NONTERMINALS
    for right in NONTERMINALS
    if NOTHING in (left, right) or left[-1] + right[0] in LEGAL_TRANSITIONS
]

# Every subspan of a valid span has a nonterminal, so any single split yields the exact cell.
# Spans up to this length try every split; longer ones are split once to keep parsing linear.
CHART_WIDTH = 12
# The chart cache is cleared once it exceeds this many cells.
_MAX_CELLS = 20_000


class Repair(NamedTuple):
    cost: int
    #: The edit script, one initial per operation: Keep, Rerole, Delete or Insert.
    audit: str
    #: The nonterminal produced by each operation in the audit.
    trail: tuple[str, ...]


Cell = dict[str, Repair]

# The cell for an empty span.
_INSERTIONS = {NOTHING: Repair(0, "", ())} | {
    turn: Repair(INSERT_COST, "I", (turn,)) for turn in (USER, ASSISTANT)
}


class Parser:
    """A CYK parser that caches cells by their terminals for reuse across conversations."""

    def __init__(self):
        self._chart: dict[str, Cell] = {}

    def parse(self, terminals: str) -> Cell:
        """Parse a non-empty sequence of terminals and return its cell."""
        chunk_starts = range(0, len(terminals), CHART_WIDTH)
        return _reduce_pairwise(
            [
                self._charted(terminals[start : start + CHART_WIDTH])
                for start in chunk_starts
            ]
        )

    def _charted(self, terminals: str) -> Cell:
        chart = self._chart
        if terminals in chart:
            return chart[terminals]
        if len(chart) > _MAX_CELLS:
            chart.clear()
        for length in range(1, len(terminals) + 1):
            spans = {
                terminals[start : start + length]
                for start in range(len(terminals) - length + 1)
            }
            for span in spans.difference(chart):
                splits = [
                    (chart[span[:split]], chart[span[split:]])
                    for split in range(1, length)
                ]
                chart[span] = (
                    _apply_binary_rules(splits)
                    if splits
                    else _insertion_closure(_terminal_edits(span))
                )
        return chart[terminals]


def merge_cells(cells: Iterable[Cell]) -> Cell:
    """Merge the cells of adjacent spans, recording one audit character and nonterminal per span.

    The character is the rank of the span's audit, which preserves the ordering of the full audits.
    """
    ranked_cells = []
    for cell in cells:
        audits = sorted({repair.audit for repair in cell.values()})
        ranked_cells.append(
            {
                symbol: Repair(r.cost, str(audits.index(r.audit)), (symbol,))
                for symbol, r in cell.items()
            }
        )
    return _reduce_pairwise(ranked_cells)


def _terminal_edits(terminal: str) -> Cell:
    """Apply the terminal rules and return the possible repairs for a single row."""
    if terminal == END:
        return {NOTHING: _INSERTIONS[NOTHING]}
    cell = {NOTHING: Repair(DELETE_COST, "D", (NOTHING,))}
    if terminal != UNUSABLE:
        penalty = TRUNCATED_COST * terminal.isupper()
        original_turn = 2 * terminal.lower()
        cell |= {
            turn: Repair(REROLE_COST + penalty, "R", (turn,))
            for turn in (USER, ASSISTANT)
        }
        if original_turn in NONTERMINALS:
            cell[original_turn] = Repair(KEEP_COST + penalty, "K", (original_turn,))
    return cell


def _insertion_closure(cell: Cell) -> Cell:
    """Compute the insertion closure by prepending turns to the span until no entry improves."""
    while (updated := _apply_binary_rules([(_INSERTIONS, cell)])) != cell:
        cell = updated
    return cell


def _apply_binary_rules(splits: Iterable[Iterable[Cell]]) -> Cell:
    """Apply binary rules to (left, right) cell pairs, keeping the best repair per nonterminal."""
    cell: Cell = {}
    for left_cell, right_cell in splits:
        for head, left, right in _RULES:
            a = left_cell.get(left)
            b = right_cell.get(right)
            best = cell.get(head)
            if a and b and (best is None or a.cost + b.cost <= best.cost):
                repair = Repair(a.cost + b.cost, a.audit + b.audit, a.trail + b.trail)
                cell[head] = min(best or repair, repair)
    return cell


def _reduce_pairwise(cells: list[Cell]) -> Cell:
    """Merge adjacent cells pairwise, doubling the span length until one cell remains."""
    while len(cells) > 1:
        pairs = (cells[i : i + 2] for i in range(0, len(cells), 2))
        cells = [
            _apply_binary_rules([pair]) if len(pair) == 2 else pair[0] for pair in pairs
        ]
    return cells[0]
