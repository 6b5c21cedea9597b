"""Reference implementation of conversation repair using a role state machine, not a grammar."""

import hashlib
from collections import defaultdict
from itertools import pairwise

# Valid transitions and end states. Each state is a role's initial, or "" for the start state.
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ACCEPTING_STATES = ("", "a")
NEW_ROLES = ("user", "assistant")


def find_violations(messages: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in messages:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in seen}
        checks["truncated"] = last_char not in ".!?"
        violations.append(
            next((name for name, violated in checks.items() if violated), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(
    messages: list[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the cost, audit string and repaired messages of the minimum-cost repair."""

    def extend_paths(paths, edit_cost, edit, role, text):
        return [
            (role[0], (cost + edit_cost, audit + edit, [*turns, (role, text)]))
            for state, (cost, audit, turns) in paths
            if role and role[0] in ROLE_TRANSITIONS[state]
        ]

    def add_insertions_and_prune(paths):
        for role in NEW_ROLES * 2:
            paths = paths + extend_paths(paths, 5, "I", role, "")
        return list(dict(sorted(paths, reverse=True)).items())

    paths = add_insertions_and_prune([("", (0, "", []))])
    for (role, text), violation in zip(
        messages, find_violations(messages), strict=True
    ):
        next_paths = [
            (state, (cost + 2, audit + "D", turns))
            for state, (cost, audit, turns) in paths
        ]
        if violation in (None, "truncated"):
            penalty = 5 if violation else 0
            next_paths += extend_paths(paths, penalty, "K", role, text)
            next_paths += [
                path
                for new_role in NEW_ROLES
                for path in extend_paths(paths, penalty + 1, "R", new_role, text)
            ]
        paths = add_insertions_and_prune(next_paths)
    return min(repair for state, repair in paths if state in ACCEPTING_STATES)


def summarize_conversations(rows: list[tuple]) -> list[tuple]:
    """Return one repair summary per conversation from (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    summaries = []
    for conv_id, conv_rows in conversations.items():
        messages = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {
            turn for has_turn_number, turn, *_ in conv_rows if has_turn_number
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_violations(messages).count, ("blank", "duplicate", "truncated")
        )
        transitions = [a[:1] + b[:1] for (a, _), (b, _) in pairwise(messages)]
        illegal_count = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        cost, audit, repaired = find_min_cost_repair(messages)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        summaries.append(
            (conv_id, gaps, *violation_counts, illegal_count, cost, audit, digest)
        )
    return summaries
