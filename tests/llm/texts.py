"""Sample texts and comparison helpers for tests. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  we'LL 1234 x y z\x1c\x85 ΟΔΟΣ İstanbul é Å ǅ ½ 漢字かな 🙂👩‍💻 \x00",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> </w> \n\n  end  ",
]


def make_random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds produce texts with no passages in common."""
    rng = random.Random(seed)
    alphabet = "abdeghknprsuvwé"
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def replace_words(words: list[str], positions: Iterable[int], tag: object) -> str:
    """Join the words into a string, replacing those at the given positions with new tokens."""
    replaced_positions = set(positions)
    return " ".join(
        f"new{tag}x{i}" if i in replaced_positions else word
        for i, word in enumerate(words)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def assert_agrees_with_sql(
    df: DataFrame, statement: str, input_dir: Path, table: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{input_dir / table}.parquet'")
        expected = connection.sql(statement)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
