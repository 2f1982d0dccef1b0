"""Small synthetic corpora and pure-Python reference implementations for operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.session import create_local_df

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "x", "É é É \x00 😀 a b", "w" * 5000]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "words size count start end digest node weight hash score lot part row key _row".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, length: int, vocab_size: int = 2000) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
    return words


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def assign_random_ids(rng: random.Random, values: list) -> dict:
    """Key the values by random IDs, including negative IDs and the 64-bit boundary values."""
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 10_000), len(values))][
        : len(values)
    ]
    return dict(zip(rng.sample(ids, len(ids)), values))


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node to its component ID (the smallest reachable ID) and its degree."""
    adjacency = {node: set() for node in ids}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {
        node: (component_ids[node], len(neighbours))
        for node, neighbours in adjacency.items()
    }
