"""Test data helpers and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key doc node group shard route start count size row score place copies spans ids vector "
    "part digest weight target statistics y component_id kept blocks tile list page"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "é ß 漢字 🙂 İ",
    "\x00\x1c a b",
    "x" * 700,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def create_test_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding columns that collide with internal column names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    syllables = "ta ne ri on es al ko mi thé und zu ble ing a of".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators))
        .capitalize()
        .rstrip(" ,.\n")
        + "."
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def compute_components_and_degrees(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> tuple[list[set[int]], list[int]]:
    """Return each node's connected component and degree by checking all pairs."""
    components = [{node} for node in range(num_nodes)]
    degrees = [0] * num_nodes
    for i, j in combinations(range(num_nodes), 2):
        if has_edge(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if j not in components[i]:
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components, degrees


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def allocate_capped_budget(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate ``budget`` by weight, redistributing until no source exceeds twice its size."""
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            src: 2 * sizes[src]
            for src in uncapped
            if uncapped[src] * scale > 2 * sizes[src]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``, excluding the AQE initial plan section."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
