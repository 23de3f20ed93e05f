"""Helpers for building small test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "É é\xa0é é 😀 \ufeff\x00 \x1f",
    "a b c d",
    "a  b\nc\td ",
    "x " * 300,
    "line one\nline one\n\n \nline one \r\nline one",
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from one source, with IDs starting at 0."""
    return make_df(
        spark,
        [(i, text, "en", "web", None) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def write_input_table(df: DataFrame, input_dir, table_name: str = "documents") -> str:
    """Write a DataFrame as a Parquet input table and return the directory to pass to a query."""
    pq.write_table(df.toArrow(), input_dir / f"{table_name}.parquet")
    return str(input_dir)


def read_sample_rows(
    table_name: str = "documents", scale: str = "sf0.01"
) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def read_sample_texts() -> list[str]:
    return [row["text"] for row in read_sample_rows()]


def generate_words(rng: random.Random, n_words: int, length: int = 5) -> list[str]:
    """Generate random lowercase words within two characters of ``length``."""
    lengths = (rng.randint(length - 2, length + 2) for _ in range(n_words))
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=k)) for k in lengths]


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
