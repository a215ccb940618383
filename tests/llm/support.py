"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cuadre.operators.rows import create_local_df

# Names that could collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "fingerprint",
    "words",
    "row",
    "doc",
    "place",
    "label",
    "count",
    "size",
    "a.b",
)


def generate_text(
    num_words: int,
    seed: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sa"),
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (n % 11 == 10 or n == num_words - 1)
        for n, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "123 !!! 456"),
    (905, "solo"),
    (906, "Ünï  çödé ΟΔΟΣ İ 日本語のテキスト 🙂 é a\x1cb\x0bc\x00d"),
    (907, generate_text(30_000, seed=907)),
    (908, "z" * 50_000),
    (909, generate_text(40, seed=909)),
    (909, generate_text(40, seed=909)),
    (None, generate_text(40, seed=910)),
]


def make_corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a two-partition ``(doc_id, text)`` DataFrame with extra columns to test name collisions."""
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(2)
    return docs_df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def collect_ids(data: DataFrame | Sequence[tuple]) -> list[int | None]:
    rows = data.select("doc_id").collect() if isinstance(data, DataFrame) else data
    return sorted((row[0] for row in rows), key=str)


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
