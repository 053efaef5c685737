"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null, empty, whitespace-only, non-alphabetic and non-ASCII texts, plus one very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "12 345 ... #*$%&|<>",
    "one",
    "ÉCOLE école İstanbul ẞ ǅ no break\u0085here\x00nul\x1c",
    "日本語のテキスト 🙂🙂 é it's I'LL",
    "x" * 70_000,
)

# Extra column names that collide with the operators' temporary columns, plus one needing quoting.
CONFLICTING_COLUMNS = (
    "row facts content host line number words hash key path size sketch block band start"
    " length length_before document count quality place a.b"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate `n_words` random words. Texts with different seeds share no shingles."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=2 + i % 2)) for i in range(n_words)
    )


def make_documents_table(
    texts: Sequence[str | None], **overrides: Sequence
) -> pa.Table:
    """Build a documents table, defaulting to zero-based IDs and a single language and source."""
    defaults = {
        "doc_id": (range(len(texts)), pa.int64()),
        "text": (texts, pa.string()),
        "lang": (["en"] * len(texts), pa.string()),
        "source": (["site"] * len(texts), pa.string()),
        "n_chars": (
            [None if text is None else len(text) for text in texts],
            pa.int64(),
        ),
    }
    return pa.table(
        {
            name: pa.array(overrides.get(name, default), dtype)
            for name, (default, dtype) in defaults.items()
        }
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **overrides: Sequence
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, **overrides)).coalesce(3)


def make_edge_case_table() -> pa.Table:
    """Build a table with edge-case texts, a very long text, three identical rows and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        *[generate_text("again", 30)] * 3,
        generate_text("unnamed", 30),
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, 50, None]
    metadata_values = [None if doc_id in (0, None) else "en" for doc_id in ids]
    return make_documents_table(
        texts, doc_id=ids, lang=metadata_values, source=metadata_values
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def write_corpus(
    folder: Path,
    docs_table: pa.Table,
    benchmark_texts: Sequence[str | None] = (),
    quality: Sequence = (),
) -> str:
    """Write the corpus tables to `folder`. Benchmark item IDs and label document IDs start at 0."""
    tables = {
        "documents": docs_table,
        "benchmark": make_documents_table(benchmark_texts)
        .select([0, 1])
        .rename_columns(["item_id", "text"]),
        "labels": pa.table(
            [pa.array(range(len(quality)), pa.int64()), pa.array(quality, pa.int32())],
            ["doc_id", "quality"],
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str = "documents") -> dict[int, dict]:
    """Read a table from `data_dir` into a dict of rows keyed by `doc_id`."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }
