"""Builders for small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.rows import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Null, empty and blank text, unusual separators, non-ASCII case mappings and multibyte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "a\x0bb\x0cc\x1cd\xa0e\x00f",
    "İ ẞ K Éé",
    "𝔽 字 🙂\n\n🙂\n🙂",
]

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu we".split()


def generate_words(
    n_words: int, seed: object, syllables: list[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object, syllables: list[str] = _SYLLABLES) -> str:
    return " ".join(generate_words(n_words, seed, syllables))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def make_document_rows(texts: Iterable[str | None], **columns: Iterable) -> list[dict]:
    """Build one row per text, using its index as ``doc_id``."""
    rows = [
        {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in enumerate(texts)
    ]
    for name, values in columns.items():
        rows = [row | {name: value} for row, value in zip(rows, values)]
    return rows


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    return make_df(
        spark, SCHEMAS["documents"], make_document_rows(texts, **columns)
    ).coalesce(2)


def make_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in enumerate(labels)]
    return make_df(spark, "doc_id bigint, label int", rows)


def make_benchmark_df(
    spark: SparkSession, items: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(
        spark, SCHEMAS["benchmark"], [{"item_id": n, "text": text} for n, text in items]
    )


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write the corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))
