"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.schemas import schema_of
from tests.support import make_arrow_table, data_dir, make_dataframe

DOCUMENT_SCHEMA = schema_of(
    doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "two\twords\n",
    "İSTANBUL ÉCOLE Straße Kelvin no break 東京 😀😀 nul\x00byte",
    "it's they'll  'd ''s\n\n  x <|endoftext|> 12²",
    "x" * 30_000,
    "again and " * 20_000,
]

# Column names used by the operators themselves, for testing name collisions.
_CONFLICTING_COLUMNS = "row score kept labels line site size version digest words ids group kind trained n_lines draw a.b".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate lines of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(
            rng.choices(
                ["ta", "ner", "ing", "sho", "mi", "ble", "ost", "ru", "wh", "ed"], k=3
            )
        )
        return (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else synthetic_word
        )

    return "".join(
        generate_word() + (".\n" if i % 16 == 15 else " ") for i in range(num_words)
    ).strip()


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "site"}
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows covering edge-case texts, a duplicate row, a duplicate ID, a null ID, and an all-null row."""
    rows = make_document_rows([*EDGE_CASE_TEXTS, generate_text(1), generate_text(2)])
    null_row = dict.fromkeys(DOCUMENT_SCHEMA.names)
    return [
        *rows,
        rows[-1],
        {**rows[-1], "text": generate_text(3)},
        {**null_row, "text": generate_text(4)},
        null_row,
    ]


def documents(
    spark: SparkSession, rows: Iterable[dict], clashing: bool = False
) -> DataFrame:
    docs = make_dataframe(spark, DOCUMENT_SCHEMA, rows).coalesce(2)
    return (
        docs.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def write_corpus(folder, rows: Iterable[dict]) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), folder / "documents.parquet"
    )
    return str(folder)


def read_fixture_rows(scale: str = "sf0.001", table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def tokenize(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()
