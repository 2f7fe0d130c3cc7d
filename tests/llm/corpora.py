"""Small test corpora. All texts, personal data and credentials in them are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "all blob_id contaminated copy count decoded doc fingerprint kept key log_ratio marked n_words "
    "original row scope score shard slot spans token_ids weight"
).split()


def generate_text(seed: int, word_count: int) -> str:
    """Generate random text that is unlikely to share a word sequence with another seed's text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdgklmnprstaeiou", k=3)) for _ in range(word_count)
    )


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and extract runs of letters, digits and non-ASCII characters."""
    return re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()


def document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return _table(
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Return :func:`document_table` as a DataFrame."""
    return spark.createDataFrame(document_table(rows))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a string column for each of ``CLASHING_NAMES`` to test column name collisions."""
    return docs.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def write_corpus(
    folder: Path,
    docs: Sequence = (),
    labels: Sequence = (),
    benchmark_items: Sequence = (),
) -> str:
    """Write a corpus to ``folder``, adding the ``CLASHING_NAMES`` columns to its documents."""
    table = document_table(docs)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(_table(LABEL_SCHEMA, labels), folder / "labels.parquet")
    pq.write_table(
        _table(BENCHMARK_SCHEMA, benchmark_items), folder / "benchmark.parquet"
    )
    return str(folder)


def read_stored_rows(
    folder: str, table_name: str = "documents", columns: Sequence[str] = ()
) -> list[tuple]:
    """Read ``columns`` of a stored table as row tuples, defaulting to the first two columns."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(zip(*table.select(list(columns) or [0, 1]).to_pydict().values()))


def write_edge_case_corpus(folder: Path) -> str:
    """Write a corpus with nulls, empty and huge texts, duplicate rows and ids, and edge cases."""
    shared_text = generate_text(1, 70)
    benchmark_text = generate_text(2, 30)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "two  words\n",
        "İK Ünï çödé 😀😀 中文\x00 \x1c it's we'll 'tis ''re   x\n\n y  ",
        "😀 a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 0000255.1.1.1 256.1.1.1 4111 1111-1111 1111 "
        "4111111111111112 +1 (555) 010-9999 +12345 +4111111111111111\n10.0.0.1@mail.test",
        "😀 PassWord = 'hunter2hunter2' token:short secret=token=abcdefgh API_KEY\": \""
        + "ab" * 20
        + " AKIAAKIA1234 AKIA"
        + "Z9" * 8
        + " "
        + "0" * 31
        + "\ntoken="
        + "f" * 32,
        "UNDER the\nMIT license; cc-by-nc CC BY NC. Apache License Version 2.0 under the mit",
        "a b c\n\n \na b c\n \nx #*$%&|<> y\na b c\r\n" + generate_text(3, 60),
        generate_text(4, 40) + " " + shared_text,
        shared_text.upper() + "\n" + generate_text(5, 40),
        generate_text(6, 100) + " " + benchmark_text.upper().replace(" ", ", "),
        generate_text(7, 60_000) + " last@line.test " + benchmark_text,
        "spam " * 3000,
        "a" * 100_000 + " @ " + "7" * 50_000,
    ]
    docs = [(doc_id, text) for doc_id, text in enumerate(texts)]
    docs += [
        docs[11],
        docs[11],
        (12, generate_text(8, 80)),
        (None, texts[13]),
        (None, generate_text(9, 80)),
    ]
    docs += [
        (-5, generate_text(10, 70), None, "web"),
        (2**62, generate_text(10, 70), "en", None),
        (None,) * 4,
    ]
    labels = [
        (3, 1),
        (3, 0),
        (4, 0),
        (4, 0),
        (11, 0),
        (12, 1),
        (0, 1),
        (5, None),
        (None, 1),
    ]
    benchmark_items = [
        (10, benchmark_text),
        (9, benchmark_text),
        (9, benchmark_text),
        (None, "spam spam"),
        (3, None),
        (4, "?"),
        (5, "Two"),
    ]
    return write_corpus(folder, docs, labels, benchmark_items)


def _table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
