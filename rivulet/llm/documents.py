"""Reading documents and passing them to Python tasks as Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def id_and_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text``, the text as its UTF-8 bytes; null texts are empty.

    Only these two columns are read, whatever else the table holds.
    """
    text = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    return docs.select(docs[id_col].cast("bigint").alias("doc_id"), text.alias("text"))


def pieces(batch: pa.RecordBatch, most_bytes: int = 1 << 20) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of a batch in runs of about ``most_bytes``, texts whole."""
    ids, texts = batch.column(0).to_pylist(), batch.column(1)
    start, held = 0, 0
    out: list[bytes] = []
    for i in range(len(ids)):
        text = texts[i].as_py()
        if out and held + len(text) > most_bytes:
            yield ids[start:i], out
            start, held, out = i, 0, []
        out.append(text)
        held += len(text)
    if out:
        yield ids[start:], out


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    with open(vocabulary_path(name, folder), "rb") as f:
        return f.read()
