"""Helpers for building small test corpora. All texts, URLs and labels are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

LONG, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "toxic": pa.int32(), "quality": pa.int32()},
    "benchmark": {"item_id": LONG, "text": TEXT},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
}

EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "a", "\0", "😀 İß ǅ é 梦 x", "a" * 70_000]

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es".split(),
    "de": "sch ung keit ei ch ü ä ge be zu lich pf".split(),
    "fi": "aa kk lla ssa ii uu nen ko va tä mi yy".split(),
}


def generate_text(seed: object, n_words: int, language: str = "en") -> str:
    rng = random.Random(str(seed))
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def _to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(SCHEMAS[name], row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Return a corpus table as a multi-partition DataFrame. Omitted trailing columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows)).repartition(3)


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> Path:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, ())), corpus_dir / f"{name}.parquet"
        )
    return corpus_dir


def query_corpus(corpus_dir: Path, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
