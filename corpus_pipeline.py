"""Pipeline that turns raw documents into token IDs for training.

Each stage consumes the previous stage's output. All but the last only filter rows, and preserve
every input column regardless of its name. Rows with a null ID, language or source are filtered on
their text like any other. Documents with no letters are dropped in the second stage, and duplicates
in the third. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.llm.decontamination import drop_contaminated
from chartveil.llm.language import fit_language_model, identify_language
from chartveil.llm.pieces import round_trip_pieces
from chartveil.llm.queries import TOXICITY_THRESHOLD, read_table
from chartveil.llm.simhash import drop_near_duplicates
from chartveil.llm.toxicity import fit_toxicity, score_toxicity
from chartveil.llm.vocabulary import read_model
from chartveil.sources.locations import ScratchSpace


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labels in ``sf_dir``. Null text is kept."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(_pack_rows(docs), fit_toxicity(documents, labels))
    return scored.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to a language in the ``lang`` column."""
    identified = identify_language(_pack_rows(docs), fit_language_model(docs))
    return identified.filter(~F.col("rejected")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, ``n_tokens`` and an ``is_lossless`` round-trip flag."""
    decoded = round_trip_pieces(docs, read_model(spark))
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    new_columns = {"n_tokens": F.size("ids").cast("long"), "is_lossless": is_lossless}
    return decoded.withColumns(new_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Outputs are stored under ``spark.checkpoint.dir``, so losing an executor only requires
    recomputing part of one stage.
    """
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
