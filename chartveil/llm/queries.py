"""Queries that run each operator on a directory of corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.llm.decontamination import flag_contamination
from chartveil.llm.language import fit_language_model, identify_language
from chartveil.llm.main_text import bootstrap_extractor, extract_main_text
from chartveil.llm.neighbours import (
    build_index,
    choose_effort,
    search,
    select_valid_vectors,
)
from chartveil.llm.pieces import round_trip_pieces
from chartveil.llm.simhash import group_near_duplicates
from chartveil.llm.token_counts import count_tokens
from chartveil.llm.toxicity import fit_toxicity, score_toxicity
from chartveil.llm.url_filter import UrlRule, apply_url_rules
from chartveil.llm.vocabulary import read_model
from chartveil.sources.locations import PathLike

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, source: PathLike, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, source: PathLike) -> DataFrame:
    """Allow or block each page based on the longest rule matching its URL."""
    verdicts = apply_url_rules(read_table(spark, source, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, source: PathLike) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, source, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_main_texts(spark: SparkSession, source: PathLike) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, source, "pages")
    extracted = extract_main_text(pages, bootstrap_extractor(pages))
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def piece_round_trips(
    spark: SparkSession, source: PathLike, model: PathLike | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and hash the ids and the decoded text."""
    documents = read_table(spark, source, "documents")
    return round_trip_pieces(documents, read_model(spark, model)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, source: PathLike, model: PathLike | None = None
) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    counts = count_tokens(
        read_table(spark, source, "documents"), read_model(spark, model)
    )
    return counts.select("doc_id", "n_pre_tokens", "n_tokens")


def simhash_groups(spark: SparkSession, source: PathLike) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group id."""
    groups = group_near_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, source: PathLike) -> DataFrame:
    """Flag documents containing benchmark items, and report the item with highest containment."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(documents, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def document_languages(spark: SparkSession, source: PathLike) -> DataFrame:
    """Predict each document's language, holding out 25% of the labels for evaluation."""
    documents = read_table(spark, source, "documents")
    held_out = _in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    return identify_language(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "rejected",
    )


def nearest_neighbours(spark: SparkSession, source: PathLike, k: int = 20) -> DataFrame:
    """Find the top ``k`` inner-product neighbours of each embedding whose id is divisible by 20."""
    index = build_index(select_valid_vectors(read_table(spark, source, "embeddings")))
    queries = index.entries.select("vec_id", "vector").filter(F.col("vec_id") % 20 == 0)
    effort, recall = choose_effort(index, queries, k)
    return search(index, queries, k, effort).withColumn(
        "measured_recall", F.lit(recall)
    )
