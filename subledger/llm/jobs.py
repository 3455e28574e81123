"""Jobs that run the operators on a directory of corpus tables with production settings.

Each job takes a SparkSession and the data directory. The tables are `documents` (doc_id, text,
lang), `labels` (doc_id, quality), `benchmark` (item_id, text), `embeddings` (vec_id, embedding)
and `pages` (page_id, url), each stored as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.decontamination import find_contamination
from subledger.llm.embeddings import find_near_duplicate_vectors
from subledger.llm.katz import KatzModel
from subledger.llm.language import identify_language, train_profiles
from subledger.llm.packing import tokenize_into_pieces, pack_pieces
from subledger.llm.pii import find_personal_data, train_tagger
from subledger.llm.pii_examples import build_weakly_labelled_examples
from subledger.llm.pii_patterns import KINDS
from subledger.llm.quality import train_quality_model, score_quality
from subledger.llm.sampling import is_held_out
from subledger.llm.simhash import near_duplicates
from subledger.llm.token_counts import count_tokens
from subledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_block_rules,
)

__all__ = [
    "benchmark_overlap",
    "embedding_groups",
    "languages",
    "likelihoods",
    "line_tokens",
    "packing_plan",
    "personal_data",
    "quality_scores",
    "simhash_groups",
    "url_verdicts",
]

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether to keep it."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a digest of the item IDs."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the pattern-matched spans."""
    docs = read(spark, data_dir, "documents")
    detections = find_personal_data(
        docs, train_tagger(build_weakly_labelled_examples(docs))
    )
    kinds = F.col("pattern_spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in KINDS
    ]
    digest = F.sha2(_format_spans("pattern_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = is_held_out(3)
    predictions = identify_language(docs, train_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def likelihoods(spark: SparkSession, data_dir: str, order: int = 2) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = is_held_out(5)
    model = KatzModel.train(docs.where(~held_out), order)
    scores = model.score_rows(docs)
    train_tokens = F.lit(model.lexicon.tokens).cast("long").alias("train_tokens")
    count_cols = "n_tokens", "n_known", train_tokens
    return scores.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens per line and between lines."""
    return count_tokens(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, holding out a third from training."""
    docs = read(spark, data_dir, "documents")
    held_out = is_held_out(3)
    model = train_quality_model(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, using `SITE_RULES` matches as labels for the rest."""
    labelled_pages = apply_site_rules(read(spark, data_dir, "pages"), SITE_RULES)
    return classify_urls(labelled_pages, mine_block_rules(labelled_pages))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences and a checksum."""
    pieces = tokenize_into_pieces(read(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _format_spans(spans: str) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
