"""Classify document quality with interpretable rules over full-text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.arrays import lengths_to_segment_ids, find_runs, is_run_start
from subledger.llm.rule_ensemble import RuleEnsemble, fit_rules
from subledger.llm.sampling import bounded_sample
from subledger.llm.texts import split_words, chunk_texts, utf8_bytes

# Each class is measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(None, b".,!?'\"-():;"),
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_word_pairs",
)

_MAX_BATCH_BYTES = 1 << 20


def text_statistics(text: Column | str) -> Column:
    """Compute a text's `STATISTICS` as a struct column. All are 0 for a null or empty text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts, _MAX_BATCH_BYTES)
        return pa.concat_arrays([_measure(texts[chunk]) for chunk in chunks])

    return compute_statistics(text)


def train_quality_model(
    docs: DataFrame, labels_df: DataFrame, max_labels: int = 10_000
) -> RuleEnsemble:
    """Train a model to predict `quality` (0 or 1) on at most `max_labels` labelled documents.

    Labels that are null, have a null id or match no document are ignored. Rows are deduplicated,
    but conflicting labels are both kept. If only one class remains, the model predicts the smoothed
    class prior for every text; with no usable labels it predicts 0.5.
    """
    valid_df = (
        labels_df.select("doc_id", "quality")
        .where(F.col("quality").isin(0, 1))
        .distinct()
    )
    valid_df = valid_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels_df = F.broadcast(bounded_sample(valid_df, max_labels, "doc_id"))
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "quality", *STATISTICS)
        .limit(max_labels)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, examples["quality"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `predicted` (1 if `score` is at least 0.5).

    The score depends only on `text`, and null counts as empty. Duplicate rows and null ids are
    preserved, and empty input gives empty output.
    """
    features_df = docs.select("doc_id", text_statistics("text").alias("statistics"))
    scored_df = features_df.select(
        "doc_id", model.probability(F.col("statistics")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `min_score`. Preserves all columns and does not shuffle."""
    features_df = docs.select(
        F.struct("*").alias("row"), text_statistics("text").alias("statistics")
    )
    return features_df.where(
        model.probability(F.col("statistics")) >= min_score
    ).select("row.*")


def _measure(texts: pa.Array) -> pa.StructArray:
    data, offsets = utf8_bytes(texts)
    sizes = np.maximum(np.diff(offsets), 1)
    byte_counts = np.array(
        [np.bincount(t, minlength=256) for t in np.split(data, offsets[1:-1])]
    )
    features = {
        name: byte_counts[:, list(members)].sum(axis=1) / sizes
        for name, members in _BYTE_CLASSES.items()
    }

    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    lengths = words.ends - words.starts
    doc_idx = lengths_to_segment_ids(word_counts)
    vocab_size = len(words.vocabulary)

    def average_per_word(
        values: np.ndarray, segment_ids: np.ndarray = doc_idx
    ) -> np.ndarray:
        return np.bincount(segment_ids, values, len(texts)) / np.maximum(word_counts, 1)

    # Keys sort by document index first, so they stay aligned with `doc_idx` after sorting.
    keys = doc_idx * vocab_size + words.ids
    run_starts, term_counts = find_runs(np.sort(keys))
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, doc_idx[run_starts], term_counts)
    is_same_doc = doc_idx[1:] == doc_idx[:-1]
    bigrams = np.sort((keys[:-1] * vocab_size + words.ids[1:])[is_same_doc])
    features |= {
        "words": word_counts.astype(float),
        "word_length": average_per_word(lengths),
        "short_words": average_per_word(lengths <= 3),
        "distinct_words": average_per_word(
            np.ones(len(run_starts)), doc_idx[run_starts]
        ),
        "top_word": max_term_counts / np.maximum(word_counts, 1),
        "doubled_words": average_per_word(~is_run_start(keys)),
        "repeated_word_pairs": average_per_word(
            ~is_run_start(bigrams), doc_idx[1:][is_same_doc]
        ),
    }
    return pa.StructArray.from_arrays(
        [features[name] for name in STATISTICS], STATISTICS
    )
