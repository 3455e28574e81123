"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a text or language. The out-of-place distance between
a document and a language sums the rank differences of the document's n-grams in the two profiles.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.arrays import find_sorted_keys, find_runs, sum_by_key
from subledger.llm.texts import bounded_batches

UNDETERMINED = "und"

# Three 21-bit code points fit in a long, so n-grams can be encoded without hashing.
_MAX_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21

_SPACE = ord(" ")
_MAX_BATCH_BYTES = 1 << 20


class LanguageProfiles:
    """The ranked n-grams of each language."""

    def __init__(self, ranked_ngrams: dict[str, list[int]], size: int):
        self.languages = sorted(ranked_ngrams)
        self.size = size
        self._grams = np.array(sorted(set().union(*ranked_ngrams.values())), np.int64)
        # The default rank is large enough that a missing n-gram always gets the maximum penalty.
        self._ranks = np.full((len(self._grams), len(self.languages)), 2 * size)
        for column, language in enumerate(self.languages):
            rows = np.searchsorted(self._grams, ranked_ngrams[language])
            self._ranks[rows, column] = np.arange(len(rows))

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Compute the out-of-place distance from a document's profile to each language."""
        is_known, rows = find_sorted_keys(self._grams, profile)
        rank_diffs = np.abs(self._ranks[rows] - np.flatnonzero(is_known)[:, None])
        return np.minimum(rank_diffs, self.size).sum(
            axis=0
        ) + self.size * np.count_nonzero(~is_known)

    def nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score: 1 - distance / maximum possible distance."""
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(np.arange(len(ngrams)) - counts * len(ngrams))[: self.size]
        ]
        distances = self.distances(profile)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(profile)
        )


def train_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Rank the 1- to 3-grams of each `lang` by frequency over the full text of its documents.

    Counts are pre-aggregated within each task, so a dominant language does not cause skew. Only
    the top `size` n-grams per language are collected to the driver. Ties are broken by shorter
    n-gram, then by code point. Rows with a null `lang` or no letters are ignored, and duplicate
    rows are all counted.
    """
    labelled = docs.select("lang", "text").dropna()
    counts = labelled.mapInArrow(_count_by_language, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
    )
    top_ngrams = (
        ranked.where(F.col("rank") <= size).select("lang", "rank", "gram").collect()
    )
    profiles = defaultdict(list)
    for language, _, ngram in sorted(top_ngrams):
        profiles[language].append(ngram)
    return LanguageProfiles(profiles, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id`, its nearest language as `lang_pred`, and a `score` from 0 to 1.

    Predictions use only `text`, without truncation. Text that is null or has no letters gets `und`
    with score 0, as does all text if there are no language profiles. Ties are broken by language
    name. Duplicate rows and null IDs are preserved. Empty input returns no rows.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            ngram_counts = (counter.count(text.as_py() or "") for text in texts)
            yield pa.array(
                [profiles.nearest(*doc_counts) for doc_counts in ngram_counts],
                result_type,
            )

    return docs.select("doc_id", predict("text").alias("nearest")).select(
        "doc_id", "nearest.*"
    )


class _NgramCounter:
    """Counts character n-grams in a text's lowercased, space-padded alphabetic words."""

    def __init__(self):
        self._folded = np.zeros(0x110000, np.int32)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ascending order and their counts."""
        code_points = self._fold(np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"))
        is_letter = code_points != _SPACE
        ngrams = code_points
        in_word = is_letter[:-1] | is_letter[1:]
        all_ngrams = [code_points.compress(is_letter)]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngrams = ngrams[:-1] << _CODE_POINT_BITS | code_points[offset:]
            all_ngrams.append(ngrams.compress(in_word))
            in_word = in_word[:-1] & is_letter[offset:-1]
        all_ngrams = np.sort(np.concatenate(all_ngrams))
        starts, counts = find_runs(all_ngrams)
        return all_ngrams[starts], counts

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        normalised = self._folded.take(code_points)
        if normalised.all():
            return normalised.astype(np.int64)
        for code in np.unique(code_points[normalised == 0]).tolist():
            self._folded[code] = (
                ord(chr(code).lower()[0]) if chr(code).isalpha() else _SPACE
            )
        return self._fold(code_points)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for batch in batches:
        counts_by_language = defaultdict(list)
        for chunk in bounded_batches([batch], _MAX_BATCH_BYTES):
            texts_by_language = defaultdict(list)
            for language, text in zip(*chunk.to_pydict().values()):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                counts_by_language[language].append(counter.count(" ".join(texts)))
        for language, partial_counts in counts_by_language.items():
            ngrams, counts = map(np.concatenate, zip(*partial_counts))
            indices, sums = sum_by_key(ngrams, counts)
            columns = {
                "lang": pa.repeat(language, len(indices)),
                "gram": ngrams[indices],
                "n": sums,
            }
            yield pa.record_batch(columns)
