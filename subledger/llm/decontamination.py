"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. It runs a
backward search for every benchmark window, locates the matches and merges them into spans.
Documents are never shuffled: only the benchmark is sent to executors, in chunks of bounded size.
"""

import math
import string
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.arrays import lengths_to_segment_ids, concat_ranges, find_runs
from subledger.llm.fm_index import FmIndex
from subledger.llm.texts import (
    Words,
    bounded_batches,
    code_point_offsets,
    split_words,
    chunk_texts,
    utf8_bytes,
)
from subledger.session import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = bytes(range(128)).translate(
    None, (string.ascii_letters + string.digits).encode()
)

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)

# End-of-document symbol in the index. Word symbols start at the next value.
_BOUNDARY = 1

_SHARD_BYTES, _BENCHMARK_BYTES = 2 << 20, 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = _SHARD_BYTES,
    benchmark_bytes: int = _BENCHMARK_BYTES,
) -> DataFrame:
    """Find where each document matches `window_words` consecutive words of a benchmark item.

    ASCII letters are lowercased, and non-alphanumeric ASCII characters act only as separators. An
    item shorter than `window_words` forms a single window. Returns `doc_id`, `text_hash`,
    `n_words`, `n_hit` (the number of matched words), the sorted distinct `item_ids` as strings, and
    the merged `spans`. Each span has zero-based, end-exclusive word and code point offsets.

    A benchmark larger than `benchmark_bytes` is searched in chunks, with one pass over the
    documents per chunk. Null and empty texts have no words, in either input. Items with a null id
    still match but are omitted from `item_ids`. Duplicate documents and documents with null ids
    each get an output row. Other columns are ignored. Empty `docs` produce an empty result, and an
    empty benchmark matches nothing.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    schema = f"doc_id long, text_hash long, n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"

    def search(items: DataFrame) -> DataFrame:
        windows = _BenchmarkWindows(items.toArrow(), window_words)
        return texts.mapInArrow(
            partial(_search_batches, windows=windows, shard_bytes=shard_bytes), schema
        )

    chunks = _split_benchmark(benchmark, benchmark_bytes)
    if len(chunks) == 1:
        matches = search(chunks[0])
    else:
        matches = _merge_passes([materialize(search(items)) for items in chunks])
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, s: n + s.end_word - s.first_word
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    return matches.select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
        "spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = _SHARD_BYTES,
    benchmark_bytes: int = _BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` would match, preserving all columns.

    Each row is filtered on its own text in the task that reads it, so there is no shuffle and ids
    may be null or duplicated. Each additional benchmark chunk adds a pass over the remaining rows.
    """
    for chunk_id, items in enumerate(_split_benchmark(benchmark, benchmark_bytes)):
        is_clean = _is_clean(
            _BenchmarkWindows(items.toArrow(), window_words), shard_bytes
        )
        docs = (materialize(docs) if chunk_id else docs).where(is_clean)
    return docs


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the `spans` returned by `find_contamination` from `text`. Null text stays null."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, ""))


class _BenchmarkWindows:
    """Sliding windows over benchmark items, as end offsets and lengths in a flat word array."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_words(items["text"].combine_chunks(), _SEPARATORS)
        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, window_words)
        num_windows = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        self.vocabulary = words.vocabulary
        self.word_ids = words.ids
        self.item_ids = items["item_id"].combine_chunks()
        self.items = lengths_to_segment_ids(num_windows)
        self.ends, self.lengths = (
            concat_ranges(words.offsets[:-1] + lengths, num_windows),
            lengths[self.items],
        )

    def symbols_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Map benchmark words to a shard's symbols, using 0 for out-of-vocabulary words."""
        indices = pc.index_in(vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        symbols = np.zeros(len(self.vocabulary), np.int64)
        symbols[indices[indices >= 0]] = np.flatnonzero(indices >= 0) + _BOUNDARY + 1
        return symbols[self.word_ids]


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items with non-null text into chunks of up to about `chunk_bytes`."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    (total_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    num_chunks = math.ceil((total_bytes or 1) / chunk_bytes)
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks))
    return [items.where(chunk_id == i).distinct() for i in range(num_chunks)]


def _search_batches(
    batches: Iterable[pa.RecordBatch], windows: _BenchmarkWindows, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in bounded_batches(batches, shard_bytes):
        keys = {name: shard[name] for name in ("doc_id", "text_hash")}
        yield pa.record_batch(keys | _search_shard(shard["text"], windows))


def _is_clean(windows: _BenchmarkWindows, shard_bytes: int) -> Column:
    @F.arrow_udf("int")
    def count_spans(texts: pa.Array) -> pa.Array:
        results = (
            _search_shard(texts[shard], windows)
            for shard in chunk_texts(texts, shard_bytes)
        )
        return pa.concat_arrays(
            [pc.list_value_length(result["spans"]) for result in results]
        )

    return count_spans("text") == 0


def _search_shard(texts: pa.Array, windows: _BenchmarkWindows) -> dict[str, pa.Array]:
    """Build an FM-index over `texts` and return each text's `n_words`, `spans` and `item_ids`."""
    words = split_words(texts, _SEPARATORS)
    index = FmIndex(np.insert(words.ids + _BOUNDARY + 1, words.offsets[1:], _BOUNDARY))
    rows, counts = index.search(
        windows.symbols_in(words.vocabulary), windows.ends, windows.lengths
    )

    # Deduplicate identical windows so that each distinct phrase is located only once.
    matches = np.flatnonzero(counts)
    matches = matches[np.lexsort((rows[matches], windows.lengths[matches]))]
    run_starts, run_lengths = find_runs(rows[matches], windows.lengths[matches])
    distinct_matches = matches[run_starts]
    phrase_ids = lengths_to_segment_ids(counts[distinct_matches])
    positions = index.locate(
        concat_ranges(rows[distinct_matches], counts[distinct_matches])
    )
    doc_idx = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions, "right")
        - 1
    )
    spans = _build_spans(
        texts, words, positions - doc_idx, windows.lengths[distinct_matches][phrase_ids]
    )

    doc_idx, phrase_ids = _distinct_pairs(doc_idx, phrase_ids)
    item_idx = windows.items[
        matches[concat_ranges(run_starts[phrase_ids], run_lengths[phrase_ids])]
    ]
    doc_idx, item_idx = _distinct_pairs(
        np.repeat(doc_idx, run_lengths[phrase_ids]), item_idx
    )
    item_ids = _to_list_array(doc_idx, windows.item_ids.take(item_idx), len(texts))
    return {
        "n_words": pa.array(np.diff(words.offsets)),
        "spans": spans,
        "item_ids": item_ids,
    }


def _build_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches into a list of spans per text."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
    run_starts, run_lengths = find_runs(
        doc_idx, np.cumsum(starts > np.roll(max_ends, 1))
    )
    doc_idx = doc_idx[run_starts]
    starts = starts[run_starts]
    ends = max_ends[run_starts + run_lengths - 1]
    data, text_offsets = utf8_bytes(texts)
    base, start, end = code_point_offsets(
        data,
        np.stack([text_offsets[doc_idx], words.starts[starts], words.ends[ends - 1]]),
    )
    spans = pa.StructArray.from_arrays(
        [
            starts - words.offsets[doc_idx],
            ends - words.offsets[doc_idx],
            start - base,
            end - base,
        ],
        ["first_word", "end_word", "start", "end"],
    )
    return _to_list_array(doc_idx, spans, len(texts))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _to_list_array(
    sorted_doc_idx: np.ndarray, values: pa.Array, num_docs: int
) -> pa.Array:
    offsets = np.searchsorted(sorted_doc_idx, np.arange(num_docs + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _merge_passes(passes: list[DataFrame]) -> DataFrame:
    """Merge each document's matches across all passes, preserving duplicate documents."""
    copy_index = F.explode(
        F.sequence(F.lit(1), (F.col("rows") / len(passes)).cast("long"))
    )
    return (
        reduce(DataFrame.union, passes)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
            F.flatten(F.collect_set("item_ids")).alias("item_ids"),
            F.count("*").alias("rows"),
        )
        .withColumn(
            "spans", F.aggregate("spans", F.array().cast(_SPANS_SCHEMA), _merge_span)
        )
        .withColumn("copy", copy_index)
    )


def _merge_span(spans: Column, span: Column) -> Column:
    last = F.try_element_at(spans, F.lit(-1))
    merged = last.withField("end_word", F.greatest(last.end_word, span.end_word))
    merged = merged.withField("end", F.greatest(last.end, span.end))
    extended = F.array_append(F.slice(spans, 1, F.size(spans) - 1), merged)
    return F.when(span.first_word <= last.end_word, extended).otherwise(
        F.array_append(spans, span)
    )
