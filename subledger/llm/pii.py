"""Detect and redact PII using regex patterns supplemented by a character-level tagger.

Each text is tagged in full, using overlapping windows that are decoded in batches. The predicted
spans are then reconciled per document: overlapping spans of the same kind are merged, and conflicts
between kinds are resolved by selecting the non-overlapping set with the highest total support.
"""

import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from subledger.llm.pii_patterns import (
    KINDS,
    SPANS_SCHEMA,
    SPANS_TYPE,
    Span,
    is_plausible,
    find_pattern_spans,
)
from subledger.llm.sampling import bounded_sample
from subledger.llm.tagger import Tagger
from subledger.llm.texts import chunk_texts
from subledger.session import materialize

# Each ASCII character has its own symbol and all others share one. Texts are padded with newlines.
_BEYOND_ASCII, _PADDING = 128, b"\n"
_SYMBOL_OF_FIRST_BYTE = bytes(min(byte, _BEYOND_ASCII) for byte in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_WINDOW, _MARGIN, _WINDOWS_AT_ONCE = 320, 24, 384
_TRAINING_WINDOW, _TRAINING_BATCH = 64, 48
_TAGGING_BATCH_SIZE = 4 << 20


def train_tagger(
    examples_df: DataFrame,
    max_examples: int = 2000,
    steps: int = 400,
    hidden_size: int = 10,
) -> Tagger | None:
    """Train a tagger on at most `max_examples` short texts with `spans` of (kind, start, end).

    Training is deterministic. Returns None if there are no labelled spans, in which case PII
    detection uses only the regex patterns.
    """
    valid_df = materialize(
        examples_df.select("text", F.col("spans").cast(SPANS_SCHEMA)).dropna()
    )
    sample = bounded_sample(valid_df, max_examples, "text").toArrow().to_pylist()
    padding = _PADDING * (_TRAINING_WINDOW // 4)
    texts = [padding + _encode_symbols(row["text"]) for row in sample]
    symbols = np.frombuffer(b"".join(texts) + 4 * padding, np.uint8)
    tags = np.zeros(len(symbols), np.int8)
    for row, offset in zip(
        sample, lengths_to_offsets([len(text) for text in texts]) + len(padding)
    ):
        for span in row["spans"]:
            tags[offset + span["start"] : offset + span["end"]] = (
                KINDS.index(span["kind"]) + 1
            )
    if not tags.any():
        return None
    tagger = Tagger(_symbol_features(), len(KINDS) + 1, hidden_size, inputs=6)
    tagger.fit(_training_batches(symbols, tags), steps)
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Return each row's `doc_id`, `pattern_spans` and all `spans`, both sorted by kind and start.

    The tagger only adds spans: it never modifies or duplicates a pattern match, and its spans must
    pass `is_plausible`. A null or empty text has no spans. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input gives empty output.
    """

    @F.arrow_udf(f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}")
    def detect_pii(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"pattern_spans": SPANS_TYPE, "spans": SPANS_TYPE})
        return pa.array(
            [
                (pattern_spans, spans)
                for _, pattern_spans, spans in _find_spans(texts, tagger)
            ],
            result_type,
        )

    return docs.select("doc_id", detect_pii("text").alias("found")).select(
        "doc_id", "found.*"
    )


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans collapse into one placeholder, named after the first. All rows and columns
    are preserved, and a null text stays null.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        masked = (
            text and _mask_spans(text, spans)
            for text, _, spans in _find_spans(texts, tagger)
        )
        return pa.array(masked, pa.string(), size=len(texts))

    return docs.withColumn("text", redact_texts("text"))


def tag_texts(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Return the tagger's reconciled spans for each text, independent of the rest of the batch."""
    stride = _WINDOW - 2 * _MARGIN
    lengths = np.array([len(text) for text in texts])
    counts = -(-lengths // stride)
    padded = [
        (_PADDING * _MARGIN + _encode_symbols(text)).ljust(
            count * stride + 2 * _MARGIN, _PADDING
        )
        for text, count in zip(texts, counts)
    ]
    symbols = np.frombuffer(b"".join(padded).ljust(_WINDOW), np.uint8)
    doc_idx = lengths_to_segment_ids(counts)
    offsets = concat_ranges(np.zeros_like(counts), counts) * stride
    starts = lengths_to_offsets([len(text) for text in padded])[doc_idx] + offsets

    candidates = defaultdict(list)
    for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
        windows = sliding_window_view(symbols, _WINDOW)[
            starts[batch_start : batch_start + _WINDOWS_AT_ONCE]
        ]
        tags = tagger.decode(np.ascontiguousarray(windows.T))
        for window in np.flatnonzero(tags.any(axis=0)):
            doc, offset = doc_idx[batch_start + window], offsets[batch_start + window]
            candidates[doc] += _propose_spans(
                tags[:, window], int(offset), int(lengths[doc])
            )
    return [
        reconcile_spans(candidates[doc]) if doc in candidates else []
        for doc in range(len(texts))
    ]


def reconcile_spans(candidates: list[tuple[Span, int]]) -> list[Span]:
    """Merge overlapping or adjacent spans of the same kind, then resolve conflicts between kinds.

    Uses weighted interval scheduling to select the disjoint spans with the highest total support.
    """
    merged: list[tuple[Span, int]] = []
    for span, support in sorted(candidates):
        if (
            merged
            and (last := merged[-1][0]).kind == span.kind
            and span.start <= last.end
        ):
            merged[-1] = (
                last._replace(end=max(last.end, span.end)),
                merged[-1][1] + support,
            )
        else:
            merged.append((span, support))

    merged.sort(key=lambda entry: entry[0].end)
    ends = [span.end for span, _ in merged]
    best_support = [0]
    for span, support in merged:
        best_support.append(
            max(
                best_support[-1], best_support[bisect_right(ends, span.start)] + support
            )
        )
    selected, count = [], len(merged)
    while count:
        if best_support[count] == best_support[count - 1]:
            count -= 1
        else:
            selected.append(merged[count - 1][0])
            count = bisect_right(ends, selected[-1].start)
    return selected[::-1]


def _encode_symbols(text: str) -> bytes:
    return text.encode().translate(_SYMBOL_OF_FIRST_BYTE, _CONTINUATION_BYTES)


def _symbol_features() -> np.ndarray:
    """Build the feature matrix, with one row per symbol.

    Letters and digits are encoded mainly by character class, so rare ones behave like common ones.
    """
    classes = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    in_class = np.array(
        [[chr(code) in chars for chars in classes] for code in range(_BEYOND_ASCII + 1)]
    )
    return np.hstack([in_class, np.diag(1 - 0.9 * in_class.any(axis=1))]).astype(
        np.float32
    )


def _training_batches(
    symbols: np.ndarray, tags: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows that neither start nor end inside a span."""
    rng = np.random.default_rng(0)
    last = _TRAINING_WINDOW - 1
    starts = np.flatnonzero((tags[:-last] == 0) & (tags[last:] == 0))
    while True:
        indices = np.arange(_TRAINING_WINDOW)[:, None] + rng.choice(
            starts, _TRAINING_BATCH
        )
        yield symbols[indices], tags[indices]


def _propose_spans(
    tags: np.ndarray, core_start: int, text_length: int
) -> Iterator[tuple[Span, int]]:
    """Yield a window's (span, support) pairs. Support counts characters outside the margins."""
    core_end = min(core_start + _WINDOW - 2 * _MARGIN, text_length)
    for run_start, size in zip(*(part.tolist() for part in find_runs(tags))):
        start = core_start - _MARGIN + run_start
        support = min(start + size, core_end) - max(start, core_start)
        if tags[run_start] and support > 0:
            yield Span(
                KINDS[tags[run_start] - 1],
                max(start, 0),
                min(start + size, text_length),
            ), support


def _find_spans(
    texts: pa.Array, tagger: Tagger | None
) -> Iterator[tuple[str | None, list[Span], list[Span]]]:
    """Yield (text, pattern spans, all spans) for each text."""
    for chunk in chunk_texts(texts, _TAGGING_BATCH_SIZE):
        raw_texts = texts[chunk].to_pylist()
        filled_texts = [text or "" for text in raw_texts]
        tagged_spans = (
            tag_texts(filled_texts, tagger) if tagger else [[]] * len(raw_texts)
        )
        for raw_text, text, spans in zip(raw_texts, filled_texts, tagged_spans):
            pattern_spans = find_pattern_spans(text)
            yield raw_text, pattern_spans, (
                _add_tagged_spans(text, pattern_spans, spans)
                if spans
                else pattern_spans
            )


def _add_tagged_spans(
    text: str, pattern_spans: list[Span], tagged_spans: list[Span]
) -> list[Span]:
    covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    new_spans = [
        span
        for span in tagged_spans
        if not covered[span.start : span.end].all() and is_plausible(span, text)
    ]
    return sorted(
        pattern_spans + new_spans,
        key=lambda span: (KINDS.index(span.kind), span.start, span.end),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
