"""Utilities for converting Arrow text batches to flat byte and word arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from subledger.llm.arrays import lengths_to_offsets, chunk_by_weight

WHITESPACE = b" \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, concatenated in input order."""

    vocabulary: pa.Array  # distinct words, as bytes
    ids: np.ndarray  # vocabulary index of each word
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    ends: np.ndarray


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets, treating nulls as empty strings."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Count the code points in UTF-8 `data` that start before each byte offset."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of at most `max_bytes`. An oversized text stays intact in its own slice."""
    return chunk_by_weight(np.diff(utf8_bytes(texts)[1]), max_bytes)


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split `batches` with `chunk_texts` to limit per-task memory usage."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], max_bytes):
            yield batch[chunk]


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts on the ASCII characters in `separators`, lowercasing A-Z if `lower` is set."""
    data, text_offsets = utf8_bytes(texts)
    text_bytes = data.tobytes()
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(text_bytes.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    word_bytes = text_bytes.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(words.dictionary, words.indices.to_numpy(), offsets, starts, ends)
