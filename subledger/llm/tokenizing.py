"""Tokenization with pretrained vocabularies, which are read on the driver and sent to tasks."""

import base64
import os
import re
import string
from array import array
from functools import cached_property
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from subledger.llm.arrays import lengths_to_offsets
from subledger.llm.texts import split_words, utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# The GPT-2 pre-tokenization pattern that the byte-level rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Used to check whether a tokenizer drops whitespace and encodes each word independently.
_PROBE_TEXT = " It's  a\ttest,\r\nof 12 Wörter\x0b...\x0cto end "

# Most words are Latin letters, optionally followed by punctuation that cannot start a contraction
# or special token.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation.translate(dict.fromkeys(b"'<"))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")

_WORD_CACHE_SIZE = 1_000_000


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the vocabulary at `path`, defaulting to `default_name` under $TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        "utf-8"
    )


class ByteEncoder:
    """A byte-level BPE encoder built from a rank file. Each byte belongs to exactly one token."""

    def __init__(self, rank_lines: str):
        entries = map(str.split, rank_lines.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._sizes[list(self._ranks.values())] = [len(token) for token in self._ranks]

    def token_sizes(self, text: str) -> np.ndarray:
        """Return the byte length of each token in `text`."""
        try:
            ids = self._splitting.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # A very long run of whitespace overflows the stack in tiktoken's regex engine.
            pieces = regex.findall(SPLIT_PATTERN, text)
            ids = list(chain.from_iterable(map(self._unsplit.encode_ordinary, pieces)))
        return self._sizes.take(ids)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


class IdEncoder:
    """Encodes text to token ids using a `tokenizers` definition, without adding special tokens.

    If the tokenizer encodes words independently, ids are cached per word. Plain words also use a
    fast path that skips the normalizer and pre-tokenizer, provided it gives the same ids on probes.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, *per_word_ids = self._ids_of([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._by_word = full_text_ids == list(chain.from_iterable(per_word_ids))
        self._known: dict[bytes, bytes] = {}
        self._model = self._tokenizer.model
        self._spelling = None
        if self._by_word:
            self._try_plain_words()
            # Words never contain a newline, so it is safe to use as a delimiter token.
            self._tokenizer.add_special_tokens(["\n"])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        if not self._by_word:
            ids = self._ids_of(texts.fill_null("").to_pylist())
            return np.fromiter(
                chain.from_iterable(ids), TOKEN_ID_DTYPE
            ), lengths_to_offsets(list(map(len, ids)))
        words = split_words(texts, lower=False)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        cache, slow_path_words = self._known, []
        for word in filterfalse(cache.__contains__, vocabulary):
            if ids := self._plain_ids(word):
                cache[word] = ids
            else:
                slow_path_words.append(word)
        self._learn(slow_path_words)
        encoded = pa.array(list(map(cache.get, vocabulary)), pa.large_binary())
        data, offsets = utf8_bytes(encoded.take(words.ids))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[words.offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _try_plain_words(self) -> None:
        """Build the fast path's character translation table, discarding it if any probe fails."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            normalizer is None
            or pre_tokenizer is None
            or not all("<" in token for token in added_tokens)
        ):
            return
        self._spelling = {
            ord(char): "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
            for char in _LETTERS + _PUNCTUATION
            if (normalized := normalizer.normalize_str(char))
        }
        probes = [
            _LETTERS + _PUNCTUATION,
            *(f"Word{mark}{mark}" for mark in _PUNCTUATION),
        ]
        fast_path_ids = [
            array("I", self._plain_ids(probe.encode())).tolist() for probe in probes
        ]
        if fast_path_ids != self._ids_of(probes):
            self._known, self._spelling = {}, None

    def _plain_ids(self, word: bytes) -> bytes | None:
        match = self._spelling and _PLAIN_WORD.fullmatch(word.decode())
        return self._model_ids(match[1]) + self._model_ids(match[2]) if match else None

    def _model_ids(self, piece: str) -> bytes:
        key = piece.encode()
        if (ids := self._known.get(key)) is None:
            tokens = self._model.tokenize(piece.translate(self._spelling))
            ids = self._known[key] = array(
                "I", [token.id for token in tokens]
            ).tobytes()
        return ids

    def _learn(self, words: list[bytes], words_per_text: int = 64) -> None:
        texts = [
            b"\n".join(words[start : start + words_per_text]).decode() + "\n"
            for start in range(0, len(words), words_per_text)
        ]
        ids = np.fromiter(chain.from_iterable(self._ids_of(texts)), TOKEN_ID_DTYPE)
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        ends = (
            (np.flatnonzero(is_delimiter) - np.arange(len(words)))
            * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        data = ids[~is_delimiter].tobytes()
        self._known.update(
            zip(words, (data[start:end] for start, end in zip([0, *ends], ends)))
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [encode([text], add_special_tokens=False)[0].ids for text in texts]
