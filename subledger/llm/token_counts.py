"""Token counts per section or field, computed by tokenizing each full document once.

Tokenizing sections separately would miscount, since tokens can cross section boundaries. Instead,
each token's character span is joined to the sections it overlaps. An allocation rule handles
tokens that overlap multiple sections:

- `majority`: assign to the section with the largest overlap, breaking ties by earliest section;
- `first`: assign to the earliest overlapping section;
- `proportional`: split across the sections in proportion to character overlap.

Under every rule, a document's counts sum to its total token count.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
)
from subledger.llm.texts import bounded_batches, code_point_offsets, utf8_bytes
from subledger.llm.tokenizing import ByteEncoder, read_vocabulary

RULES = ("majority", "first", "proportional")

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_SCHEMA = (
    "doc_id long, section long, name string, start long, end long, "
    "n_tokens double, n_crossing long, doc_tokens long"
)
_MAX_BATCH_BYTES = 1 << 18


def count_tokens(
    docs: DataFrame,
    sections: Column | str | None = None,
    rule: str = "majority",
    ranks_file: str | None = None,
) -> DataFrame:
    """Count tokens per section, with a remainder row per document for tokens outside all sections.

    `sections` is an array of (name, start, end) with zero-based, end-exclusive code point offsets.
    By default, each non-empty line is a section named `line`. `ranks_file` holds a byte-level BPE
    vocabulary in tiktoken format.

    Returns `doc_id`, `section` (zero-based, ordered by start), `name`, `start`, `end`, `n_tokens`,
    `n_crossing` (tokens only partly inside the section) and `doc_tokens`. The remainder row has
    nulls from `section` to `end`, and is the only row for a null or empty text without sections.

    Sections are clipped to the text. Overlapping characters belong to the section that starts
    first, with ties broken by input order. Sections with a null start or end are dropped. Duplicate
    rows and rows with null ids are each counted. Other columns are ignored, and empty input
    produces empty output.
    """
    if rule not in RULES:
        raise ValueError(f"the rule must be one of {', '.join(RULES)}")
    columns = [F.col("doc_id").cast("long"), "text"]
    if sections is not None:
        valid_sections = F.filter(
            sections, lambda s: s.start.isNotNull() & s.end.isNotNull()
        )
        section_structs = F.transform(
            valid_sections, lambda s: F.struct(s["name"], s.start, s.end)
        )
        columns.append(section_structs.cast(_SECTIONS_SCHEMA).alias("sections"))
    ranks = read_vocabulary(ranks_file, "byte_bpe_50k.tiktoken")
    return docs.select(*columns).mapInArrow(
        partial(_count_batch_tokens, ranks=ranks, rule=rule), _SCHEMA
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields`, treating nulls as empty, and return `doc_id`, `text` and `sections`."""
    values = [F.coalesce(field, F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(F.struct(F.lit(field), start, end))
        start = end + len(separator)
    text = F.concat_ws(separator, *values).alias("text")
    return df.select(
        "doc_id", text, F.array(*sections).cast(_SECTIONS_SCHEMA).alias("sections")
    )


def _count_batch_tokens(
    batches: Iterable[pa.RecordBatch], ranks: str, rule: str
) -> Iterator[pa.RecordBatch]:
    """Count tokens per section, with all spans as offsets into the batch's concatenated text."""
    encoder = ByteEncoder(ranks)
    for batch in bounded_batches(batches, _MAX_BATCH_BYTES):
        data, byte_offsets = utf8_bytes(batch["text"])
        doc_offsets = code_point_offsets(data, byte_offsets)
        token_sizes = [
            encoder.token_sizes(text or "") for text in batch["text"].to_pylist()
        ]
        doc_totals = np.array([len(sizes) for sizes in token_sizes])
        token_offsets = lengths_to_offsets(np.concatenate(token_sizes))
        # A token that holds only some bytes of a character still spans that character.
        cumulative_chars = np.cumsum(data & 0xC0 != 0x80)
        token_spans = (
            cumulative_chars[token_offsets[:-1]] - 1,
            cumulative_chars[token_offsets[1:] - 1],
        )

        if "sections" in batch.column_names:
            doc_indices, names, starts, ends = _explicit_sections(
                batch["sections"], doc_offsets
            )
        else:
            doc_indices, names, starts, ends = _line_sections(
                cumulative_chars[data == ord("\n")] - 1, doc_offsets
            )
        token_counts, crossing_counts, is_assigned = _allocate_tokens(
            *token_spans, starts, ends, rule
        )
        section_batch = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "section": np.arange(len(doc_indices))
                - np.searchsorted(doc_indices, doc_indices),
                "name": names,
                "start": starts - doc_offsets[doc_indices],
                "end": ends - doc_offsets[doc_indices],
                "n_tokens": token_counts,
                "n_crossing": crossing_counts,
                "doc_tokens": doc_totals[doc_indices],
            }
        )
        remainder_columns = {
            field.name: pa.nulls(len(batch), field.type)
            for field in section_batch.schema
        } | {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(
                lengths_to_offsets(~is_assigned)[lengths_to_offsets(doc_totals)]
            ).astype(float),
            "n_crossing": np.zeros(len(batch), np.int64),
            "doc_tokens": doc_totals,
        }
        yield pa.concat_batches([section_batch, pa.record_batch(remainder_columns)])


def _line_sections(newline_offsets: np.ndarray, doc_offsets: np.ndarray) -> tuple:
    starts = np.sort(np.concatenate((doc_offsets[:-1], newline_offsets + 1)))
    ends = np.sort(np.concatenate((doc_offsets[1:], newline_offsets)))
    starts, ends = starts[starts < ends], ends[starts < ends]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    return doc_indices, pa.repeat("line", len(doc_indices)), starts, ends


def _explicit_sections(sections: pa.Array, doc_offsets: np.ndarray) -> tuple:
    doc_indices = lengths_to_segment_ids(
        pc.list_value_length(sections).fill_null(0).to_numpy()
    )
    names, *bounds = pc.list_flatten(sections).flatten()
    starts, ends = (
        doc_offsets[doc_indices]
        + b.to_numpy().clip(0, np.diff(doc_offsets)[doc_indices])
        for b in bounds
    )
    order = np.lexsort((starts, doc_indices))
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    return (
        doc_indices,
        names.take(order),
        np.maximum(starts[order], np.append(0, ends)[:-1]),
        ends,
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-section token and crossing counts, and a mask of tokens overlapping any section."""
    first_token = np.searchsorted(token_ends, starts, "right")
    overlap_counts = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token, 0
    )
    section_indices = lengths_to_segment_ids(overlap_counts)
    token_indices = concat_ranges(first_token, overlap_counts)
    is_assigned = np.zeros(len(token_starts), bool)
    is_assigned[token_indices] = True

    is_crossing = (token_starts[token_indices] < starts[section_indices]) | (
        token_ends[token_indices] > ends[section_indices]
    )
    section_indices = section_indices[is_crossing]
    token_indices = token_indices[is_crossing]
    overlap_lengths = np.minimum(token_ends[token_indices], ends[section_indices])
    overlap_lengths -= np.maximum(token_starts[token_indices], starts[section_indices])
    if rule == "proportional":
        weights = (
            overlap_lengths / np.bincount(token_indices, overlap_lengths)[token_indices]
        )
    else:
        order = np.lexsort(
            (-overlap_lengths if rule == "majority" else section_indices, token_indices)
        )
        section_indices = section_indices[order]
        weights = is_run_start(token_indices[order])
    crossing_counts = np.bincount(section_indices, minlength=len(starts))
    token_counts = (
        np.bincount(section_indices, weights, len(starts)).astype(float)
        + overlap_counts
        - crossing_counts
    )
    return token_counts, crossing_counts, is_assigned
