"""Generate weakly labelled training data for the PII tagger when no annotations are available.

Corpus excerpts are labelled with the regex patterns. To help the tagger generalize beyond them,
each excerpt is augmented with synthetic PII in other formats, and with hard negatives that are left
unlabelled.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.pii_patterns import (
    SPANS_SCHEMA,
    SPANS_TYPE,
    Span,
    find_pattern_spans,
)
from subledger.llm.sampling import bounded_sample

# Templates for each PII kind and for hard negatives. Placeholders: D is a digit, N a number up to
# 255, W a word and H a hex string.
_PII_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.W@W.W.W",
        "W.DD@WD.W.W",
        "W_WD@W-W.W",
        "W [at] W [dot] W",
        "W(at)W.W",
    ),
    "ip": ("N.N.N.N", "N.N.D.D", "N[.]N[.]N[.]N"),
    "card": (
        "DDDDDDDDDDDDDDDD",
        "DDDD DDDD DDDD DDDD",
        "DDDD-DDDD-DDDD-DDDD",
        "DDDD DDDDDD DDDDD",
    ),
    "phone": (
        "+D (DDD) DDD-DDDD",
        "+DD DD DDDD DDDD",
        "+DDDDDDDDDDD",
        "(DDD) DDD-DDDD",
        "DDD-DDD-DDDD",
        "DDD.DDD.DDDD",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "N",
        "DDDD",
        "DDDDDDD",
        "DDDD-DD-DD",
        "DD.DD.DDDD",
        "DD:DD",
        "D.D.",
        "D.DD.D",
        "$D,DDD.DD",
    ),
    *("@W", "W.W", "W-W", "(W)", "[W]", "https://W.W/W/N", "H", 'W = "H"'),
)
_EXCERPT_LENGTH = 200


def build_weakly_labelled_examples(docs: DataFrame, max_docs: int = 2000) -> DataFrame:
    """Sample at most `max_docs` documents and build a (`text`, `spans`) example from each.

    Each example uses an excerpt around the first digit or `@`, if any. Null texts count as empty.
    """
    sampled_ids_df = F.broadcast(
        bounded_sample(docs.select("doc_id").dropna(), max_docs, "doc_id")
    )
    start = F.greatest(
        F.regexp_instr("text", F.lit("[0-9@]")) - _EXCERPT_LENGTH // 2, F.lit(1)
    )
    excerpt = F.coalesce(F.substring("text", start, _EXCERPT_LENGTH), F.lit("")).alias(
        "text"
    )
    excerpts_df = docs.select("doc_id", "text").join(
        sampled_ids_df, "doc_id", "left_semi"
    )
    excerpts_df = excerpts_df.groupBy("doc_id").agg(F.min(excerpt).alias("text"))
    return excerpts_df.mapInArrow(_label_batches, f"text string, spans {SPANS_SCHEMA}")


def _label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})
    for batch in batches:
        examples = [
            _augment_excerpt(row["text"], random.Random(row["doc_id"]))
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(examples, schema)


def _augment_excerpt(
    excerpt: str, rng: random.Random, num_insertions: int = 12
) -> dict:
    """Label an excerpt, then append synthetic values interleaved with words sampled from it."""
    # Skip the Luhn check: a mistyped card number is still PII, and the tagger cannot learn checksums.
    text = excerpt
    spans = find_pattern_spans(excerpt, check_digits=False)
    words = [word for word in excerpt.split() if not re.search("[0-9@]", word)] or [
        "and"
    ]
    for _ in range(num_insertions):
        text += " ".join(["", *rng.choices(words, k=rng.randint(1, 4))])
        text += rng.choice([" ", " ", " ", " ", "\n", ": "])
        kind = rng.choice([*_PII_TEMPLATES, None, None])
        template = rng.choice(
            _PII_TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES
        )
        value = re.sub(
            "[DNWH]", lambda match: _fill_placeholder(match[0], rng), template
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value.upper() if rng.random() < 0.1 else value
        text += rng.choice(["", "", "", "", ".", ",", rng.choice("!?;*#$%&") * 2])
    return {"text": text, "spans": spans}


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "W":
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
    if placeholder == "H":
        return rng.randbytes(rng.choice([8, 16, 20])).hex()
    return str(rng.randrange(10 if placeholder == "D" else 256))
