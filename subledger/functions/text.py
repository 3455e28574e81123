"""Text normalisation for queries and customer feedback. Input is never truncated."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scripts written without spaces, where each character is tokenised as a word.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー\p{IsThai}"
_WORD_PATTERN = (
    rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+"
)

# Punctuation and line breaks that end a clause.
_CLAUSE_END_PATTERN = r"[.,;:!?\r\n。、；！？]+"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_query(text: Column | str) -> Column:
    """Fingerprint a query: lowercase it, replace numbers with '?' and collapse whitespace."""
    masked = F.regexp_replace(ascii_lower(text), "[0-9]+", "?")
    return F.trim(F.regexp_replace(masked, r"[ \t\r\n]+", " "))


def has_content(text: Column) -> Column:
    """Return whether `text` contains anything other than spaces, tabs and line breaks."""
    return text.rlike(r"[^ \t\r\n]")


def split_clauses(text: Column | str) -> Column:
    """Split `text` into clauses on punctuation and line breaks."""
    return F.split(text, _CLAUSE_END_PATTERN)


def extract_words(text: Column | str) -> Column:
    """Tokenise `text` in any script into lowercase words."""
    return F.regexp_extract_all(F.lower(ascii_lower(text)), F.lit(_WORD_PATTERN), 0)


def restore_script_spacing(phrase: Column | str) -> Column:
    """Remove spaces between unspaced-script characters in space-joined `extract_words` output."""
    return F.regexp_replace(
        phrase, rf"(?<=[{_UNSPACED_SCRIPTS}]) (?=[{_UNSPACED_SCRIPTS}])", ""
    )


def bigrams(words: Column) -> Column:
    """Return each pair of adjacent words, joined by a space."""
    num_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda first, second: F.concat_ws(" ", first, second),
    )
