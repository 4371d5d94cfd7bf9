"""Text cleaning and term extraction using built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

# The 32 ASCII punctuation characters.
PUNCTUATION = r"\p{Punct}"
# Unicode whitespace and the four ASCII information separators.
WHITESPACE = r"(?U)[\s\x1c-\x1f]"
# A term is a sequence of Unicode letters and numbers at least MIN_TERM_LENGTH code points long.
TERM_CHARACTERS = r"\p{L}\p{N}"
MIN_TERM_LENGTH = 2


@dataclass(frozen=True)
class StopWords:
    """Lowercase stop lists for whitespace-delimited tokens and the terms extracted from them."""

    token: tuple[str, ...] = ()
    term: tuple[str, ...] = ()


def strip_punctuation(text: Column) -> Column:
    """Remove ASCII punctuation without inserting spaces: ``e-mail`` becomes ``email``."""
    return regexp_replace(text, PUNCTUATION, "")


def split_whitespace(text: Column) -> Column:
    """Split on whitespace and drop empty tokens."""
    return array_remove(split(text, WHITESPACE), "")


def is_stop_word(word: Column, stop_list: Collection[str]) -> Column:
    return word.isin(*stop_list)


def remove_stop_words(words: Column, stop_list: Collection[str]) -> Column:
    """Drop words whose lowercase form is a stop word, preserving case, order and duplicates."""
    return F.filter(words, lambda word: ~is_stop_word(lower(word), stop_list))


def join_tokens(tokens: Column) -> Column:
    return array_join(tokens, " ")


def clean_tokens(text: Column, stop_words: StopWords) -> Column:
    """Tokenize text, removing punctuation and token-level stop words."""
    return remove_stop_words(
        split_whitespace(strip_punctuation(text)), stop_words.token
    )


def extract_terms(text: Column) -> Column:
    """Extract lowercase alphanumeric terms in text order."""
    pattern = f"[{TERM_CHARACTERS}]{{{MIN_TERM_LENGTH},}}"
    return regexp_extract_all(lower(text), lit(pattern), 0)


def terms(text: Column, stop_words: StopWords) -> Column:
    """Extract terms filtered by both stop lists, preserving order and duplicates."""
    cleaned = join_tokens(clean_tokens(text, stop_words))
    return remove_stop_words(extract_terms(cleaned), stop_words.term)
