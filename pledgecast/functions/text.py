"""Split text into words, tokens and terms.

A *word* is a substring delimited by single spaces. A *token* is a lowercased run of word
characters, and a *term* is a token that is not a stop word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's English stop words, excluding those with an apostrophe, which tokens cannot contain.
ENGLISH_STOP_WORDS = tuple("""
    a about above after again against all am an and any are as at be because been before being
    below between both but by can cannot could did do does doing don down during each few for from
    further had has have having he her here hers herself him himself his how i if in into is it its
    itself just me more most my myself no nor not now of off on once only or other ought our ours
    ourselves out over own s same she should so some such t than that the their theirs them
    themselves then there these they this those through to too under until up very was we were what
    when where which while who whom why will with would you your yours yourself yourselves
    """.split())

ASCII_SEPARATORS = r"\W+"
UNICODE_SEPARATORS = r"[^\p{L}\p{M}\p{Nd}_]+"


def join_texts(columns: Sequence[Column | str], separator: str = " ") -> Column:
    """Concatenate text columns with ``separator``. Returns null if any input is null."""
    separator_col = F.lit(separator)
    return F.concat(
        *[expr for column in columns for expr in (separator_col, column)][1:]
    )


def split_words(line: Column) -> Column:
    """Split a line on single spaces, keeping empty strings."""
    return F.split(line, " ")


def count_trailing_empty_words(line: Column) -> Column:
    """Count the empty words at the end of a line. Returns 0 for an empty line."""
    trimmed_length = F.octet_length(F.rtrim(line))
    n_spaces = F.octet_length(line) - trimmed_length
    return (
        F.when(n_spaces == 0, 0)
        .when(trimmed_length == 0, n_spaces + 1)
        .otherwise(n_spaces)
    )


def split_words_trimmed(line: Column) -> Column:
    """Like ``split_words``, but drop the empty words produced by trailing spaces."""
    trimmed = F.rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return F.when(only_spaces, F.array()).otherwise(split_words(trimmed))


@dataclass(frozen=True)
class TermRule:
    """Tokenization settings: separator pattern, stop words and minimum token length."""

    separators: str = ASCII_SEPARATORS
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    min_length: int = 1

    def pieces(self, text: Column | str) -> Column:
        """Lowercase and split ``text`` into unfiltered tokens, treating null as empty text.

        The array is never empty, so exploding it keeps every row. Exploding and then filtering
        with ``is_term`` stays in generated code, whereas filtering the array does not.
        """
        return F.split(F.lower(F.coalesce(text, F.lit(""))), self.separators)

    def is_token(self, token: Column) -> Column:
        """Return whether ``token`` meets the minimum length."""
        return (
            F.length(token) >= self.min_length if self.min_length > 1 else token != ""
        )

    def is_term(self, token: Column) -> Column:
        """Return whether ``token`` meets the minimum length and is not a stop word."""
        if not self.stop_words:
            return self.is_token(token)
        return self.is_token(token) & ~token.isin(
            [word.lower() for word in self.stop_words]
        )

    def tokens(self, text: Column | str) -> Column:
        """Return the tokens of ``text`` in order, including duplicates."""
        return F.filter(self.pieces(text), self.is_token)

    def terms(self, text: Column | str) -> Column:
        """Return the terms of ``text`` in order, including duplicates."""
        return F.filter(self.pieces(text), self.is_term)


ENGLISH_TERMS = TermRule()
MULTILINGUAL_TERMS = TermRule(UNICODE_SEPARATORS, stop_words=())
