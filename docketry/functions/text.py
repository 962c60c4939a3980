"""Trimming, literal search and keyword windows. Positions and lengths are in code points; positions are 1-based."""

import operator
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError

# Every character with the Unicode White_Space property. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex character class for common Chinese characters (CJK Unified Ideographs).
HAN = r"[\x{4E00}-\x{9FFF}]"

_BLOCK_SIZE = 256

_GLOB_TO_REGEX = {"**/": "(?:.*/)?", "*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")"}


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; null becomes ''."""
    return F.btrim(null_to_empty(text), F.lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ''."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace '' with null, so that ``coalesce`` falls through to the next value."""
    return F.nullif(text, F.lit(""))


def first_match(text: Column, pattern: str, group: int) -> Column:
    """Return a capture group from the pattern's first match, or null.

    ``regexp_extract`` returns '' instead, and converting that to null in a conditional would evaluate the regex twice.
    """
    return F.get(F.regexp_extract_all(text, F.lit(f"{pattern}(?s:.*+)"), group), 0)


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal phrases."""
    return reduce(operator.or_, (text.contains(phrase) for phrase in phrases))


def contains_all(text: Column, phrases: Iterable[str]) -> Column:
    """Return whether the text contains all of the literal phrases, in any order and at any distance."""
    return reduce(operator.and_, (text.contains(phrase) for phrase in phrases))


def follows_on_line(text: Column, first: str, second: str) -> Column:
    """Return whether ``second`` occurs after ``first`` on the same line. Only LF is a line terminator.

    The atomic group prevents backtracking to retry later occurrences of ``first``, keeping long-line searches linear.
    """
    return text.contains(second) & text.rlike(
        f"(?md)^(?>.*?{re.escape(first)}).*?{re.escape(second)}"
    )


def first_matching_rule(
    rules: Sequence[tuple[Column, object]], default: object = None
) -> Column:
    """Return the result of the first matching ``(condition, result)`` rule; later rules are not evaluated."""
    if not rules:
        return F.lit(default)
    return reduce(
        lambda acc, rule: acc.when(*rule), rules[1:], F.when(*rules[0])
    ).otherwise(default)


def keyword_window(text: Column, keyword: str, length: int, before: int = 0) -> Column:
    """Extract up to ``length`` code points from the keyword's first occurrence, plus up to ``before`` preceding it.

    Returns null if the keyword is not found.
    """
    position = F.instr(text, keyword)
    if before:
        window = F.substring(
            text,
            F.greatest(position - before, F.lit(1)),
            F.least(position - 1, F.lit(before)) + length,
        )
    else:
        window = F.substring(text, position, F.lit(length))
    return F.when(text.contains(keyword), window)


def snippet(text: Column, keyword: str, length: int) -> Column:
    """Return the text starting at the keyword, truncated to ``length`` with an ellipsis if longer; '' if not found."""
    window = keyword_window(text, keyword, length + 1)
    return null_to_empty(F.regexp_replace(window, rf"(?s)\A(.{{{length}}}).\z", "$1…"))


def count_occurrences(text: Column, term: str) -> Column:
    """Count non-overlapping occurrences of the literal term."""
    return F.regexp_count(text, F.lit(re.escape(term)))


def split_at(text: Column, term: str) -> Column:
    """Split the text into the segments before, between and after occurrences of a literal term."""
    if not term:
        raise InvalidConfigError("The term must not be empty.")
    return F.split(text, re.escape(term))


def occurrence_starts(segments: Column, term: str) -> Column:
    """Return the start position of every occurrence of the term, given the segments from ``split_at``."""

    def append_start(starts: Column, segment: Column) -> Column:
        return F.array_append(
            starts, F.element_at(starts, -1) + len(term) + F.length(segment)
        )

    # Each append copies the array, so accumulate positions in small blocks and concatenate one block at a time.
    def append_block(starts: Column, offset: Column) -> Column:
        block = F.aggregate(
            F.slice(segments, offset, _BLOCK_SIZE),
            F.array(F.element_at(starts, -1)),
            append_start,
        )
        return F.concat(starts, F.slice(block, 2, _BLOCK_SIZE))

    block_offsets = F.sequence(F.lit(1), F.size(segments), F.lit(_BLOCK_SIZE))
    return F.slice(
        F.aggregate(block_offsets, F.array(F.lit(1 - len(term))), append_block),
        2,
        F.size(segments) - 1,
    )


def occurrence_window(
    segments: Column, term: str, occurrence_no: Column, length: int, before: int
) -> Column:
    """Extract a window like ``keyword_window`` for the nth occurrence, given the segments from ``split_at``.

    Only neighbouring segments are rejoined, to avoid rescanning a long text from the start for every occurrence.
    """

    def join_segments(first: Column, last: Column) -> Column:
        return F.array_join(
            F.transform(F.sequence(first, last), lambda index: F.get(segments, index)),
            term,
        )

    left_context = join_segments(
        occurrence_no - 2 - before // len(term), occurrence_no - 1
    )
    right_context = join_segments(occurrence_no, occurrence_no + length // len(term))
    return F.concat(
        F.right(left_context, F.lit(before)),
        F.left(F.concat(F.lit(term), right_context), F.lit(length)),
    )


def ngram_pattern(size: int, char_class: str = ".") -> str:
    """Build a regex that advances one code point per match and captures the n-gram of length ``size`` in group 1."""
    return f"(?s)(?=({char_class}{{{size}}}))."


def character_ngrams(text: Column | str, size: int, char_class: str = ".") -> Column:
    """Return all overlapping n-grams of ``size`` code points that match ``char_class``, in order."""
    return F.regexp_extract_all(text, F.lit(ngram_pattern(size, char_class)), 1)


def matches_glob(path: Column, pattern: str) -> Column:
    """Return whether a relative path matches a glob with ``*``, ``?``, ``[abc]``, ``{a,b}`` or recursive ``**/``."""
    parts, depth = [], 0
    for token in re.findall(r"(?s)\*\*/|\[[^]]+]|.", pattern):
        depth += (token == "{") - (token == "}")
        if token.startswith("[") and len(token) > 1:
            parts.append(token.replace("[!", "[^/", 1))
        else:
            parts.append(
                "|"
                if token == "," and depth
                else _GLOB_TO_REGEX.get(token, re.escape(token))
            )
    return path.rlike(rf"(?s)\A{''.join(parts)}\z")
