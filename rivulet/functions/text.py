"""Column expressions for text lines: tokenizers, field keys and literal matches.

Tokenizers follow the JVM ``String.split`` rule the feed jobs were written
against: leading and interior empty tokens are kept, trailing ones dropped; an
empty line is one empty token and a line of separators only has no tokens.
Spark's ``split`` keeps trailing empties, so the trailing separators are cut
off first and the two special cases are handled explicitly.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as the JVM regex class \s defines it: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# Separators of the comma rule: a comma, a full-width comma (U+FF0C) or a whitespace run.
COMMA_OR_SPACE_SPLIT = ",|，|" + ASCII_WHITESPACE + "+"
COMMA_OR_SPACE_TRAILING = "(?:,|，|" + ASCII_WHITESPACE + ")+\\z"

# Separators of the whitespace rule: each single whitespace character.
WHITESPACE_SPLIT = ASCII_WHITESPACE
WHITESPACE_TRAILING = ASCII_WHITESPACE + "+\\z"

# Per rule: the separators, and the patterns of one to split at and of those at the end.
RULES = {
    "comma_or_space": (" \t\n\x0B\f\r,，", COMMA_OR_SPACE_SPLIT, COMMA_OR_SPACE_TRAILING),
    "whitespace": (" \t\n\x0B\f\r", WHITESPACE_SPLIT, WHITESPACE_TRAILING),
}


def token_array(line: Column | str, rule: str = "comma_or_space", drop_empty: bool = False) -> Column:
    """The tokens of ``line`` as an array, by ``rule`` (``comma_or_space`` or ``whitespace``)."""
    separators, split_pattern, trailing_pattern = RULES[rule]
    line = F.col(line) if isinstance(line, str) else line
    # Few lines end in a separator, and searching all of them for its start takes as long as the split.
    ends_in_separator = reduce(or_, [line.endswith(F.lit(separator)) for separator in separators])
    stripped = F.when(ends_in_separator, F.regexp_replace(line, trailing_pattern, "")).otherwise(line)
    tokens = (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, split_pattern, -1))
    )
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


def fields(line: Column | str, separator: str = " ") -> Column:
    """``line`` cut at each literal ``separator`` into an array, trailing empty
    fields dropped (so ``'10 '`` has one field)."""
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, _regex_literal(separator), -1)

    def filled(parts: Column) -> Column:
        ends = F.transform(parts, lambda part, at: F.when(part != "", at + 1))
        return F.slice(parts, 1, F.when(line == "", 1).otherwise(F.coalesce(F.array_max(ends), F.lit(0))))

    # Bound in an array, so that the line is cut once.
    return F.get(F.transform(F.array(parts), filled), 0)


def field(line: Column | str, index: int, separator: str = " ") -> Column:
    """Field ``index`` (0-based) of ``line`` cut at each literal ``separator``;
    a missing field is null instead of an error."""
    return F.get(fields(line, separator), index)


def contains_literal(text: Column | str, needle: str) -> Column:
    """Whether ``needle`` occurs in ``text`` as an exact, case-sensitive substring."""
    text = F.col(text) if isinstance(text, str) else text
    return text.contains(F.lit(needle))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)
