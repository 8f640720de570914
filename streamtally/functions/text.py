"""Tokenizer expressions.

Words are produced the way a JVM ``String.split(regex)`` call produces them, which is
what the word-count jobs are specified against:

* the text is lower-cased first (Unicode default case mapping, no locale);
* it is split on every maximal run of delimiter characters;
* trailing empty tokens are dropped, a leading empty token is kept;
* empty text gives one empty token, delimiter-only text gives no token, null gives none.

Spark's own ``split`` keeps the trailing empty token (``"a,"`` gives ``["a", ""]``), so the
expression below trims it. Everything stays a JVM column expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter runs of the non-word tokenizer: anything but ASCII letters, digits and underscore.
NON_WORD = r"[^A-Za-z0-9_]+"

# Delimiter runs of the whitespace tokenizer: ASCII space, tab, LF, VT, FF and CR.
WHITESPACE = r"[ \t\n\x0B\f\r]+"

# Java finds the same delimiters several times as fast by the name of their class as by a list of ranges.
_JAVA_NAMES = {NON_WORD: r"\W+"}


def split_raw(text: Column | str, pattern: str = NON_WORD) -> Column:
    """Spark's split of the lower-cased text, trailing empty token included."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(F.lower(text), _JAVA_NAMES.get(pattern, pattern), -1)


def trim_tokens(parts: Column | str) -> Column:
    """Tokens from ``split_raw`` output, with the trailing empty token removed.

    Because the patterns match whole runs, only the first and the last element can be empty:
    ``[""]`` is empty text (kept), ``["", ""]`` is delimiter-only text (no token), and any other
    trailing ``""`` is dropped.
    """
    p = F.col(parts) if isinstance(parts, str) else parts
    n = F.size(p)
    return (
        F.when(n == 1, p)
        .when(F.element_at(p, -1) == F.lit(""),
              F.when((n == 2) & (F.element_at(p, 1) == F.lit("")), F.array().cast("array<string>"))
              .otherwise(F.slice(p, 1, n - 1)))
        .otherwise(p)
    )


def tokenize(text: Column | str, pattern: str = NON_WORD) -> Column:
    """Array of tokens of ``text``; null when ``text`` is null.

    ``pattern`` must match whole delimiter runs (end in ``+``), as both patterns above do.
    The split runs once per row: it is bound to a lambda variable before the trimming uses it.
    """
    return F.element_at(F.transform(F.array(split_raw(text, pattern)), trim_tokens), 1)
