"""Unicode-aware review text cleaning as native column expressions.

Cleaning runs five steps in order: null stays null; whitespace is stripped at
both ends; the text is lower-cased; every character that is not a letter, a
number, an underscore or whitespace is deleted; each whitespace run becomes
one space. Stripping happens before deletion, so edge spaces can reappear
('- wow' cleans to ' wow') and cleaning twice need not give the same text.

Whitespace here is the Unicode-aware set: U+0009-000D, U+001C-0020, U+0085 and
every Unicode separator (categories Zs, Zl, Zp). Java's default regex classes
are ASCII-only, so the classes are spelled out.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character class body for Unicode whitespace (see module docstring).
WS = r"\u0009-\u000D\u001C- \u0085\p{Z}"
# Characters that survive the deletion step: letters, numbers, underscore, whitespace.
KEEP = r"\p{L}\p{N}_" + WS

_EDGES = rf"\A[{WS}]+|[{WS}]+\z"
_DROP = rf"[^{KEEP}]"
_RUNS = rf"[{WS}]+"
# Text cleans to something non-empty exactly when it holds a letter, number or
# underscore, or whitespace between two characters that are not whitespace.
_SURVIVES = rf"[\p{{L}}\p{{N}}_]|[^{WS}][{WS}]+[^{WS}]"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def normalize(text) -> Column:
    """Cleaned text; null stays null."""
    c = F.regexp_replace(_col(text), _EDGES, "")
    c = F.lower(c)
    c = F.regexp_replace(c, _DROP, "")
    return F.regexp_replace(c, _RUNS, " ")


def cleans_to_empty(text) -> Column:
    """True when `normalize(text)` is exactly ''; null for null text.

    A single regex search on the raw text, so a filter on it does not run the
    three replacements a second time before the projection that cleans.
    """
    return ~_col(text).rlike(_SURVIVES)
