"""Column-level text helpers: normalisation, white space and term hits.

All of these build native Spark expressions, so they run inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .terms import has_term, terms_within

# Unicode white space as Python's str.isspace() sees it: the Unicode
# White_Space property plus the four ASCII information separators.
WS_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
WS_RUN = f"[{WS_CLASS}]+"
# The visible ASCII characters are named for speed: most characters then need no look at their properties.
NON_WS_RUN = f"[!-~[^{WS_CLASS}]]+"

# Runs of what is not a Unicode letter, a Unicode digit or '_'. A single space between plain
# words is left out, since it would be replaced by itself; the plain letters are named for speed.
_PLAIN = "abcdefghijklmnopqrstuvwxyz0123456789_"
NON_WORD_RUN = rf"(?! [{_PLAIN}])[^{_PLAIN}\p{{L}}\p{{N}}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text: Column | str) -> Column:
    """Lower case, every run of non-word characters to one space, trimmed.

    NULL becomes ''. Accented and non-Latin letters and digits are kept.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.trim(F.regexp_replace(lowered, NON_WORD_RUN, " "))


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python's str.strip())."""
    return F.regexp_replace(_col(text), f"^{WS_RUN}|{WS_RUN}$", "")


def collapse_ws(text: Column | str) -> Column:
    """Every run of Unicode white space to one space, then stripped."""
    return strip_ws(F.regexp_replace(_col(text), WS_RUN, " "))


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters; NULL counts 0."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(NON_WS_RUN)), F.lit(0)).cast("long")


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points; NULL has length 0."""
    return F.coalesce(F.length(_col(text)), F.lit(0)).cast("long")


def distinct_terms(terms: Iterable[str]) -> list[str]:
    return sorted({t for t in terms if t is not None})


def count_terms_present(text: Column | str, terms: Iterable[str]) -> Column:
    """How many distinct terms occur in ``text`` as substrings (0 for NULL)."""
    return F.size(terms_within(F.coalesce(_col(text), F.lit("")), distinct_terms(terms))).cast("long")


def terms_present(text: Column | str, terms: Iterable[str]) -> Column:
    """The sorted distinct terms that occur in ``text`` as substrings."""
    return F.sort_array(terms_within(F.coalesce(_col(text), F.lit("")), distinct_terms(terms)))


def any_term_present(text: Column | str, terms: Iterable[str]) -> Column:
    return has_term(F.coalesce(_col(text), F.lit("")), distinct_terms(terms))
