"""Many constant terms against a text: which of them occur in it, and what belongs to them.

Short lists are searched for term by term, which takes well under a microsecond
each in a usual text. Longer lists form a tree of their common beginnings, written
as one regular expression that is tried at every position of the text. At most one
branch goes on after each character, so that search takes hardly longer for ten
thousand terms than for ten. All expressions are constants, parsed once per task.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F


# Up to this many terms, a plain search for each is faster than the tree.
SHORT_LIST = 250


def _literal(text: str) -> str:
    return "".join(c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


def _tree(terms: list[str]) -> str:
    """A pattern for sorted terms of which none begins another."""
    if len(terms) == 1:
        return _literal(terms[0])
    start = os.path.commonprefix([terms[0], terms[-1]])
    branches = groupby((t[len(start):] for t in terms), key=lambda rest: rest[0])
    return _literal(start) + "(?:" + "|".join(_tree(list(some)) for _, some in branches) + ")"


def _layers(terms: Iterable[str]) -> list[list[str]]:
    """Sorted terms, dealt by how many others each begins with, so that none in a layer begins another."""
    layers: list[list[str]] = []
    open_terms: list[str] = []
    for term in sorted(terms):
        while open_terms and not term.startswith(open_terms[-1]):
            open_terms.pop()
        if len(open_terms) == len(layers):
            layers.append([])
        layers[len(open_terms)].append(term)
        open_terms.append(term)
    return layers


def _each(text: Column, terms: Iterable[str], search: Callable[..., Column]) -> Column:
    """``search`` (``filter`` or ``exists``) over the terms that occur in ``text``, NULL for a NULL text.

    The text is an element of an array, so that it is computed once and not for every term.
    Bytes are searched faster than strings, and in UTF-8 both find the same.
    """
    words = F.array(*[F.lit(t) for t in sorted(terms)])
    found = F.transform(F.array(text.cast("binary")), lambda t: F.when(
        t.isNotNull(), search(words, lambda w: F.contains(t, w.cast("binary")))))
    return F.get(found, 0)


def terms_within(text: Column, terms: Iterable[str]) -> Column:
    """The distinct terms that occur in ``text`` as substrings, in no given order.

    Occurrences may overlap. The empty term occurs in every text; a NULL text gives NULL.
    """
    terms = set(terms)
    if 0 < len(terms) <= SHORT_LIST:
        return _each(text, terms, F.filter)
    found = [F.regexp_extract_all(text, F.lit(f"(?=({_tree(layer)}))"), F.lit(1)) for layer in _layers(terms - {""})]
    if "" in terms or not found:
        always = F.array(F.lit("")) if "" in terms else F.array().cast("array<string>")
        found.append(F.when(text.isNotNull(), always))
    return F.array_distinct(F.concat(*found))


def has_term(text: Column, terms: Iterable[str]) -> Column:
    """Whether any of the terms occurs in ``text`` as a substring."""
    terms = set(terms)
    if not terms or "" in terms:
        return F.lit("" in terms)
    if len(terms) <= SHORT_LIST:
        return _each(text, terms, F.exists)
    # A term that begins with another one occurs only where that one does.
    return text.rlike(_tree(_layers(terms)[0]))


@dataclass(frozen=True)
class ConstantTable:
    """Values by key in hash slots that are read by position: a lookup takes as
    long in a large table as in a small one."""

    slots: Column
    count: int
    keys: tuple[str, ...]

    def get(self, key: Column) -> Column:
        """The key's value, NULL if it has none."""
        at = F.crc32(key.cast("binary")) % self.count
        return F.try_element_at(F.get(self.slots, at.cast("int")), key)

    def has(self, key: Column) -> Column:
        """Whether the key has a value; cheaper than ``get`` where few keys do."""
        if 0 < len(self.keys) <= SHORT_LIST:
            return key.isin(*self.keys)
        return self.get(key).isNotNull()


def constant_table(values: Mapping[str, object], kind: str) -> ConstantTable:
    """A table of values of the SQL type ``kind``."""
    slots: list[dict[str, object]] = [{} for _ in range(max(1, 2 * len(values)))]
    for key, value in values.items():
        slots[zlib.crc32(key.encode()) % len(slots)][key] = value
    # One literal, whatever its length; the optimizer parses it once.
    return ConstantTable(F.from_json(F.lit(json.dumps(slots)), f"array<map<string,{kind}>>"), len(slots),
                         tuple(k for k, v in values.items() if v is not None))
