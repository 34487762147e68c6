"""Accent folding without a Unicode normaliser on the JVM side.

Spark has no NFKD function, so folding tables are derived here, once, from
Python's ``unicodedata``.  They are arguments of ``translate``, which looks each
character up by hash.  The first table maps the characters whose compatibility
decomposition keeps one ASCII character.  Characters that keep several, such as
ligatures, units and roman numerals, are spelled by the further tables: the
n-th gives their n-th ASCII character, or nothing if they have fewer.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache


@lru_cache(maxsize=1)
def folding_tables() -> tuple[tuple[str, str], ...]:
    """Pairs of characters and their replacements; characters beyond the replacements are deleted."""
    single: dict[str, str] = {}
    longer: dict[str, str] = {}
    for code in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF or not unicodedata.decomposition(chr(code)):
            continue
        folded = unicodedata.normalize("NFKD", chr(code)).encode("ascii", "ignore").decode("ascii")
        if folded:
            (single if len(folded) == 1 else longer)[chr(code)] = folded
    tables = [("".join(single), "".join(single.values()))]
    by_length = sorted(longer, key=lambda ch: -len(longer[ch]))
    for n in range(max(map(len, longer.values()))):
        tables.append(("".join(by_length), "".join(longer[ch][n] for ch in by_length if len(longer[ch]) > n)))
    return tuple(tables)
