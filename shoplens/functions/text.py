"""Text normalisation used for matching, de-duplication and derived keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normal_email(col: Column) -> Column:
    """E-mail compared without case and surrounding blanks."""
    return F.lower(strip_blanks(col))


def slugify(name: Column, suffix: Column | None = None) -> Column:
    """Lower-case, runs of characters other than a-z0-9 become one '-', one edge dash trimmed each side."""
    s = F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-")
    s = F.regexp_replace(F.regexp_replace(s, "^-", ""), "-$", "")
    return s if suffix is None else F.concat(s, F.lit("-"), suffix.cast("string"))


def _accent_table() -> tuple[str, str]:
    """Letters whose canonical decomposition is one ASCII letter plus combining marks, and that letter.

    Built from the Unicode database over the Latin blocks (Latin-1 Supplement, Extended-A/B,
    Extended Additional), so 'é', 'Å', 'ễ' fold to 'e', 'A', 'e'. Letters that do not decompose
    (such as 'ø' or 'ł') are kept as they are.
    """
    src, dst = [], []
    for lo, hi in ((0x00C0, 0x024F), (0x1E00, 0x1EFF)):
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = unicodedata.normalize("NFD", ch)
            if len(base) > 1 and base[0].isascii() and base[0].isalpha() and all(
                    unicodedata.combining(c) for c in base[1:]):
                src.append(ch)
                dst.append(base[0])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def fold(col: Column) -> Column:
    """Lower-case and accent-free form for matching typed search text."""
    return F.lower(F.translate(col, ACCENTED, UNACCENTED))


def fold_text(text: str) -> str:
    """The same folding for a Python string (the typed search text)."""
    return text.translate(str.maketrans(ACCENTED, UNACCENTED)).lower()
