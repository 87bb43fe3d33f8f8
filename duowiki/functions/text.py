"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so none needs a Python UDF.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is one Han character, or a maximal run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# Pieces of a percent-encoded text: an escape, a stray percent sign, or a run
# of other characters.
_PERCENT_PIECES = r"%[0-9A-Fa-f]{2}|%|[^%]+"


def title_key(col: Column, accents: bool = True) -> Column:
    """Case-insensitive comparison key: lower case, trailing spaces removed.

    Accents stay significant, unless ``accents`` is false: the key is then a
    collated string, on which joins and groups ignore case and accents, so that
    'Café' equals 'CAFE'.
    """
    return F.lower(F.rtrim(col)) if accents else F.collate(F.rtrim(col), "UNICODE_CI_AI")


def _without_marks() -> tuple[str, str]:
    """Characters that decompose into one character and marks, or into marks
    alone, and what is left of them without the marks."""
    changed = {}
    for code in [*range(0xAC00), *range(0xF900, 0x30000)]:
        char = chr(code)
        left = "".join(c for c in unicodedata.normalize("NFD", char) if unicodedata.category(c) != "Mn")
        if left != char and len(left) < 2:
            changed[char] = left
    kept = sorted(changed, key=lambda char: not changed[char])  # what translate removes comes last
    return "".join(kept), "".join(changed[char] for char in kept)


def loose_form(col: Column) -> Column:
    """A title without what people type differently: lower case, no accents, '_'
    read as a space and no spaces at either end.  Characters that stand for
    several letters, such as Hangul syllables, stay as they are."""
    return F.trim(F.translate(F.translate(F.lower(col), *_MARKED), "_", " "))


def normal_form(col: Column) -> Column:
    """Search form of a title or keyword: '_' read as a space, lower case,
    trailing spaces removed."""
    return F.rtrim(F.lower(F.translate(col, "_", " ")))


def remove_first(col: Column, needle: str) -> Column:
    """Remove the first occurrence of ``needle`` wherever it stands
    (case-sensitive)."""
    pos = F.instr(col, needle)
    head = col.substr(F.lit(1), pos - 1)
    tail = col.substr(pos + len(needle), F.length(col) + 1)
    return F.when(pos > 0, F.concat(head, tail)).otherwise(col)


def remove_first_ci(col: Column, needle: str) -> Column:
    """Remove the first occurrence of an ASCII ``needle`` in any letter case."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in needle)
    return F.regexp_replace(col, F.lit(f"(?is)^(.*?){escaped}"), F.lit("$1"))


def percent_decode(col: Column) -> Column:
    """Decode %XX escapes as UTF-8 bytes.

    A '%' not followed by two hex digits stays literal and '+' stays '+'.
    The result may hold invalid UTF-8; test it with ``F.is_valid_utf8``.
    """
    pieces = F.regexp_extract_all(col, F.lit(_PERCENT_PIECES), 0)
    hexed = F.transform(
        pieces,
        lambda p: F.when(p.rlike(r"^%[0-9A-Fa-f]{2}$"), p.substr(2, 2))
        .otherwise(F.hex(F.encode(p, "UTF-8"))),
    )
    decoded = F.unhex(F.array_join(hexed, "")).cast("string")
    return F.when(F.instr(col, "%") > 0, decoded).otherwise(col)


def leading_int(col: Column) -> Column:
    """Lenient integer: the leading decimal digits, 0 if there are none."""
    digits = F.regexp_extract(col, r"^[0-9]+", 0)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def strict_bigint(col: Column) -> Column:
    """Strict integer: an optional sign and decimal digits only, no spaces,
    within the bigint range; null otherwise."""
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("bigint"))


def split_fields(col: Column) -> Column:
    """Fields separated by runs of white space, leading and trailing white
    space ignored."""
    return F.regexp_extract_all(col, F.lit(r"\S+"), 0)


def split_keep_inner(col: Column, sep: str) -> Column:
    """Split on every ``sep`` and drop trailing empty fields (as Java's
    ``String.split`` does). A line of separators only gives no field."""
    escaped = "\\" + sep
    stripped = F.regexp_replace(col, F.lit(f"{escaped}+$"), F.lit(""))
    parts = F.split(stripped, escaped)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(parts)


def tokens(col: Column) -> Column:
    """Search tokens: each Han character, and each lower-cased run of other
    letters and digits."""
    return F.transform(F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0), F.lower)


_MARKED = _without_marks()
