"""Text expressions: label cleaning, case and accent folding, report formats."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.measures import floor_div, hundredth

CR = "\r"
LF = "\n"


def priority_label(c: Column) -> Column:
    """Comparable priority label: CR and LF removed, blanks trimmed, lower-cased."""
    return F.lower(F.trim(F.translate(c, CR + LF, "")))


def priority_label_trim_first(c: Column) -> Column:
    """The snowflake model's cleaning order: trim blanks, then drop CR, then lower-case.

    Line feeds stay, and a blank before a trailing CR survives the trim, so
    ``'High \\r'`` becomes ``'high '`` and does not match ``'high'``.
    """
    return F.lower(F.translate(F.trim(c), CR, ""))


def strip_space(c: Column) -> Column:
    """Remove surrounding blanks, carriage returns and line feeds."""
    return F.regexp_replace(c, r"^[ \r\n]+|[ \r\n]+$", "")


def _accent_table() -> tuple[str, str]:
    """Precomposed letters of every script mapped to their base letter.

    Built from the Unicode decomposition of the basic plane: a letter whose
    canonical decomposition is one letter followed by combining marks maps to
    that letter.
    """
    src, dst = [], []
    for cp in [*range(0x00C0, 0xD800), *range(0xF900, 0xFFFE)]:
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and base[0].isalpha() \
                and all(unicodedata.combining(m) for m in base[1:]):
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def fold_case_accents(c: Column) -> Column:
    """Class key for case- and accent-insensitive equality.

    Precomposed accented letters become their base letter, accents that stand
    on their own are dropped, and the result is lower-cased. Accents are the
    combining marks that no script owns; vowel and tone signs of Indic and
    Thai words belong to their script and count like letters, as do blanks
    and every other character.
    """
    bare = F.regexp_replace(F.translate(c, _ACCENTED, _BASE), r"[\p{M}&&\p{IsInherited}]+", "")
    return F.translate(F.lower(bare), "ς", "σ")  # a capital sigma may end a word


def money_text(value: Column) -> Column:
    """Decimal money as text: half away from zero to 2 places, ',' thousands, '.' decimals.

    ``format_number`` sees an already rounded value, so its own rounding
    never applies.
    """
    return F.format_number(F.round(value.cast("decimal(38,6)"), 2), 2)


def money_text_of_ratio(amount: Column, divisor: Column) -> Column:
    """Money text of ``amount / divisor`` for a decimal amount with 2 places.

    The quotient is rounded in whole cents with integer arithmetic, so very
    large divisors cannot introduce a second rounding.
    """
    cents = (amount * F.lit(100)).cast("decimal(38,0)")
    mag = floor_div(F.lit(2) * F.abs(cents) + divisor, F.lit(2) * divisor)
    signed = F.when(cents < 0, -mag).otherwise(mag)
    value = (signed * hundredth()).cast("decimal(38,2)")
    return F.when((divisor != 0) & amount.isNotNull(), F.format_number(value, 2))


def percent_text(pct: Column) -> Column:
    """A decimal(_, 2) percentage as text with exactly two decimals and '%'."""
    return F.concat(pct.cast("decimal(7,2)").cast("string"), F.lit("%"))
