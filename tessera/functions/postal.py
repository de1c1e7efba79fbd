"""Postal-code expressions.

Stored codes are dirty: ZIP+4 values, codes that lost their leading zeros,
blank padding and nulls.  These expressions give every code one canonical
five-digit form without ever shortening a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """Text without white space around it, with empty text as null."""
    t = trimmed(c)
    return F.when(t != "", t)


def pad5(c) -> Column:
    """Left-pad with '0' to five characters; longer values are kept whole.

    Plain ``lpad`` cuts values longer than the width, so the width is the
    larger of five and the value's own length.
    """
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(5)), "0")


def normalize_zip(c) -> Column:
    """Trim, then pad to five characters; null for null or blank values."""
    return pad5(blank_to_null(c))


def zip_base(c) -> Column:
    """Trimmed text before the first '-', padded like ``normalize_zip``."""
    t = blank_to_null(c)
    return pad5(F.substring_index(t, "-", 1))


def zip_well_formed(c) -> Column:
    """True for five digits, optionally followed by '-' and four digits."""
    t = trimmed(c)
    return F.coalesce(t.rlike(r"^[0-9]{5}(-[0-9]{4})?$"), F.lit(False))
