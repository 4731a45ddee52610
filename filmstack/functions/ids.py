"""Identifier canonicalisation.

A raw id is accepted as a UUID when, after deleting every ``urn:`` and
``uuid:``, stripping braces from both ends and deleting all hyphens, exactly
32 hexadecimal digits remain.  The canonical form is lower case, grouped
8-4-4-4-12.  Anything else maps to NULL.  Spaces are never stripped.

The rule runs on every id and reference of every row, so it has to stay cheap:
one match finds the ids that are canonical already, and only the others are
taken apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_CANONICAL = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _hex_digits(raw: Column) -> Column:
    s = F.replace(F.replace(raw, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    s = F.btrim(s, F.lit("{}"))
    return F.lower(F.replace(s, F.lit("-"), F.lit("")))


def _is_hex32(h: Column) -> Column:
    return (F.length(h) == 32) & (F.translate(h, "0123456789abcdef", "") == F.lit(""))


def _grouped(h: Column) -> Column:
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-"),
        F.substring(h, 13, 4), F.lit("-"), F.substring(h, 17, 4), F.lit("-"),
        F.substring(h, 21, 12),
    )


def canonical_uuid(raw: Column) -> Column:
    h = _hex_digits(raw)
    return F.when(raw.rlike(_CANONICAL), raw).when(_is_hex32(h), _grouped(h))


def packed_uuid(canonical: Column) -> Column:
    """The 16 bytes of a canonical UUID, less than half of its text to shuffle."""
    return F.unhex(F.replace(canonical, F.lit("-"), F.lit("")))


def unpacked_uuid(packed: Column) -> Column:
    return _grouped(F.lower(F.hex(packed)))


def is_uuid(raw: Column) -> Column:
    return F.coalesce(raw.rlike(_CANONICAL) | _is_hex32(_hex_digits(raw)), F.lit(False))
