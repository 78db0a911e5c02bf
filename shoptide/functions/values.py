"""Typed reads of row-image fields.

Change envelopes carry row images as ``MAP<STRING, VARIANT>``: the variant keeps
the JSON type of each value, so a code such as ``"0705"`` stays text while
``129.0`` is a number and can be written as ``129``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(image: str | Column, name: str) -> Column:
    """The variant value of ``image[name]``; null when the key is absent."""
    img = F.col(image) if isinstance(image, str) else image
    return img.getItem(name)


def as_text(v: Column) -> Column:
    """Strings as written, numbers in their JSON form, JSON null as null."""
    return v.try_cast("string")


def as_int(v: Column) -> Column:
    return v.try_cast("int")


def as_long(v: Column) -> Column:
    return v.try_cast("bigint")


def as_money(v: Column) -> Column:
    """Exact DECIMAL(16,2).

    The value is rendered to text first, so a double written as ``1.23456789E7``
    is parsed from its written digits, not from a binary fraction.
    """
    return v.try_cast("string").try_cast("decimal(16,2)")


def plain_text(v: Column) -> Column:
    """Text of a value with numbers in plain decimal: no exponent, no trailing zeros."""
    kind = F.schema_of_variant(v)
    raw = v.try_cast("string")
    numeric = kind.startswith("DOUBLE") | kind.startswith("FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric & raw.rlike(_NUMBER), plain_number(raw)).otherwise(raw)


_NUMBER = r"^(-?)(\d+)(?:\.(\d+))?(?:E(-?\d+))?$"


def plain_number(raw: Column) -> Column:
    """A number's own digits with the point where its exponent puts it."""
    part = lambda i: F.regexp_extract(raw, _NUMBER, i)
    digits = F.concat(part(2), part(3))
    point = F.length(part(2)) + F.coalesce(part(4).try_cast("int"), F.lit(0))
    placed = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
              .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits)), F.lit(".0")))
              .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))))
    short = F.regexp_replace(F.regexp_replace(placed, r"^0+(?=\d)", ""), r"\.?0+$", "")
    return F.when(short.isin("", "0"), "0").otherwise(F.concat(part(1), short))


def text(image, name: str) -> Column:
    return as_text(field(image, name))


def integer(image, name: str) -> Column:
    return as_int(field(image, name))


def long(image, name: str) -> Column:
    return as_long(field(image, name))


def money(image, name: str) -> Column:
    return as_money(field(image, name))
