"""Text helpers: Han terms and the last comma segment."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points of Han characters, as the inside of a character class.
HAN = "⺀-⿟々〇〡-〩〸-〻㐀-䶿一-鿿豈-﫿\U00020000-\U000323af"
_HAN_ONLY = re.compile(f"^[{HAN}]+$")


def is_han_only(term: str) -> bool:
    return bool(_HAN_ONLY.match(term))


def last_comma_segment(text: Column) -> Column:
    """Text after the last ASCII comma, trailing commas removed first; the
    whole text when there is no comma."""
    trimmed = F.regexp_replace(text, ",+$", "")
    return F.substring_index(trimmed, ",", -1)
