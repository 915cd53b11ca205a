"""Text standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_text(col: Column) -> Column:
    """Upper-cases text without trimming, so ' Male' stays distinct from 'MALE'."""
    return F.upper(col)


def title_case(col: Column) -> Column:
    """Lower-cases the text, then upper-cases its first letter and each letter after white space.

    A hyphen starts no new word: 'COVID-19' becomes 'Covid-19'. ``initcap``
    starts words only at spaces, so the few texts with other white space get a
    space after each such character for its work, marked to be taken out again.
    """
    spaced = F.regexp_replace(col, r"([\t\n\x0B\f\r])", "$1\uE000 ")
    return F.when(col.rlike(r"[\t\n\x0B\f\r]"), F.replace(F.initcap(spaced), F.lit("\uE000 "), F.lit(""))).otherwise(F.initcap(col))


def first_line_normalised(col: Column) -> Column:
    """Text up to the first line break, trimmed of white space at both ends, lower-cased."""
    first = F.regexp_extract(col, r"^[^\r\n]*", 0)
    trimmed = F.regexp_replace(first, r"^\s+|\s+$", "")
    return F.when(col.isNotNull(), F.lower(trimmed))
