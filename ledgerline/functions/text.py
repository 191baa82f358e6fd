"""Text predicates and extraction.

Name filters ignore letter case by lower-casing both sides; white space is
never trimmed unless a rule says so, and accented letters only match
themselves (lower-casing maps them to their own lower-case forms).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ci(text: Column, needle: str) -> Column:
    """``needle`` occurs anywhere in ``text``, ignoring case."""
    return F.lower(text).contains(needle.lower())


def starts_with_ci(text: Column, prefix: str) -> Column:
    """``text`` begins with ``prefix``, ignoring case; leading spaces count."""
    return F.lower(text).startswith(prefix.lower())


def equals_ci_trimmed(text: Column, value: str) -> Column:
    """Equal when case and trailing spaces are ignored on both sides."""
    return F.lower(F.rtrim(text)) == value.rstrip(" ").lower()


def bracket_label(name: Column) -> Column:
    """The part of a name between its first '(' and its last character.

    With t the name without trailing spaces, p the position of the first '('
    (0 if none) and L the length of t, the label is the L - p - 1 characters
    of t from position p + 1, or '' when that count is not positive.  A name
    that ends in ')' gives the bracketed text; a name without a bracket loses
    its last character.
    """
    trimmed = F.rtrim(name)
    pos = F.instr(trimmed, "(")
    size = F.length(trimmed) - pos - F.lit(1)
    return F.when(size > 0, trimmed.substr(pos + 1, size)).otherwise(F.lit(""))
