"""Text matching on raw strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs and line breaks)."""
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))


def matches_whole(text: Column, pattern: str) -> Column:
    """Whether the entire text matches the regular expression ``pattern``.

    Anchored with ``\\A`` and ``\\z`` so a trailing newline or any extra character
    prevents the match (``$`` would accept a final newline).
    """
    return text.rlike(r"\A(?:" + pattern + r")\z")


def contains_pattern(text: Column, pattern: str) -> Column:
    """Whether the regular expression ``pattern`` occurs anywhere in the text."""
    return text.rlike(pattern)


def literal_pattern(literal: str) -> str:
    """A regular expression matching ``literal`` exactly."""
    return re.escape(literal)


def first_match_label(
    text: Column, rules: list[tuple[str, str]], whole: bool
) -> Column:
    """Label of the first ``(pattern, label)`` rule the text matches, else NULL."""
    test = matches_whole if whole else contains_pattern
    expr = None
    for pattern, label in rules:
        cond = test(text, pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
