"""Expressions for list literals stored as strings, such as ``['email', "phone"]``.

Strings are parsed by Spark's JSON parser, which accepts both quote styles. They are never
evaluated as code.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    from_json,
    json_array_length,
    lit,
    when,
)

TokenMatch = Literal["element", "substring"]
SEARCH_FUNCTIONS: dict[TokenMatch, str] = {
    "element": "array_contains",
    "substring": "contains",
}


def parse_list(text: Column) -> Column:
    """Parse a list literal into a string array: empty for null input, null for malformed input."""
    options = {"allowUnquotedControlChars": "true"}
    return from_json(coalesce(text, lit("[]")), "array<string>", options)


def list_length(text: Column) -> Column:
    """Return the number of elements, including duplicates, or 0 for null or malformed input.

    This counts the elements without decoding them, so prefer it to ``size(parse_list(...))``.
    """
    return coalesce(json_array_length(text), lit(0))


def to_searchable(text: Column, match: TokenMatch) -> Column:
    """Return the input for ``SEARCH_FUNCTIONS[match]``: the parsed array or the raw string."""
    if match not in SEARCH_FUNCTIONS:
        raise ValueError(f"match must be 'element' or 'substring', not {match!r}")
    return parse_list(text) if match == "element" else text


def has_token(
    text: Column, token: Column | str, match: TokenMatch = "element"
) -> Column:
    """Return 1 if the list contains the token, otherwise 0.

    With ``match="substring"`` the raw text is searched, so ``email`` matches ``['work_email']``.
    """
    searchable = to_searchable(text, match)
    return when(
        call_function(SEARCH_FUNCTIONS[match], searchable, lit(token)), 1
    ).otherwise(0)
