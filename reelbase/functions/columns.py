"""Scalar column expressions for catalog text, pipe strings and JSON.

All of them are built-in Catalyst expressions, so they run inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbase.schemas import TEXT_PLACEHOLDERS

PIPE = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-space text becomes NULL; other text is unchanged.

    Only the space character counts as blank (``trim`` strips spaces), so a
    lone tab is kept.
    """
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def join_field(arr: Column | str, field: str = "name", sep: str = PIPE) -> Column:
    """One field of an array of structs as a ``sep``-joined string.

    NULL field values are skipped, empty ones kept; a NULL or empty array, or
    a result that is only spaces, gives NULL.
    """
    arr = _col(arr)
    return blank_to_null(F.array_join(arr.getField(field), sep))


def split_tokens(c: Column | str, sep: str = PIPE) -> Column:
    """A ``sep``-joined string back to an array; NULL or blank gives ``[]``.

    Empty tokens are kept, so ``"a||b"`` gives three tokens.
    """
    c = _col(c)
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.when(F.trim(c) != "", F.split(c, pattern, -1)).otherwise(
        F.array().cast("array<string>"))


def token_match(tokens: Column | str, token: str) -> Column:
    """True when some element equals ``token`` ignoring case (spaces kept)."""
    wanted = F.lower(F.lit(token))
    return F.exists(_col(tokens), lambda x: F.lower(x) == wanted)


def text_match(c: Column | str, text: str) -> Column:
    """Case-insensitive literal substring test; NULL input gives NULL."""
    return F.lower(_col(c)).contains(F.lower(F.lit(text)))


def placeholders_to_null(c: Column | str,
                         placeholders: Sequence[str] | None = None) -> Column:
    """NULL when the trimmed, lower-cased text is a placeholder word.

    Kept text is returned untrimmed.
    """
    c = _col(c)
    words = list(TEXT_PLACEHOLDERS if placeholders is None else placeholders)
    return F.when(~F.lower(F.trim(c)).isin(words) | c.isNull(), c)


def is_json_object(body: Column | str) -> Column:
    """True when the text is one complete JSON object (``{}`` included).

    Truncated text, arrays, scalars, empty strings, NULL and text after the
    object give false.
    """
    # The object functions stop after the first object; inside brackets, more text breaks the array.
    alone = F.json_array_length(F.concat(F.lit("["), _col(body), F.lit("]"))) == 1
    return F.json_object_keys(_col(body)).isNotNull() & F.coalesce(alone, F.lit(False))
