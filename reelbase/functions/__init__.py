"""Column expressions shared by the operators."""

from reelbase.functions.columns import (
    blank_to_null,
    is_json_object,
    join_field,
    placeholders_to_null,
    split_tokens,
    text_match,
    token_match,
)

__all__ = [
    "blank_to_null",
    "is_json_object",
    "join_field",
    "placeholders_to_null",
    "split_tokens",
    "text_match",
    "token_match",
]
