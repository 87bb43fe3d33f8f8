"""Column expressions shared by the jobs."""

from duowiki.functions.text import (
    leading_int,
    loose_form,
    normal_form,
    percent_decode,
    remove_first,
    remove_first_ci,
    split_fields,
    split_keep_inner,
    strict_bigint,
    title_key,
    tokens,
)

__all__ = [
    "leading_int",
    "loose_form",
    "normal_form",
    "percent_decode",
    "remove_first",
    "remove_first_ci",
    "split_fields",
    "split_keep_inner",
    "strict_bigint",
    "title_key",
    "tokens",
]
