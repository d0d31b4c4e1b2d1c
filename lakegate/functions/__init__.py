"""Column expressions over object keys, identities and text."""

from lakegate.functions.keys import (
    first_segment,
    folder_prefixes,
    is_folder_marker,
    key_name,
    starts_with,
)
from lakegate.functions.text import casefold_nfc, is_nfc, trim_white_space

__all__ = [
    "first_segment",
    "folder_prefixes",
    "is_folder_marker",
    "key_name",
    "starts_with",
    "casefold_nfc",
    "is_nfc",
    "trim_white_space",
]
