"""Column expressions shared by the operators: salt hash, date text, glob patterns, line fields."""

from keyed_analytics.functions.dates import in_text_range, is_valid_day
from keyed_analytics.functions.patterns import glob_match, glob_prefix, glob_regex, glob_to_regex
from keyed_analytics.functions.salt import key_text, register_salt_hash, salt_of, string_hash
from keyed_analytics.functions.text import split_fields, strict_int

__all__ = [
    "glob_match", "glob_prefix", "glob_regex", "glob_to_regex", "in_text_range", "is_valid_day", "key_text", "register_salt_hash",
    "salt_of", "split_fields", "strict_int", "string_hash",
]
