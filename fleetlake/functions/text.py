"""Unicode-aware trimming and blank checks."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    octet_length,
    translate,
    trim,
    when,
)

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACES = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing Unicode spaces; null for null input."""
    # Trimming a character set is slow, so use a fast path for ASCII, whose only space is U+0020.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, trim(text)).otherwise(btrim(text, lit(SPACES)))


def has_text(text: Column) -> Column:
    """Check whether the value contains a non-space character. Never null."""
    # This range contains no spaces, so most values short-circuit without being trimmed.
    starts_with_non_space = (text >= "!") & (text < "\u00a0")
    return text.isNotNull() & (starts_with_non_space | (trim_spaces(text) != ""))


def is_blank(text: Column) -> Column:
    """Check whether the value is null, empty or all spaces. Never null."""
    return ~has_text(text)


def is_padded(text: Column) -> Column:
    """Check whether the value has leading or trailing spaces; null for null input."""
    return text != trim_spaces(text)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
