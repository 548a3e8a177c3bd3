"""Column expressions for message text: splitting, cleaning and stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are separated by runs of space, tab, LF, FF and CR only; no-break
# spaces and vertical tab stay inside tokens.
TOKEN_SEPARATOR = "[ \\t\\n\\f\\r]+"

# The 20 punctuation characters removed from tokens.
PUNCTUATION = ".,?!;:\"'`+=<>|&%$~*^"

# White space as Python's str.strip() sees it: the Unicode White_Space
# characters plus the information separators U+001C to U+001F.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# One character with the Unicode property White_Space.
WHITE_SPACE = "\\p{IsWhite_Space}"

# A whole value that is empty or only space, tab, LF, FF and CR.
BLANK = "\\A[ \\t\\n\\f\\r]*\\z"

_PUNCT_CLASS = "[" + "".join("\\" + c for c in PUNCTUATION) + "]"
_NON_PUNCT_CLASS = "[^" + "".join("\\" + c for c in PUNCTUATION) + "]"
_FIRST_PUNCT_RUN = "^(" + _NON_PUNCT_CLASS + "*)" + _PUNCT_CLASS + "+"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, "^" + UNICODE_SPACE + "+|" + UNICODE_SPACE + "+\\z", "")


def lstrip_unicode(c: Column) -> Column:
    """Remove leading Unicode white space."""
    return F.regexp_replace(c, "^" + UNICODE_SPACE + "+", "")


def remove_punctuation(c: Column, mode: str = "first") -> Column:
    """Delete punctuation from a token.

    ``first`` deletes only the leftmost maximal run of punctuation characters,
    wherever it lies; ``all`` deletes every punctuation character.
    """
    if mode == "first":
        return F.regexp_replace(c, _FIRST_PUNCT_RUN, "$1")
    if mode == "all":
        return F.regexp_replace(c, _PUNCT_CLASS, "")
    raise ValueError(f"unknown punctuation mode {mode!r}")


def cleans_to_empty(token: Column) -> Column:
    """True when a raw token is empty or only punctuation, i.e. cleaning leaves nothing.

    Lower-casing never turns a letter into punctuation, so testing the raw
    token is the same as testing the cleaned one, without running the
    cleaning twice.
    """
    return token.rlike("\\A" + _PUNCT_CLASS + "*\\z")


def clean_token(c: Column, punctuation: str = "first") -> Column:
    """Lower-case a raw token (Unicode full mapping) and remove punctuation."""
    return remove_punctuation(F.lower(c), punctuation)


def split_tokens(message: Column) -> Column:
    """Split a message into raw tokens; NULL stays NULL."""
    return F.split(message, TOKEN_SEPARATOR)


def clean_words(message: Column, punctuation: str = "first") -> Column:
    """Array of the cleaned, non-empty words of a message (NULL for NULL)."""
    cleaned = F.transform(split_tokens(message), lambda t: clean_token(t, punctuation))
    return F.filter(cleaned, lambda w: w != F.lit(""))


def is_blank(c: Column) -> Column:
    """True when the whole value is empty or only space, tab, LF, FF and CR."""
    return c.rlike(BLANK)
