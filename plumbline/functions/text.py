"""Whitespace trimming, tokenization and credential redaction for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Pattern for HTTP Basic auth credentials, and the placeholders for redacted credentials and empty output.
_BASIC_AUTH_PATTERN = r"(Authorization: Basic )[A-Za-z0-9+/=]+"
_REDACTED = "***REDACTED***"
_NO_OUTPUT = "No output"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def words(text: Column) -> Column:
    """Tokenize into lowercase runs of Unicode letters, numbers and underscores. Null yields an empty array."""
    return _extract_lowercase_matches(text, f"{_WORD_CHARACTER}+")


def terms(text: Column) -> Column:
    """Extract the lowercase tokens of two or more characters that are used as classifier input."""
    return _extract_lowercase_matches(text, f"{_WORD_CHARACTER}{_WORD_CHARACTER}+")


def _extract_lowercase_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def redact_credentials(output: Column) -> Column:
    """Redact Basic auth credentials from a file transfer tool's output so it can be stored or displayed."""
    redacted = F.regexp_replace(output, _BASIC_AUTH_PATTERN, f"$1{_REDACTED}")
    return F.when(output != "", redacted).otherwise(_NO_OUTPUT)
