"""Column expressions for tokenising note text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscores; a token is a word that is not all digits.
# The lookbehind matches a run of digits only from its first digit, which avoids rescanning long numbers.
WORD_PATTERN = r"\w+"
TOKEN_PATTERN = r"[a-z_]\w*|\d(?<!\d\d)\d*+\w+"

PREVIEW_CHARACTERS = 100


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def extract_words(text: Column | str) -> Column:
    """Extract lowercase words in order, including numbers. Null text returns an empty array."""
    return _extract_matches(text, WORD_PATTERN)


def drop_numeric(words: Column | str) -> Column:
    """Remove words that contain only digits. Alphanumeric words such as the dose ``81mg`` are kept."""
    return F.filter(words, lambda word: word.rlike("[^0-9]"))


def tokenize(text: Column | str) -> Column:
    """Tokenise text in a single pass. Equivalent to ``drop_numeric(extract_words(text))``."""
    return _extract_matches(text, TOKEN_PATTERN)


def format_preview(words: Column | str) -> Column:
    """Join words into a truncated preview for reports. An ellipsis is always appended."""
    return F.concat(
        F.substring(F.array_join(words, " "), 1, PREVIEW_CHARACTERS), F.lit("...")
    )
