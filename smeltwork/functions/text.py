"""Helpers for converting HTML fragments to short plain text. Lengths are measured in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Control characters, zero-width characters, separators and direction marks left by heading anchors.
_INVISIBLE_CHARS_PATTERN = r"[\u0080-\u009f\u200b-\u200f\u2028-\u202e]"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_markup(html: Column) -> Column:
    """Remove HTML comments, then tags, without inserting separators or decoding entities.

    Each pattern also consumes and restores unterminated markup. Otherwise, every unmatched `<` would
    trigger another scan to the end of the page.
    """
    without_comments = F.regexp_replace(
        html, r"<!--(?:[^>]*-->|(?<=(<!--))([^>]*))", "$1$2"
    )
    without_tags = F.regexp_replace(
        without_comments, r"<(?:[^>]*>|(?<=(<))([^>]*))", "$1$2"
    )
    return F.when(html.contains("<"), without_tags).otherwise(html)


def clean_title(html: Column, drop_latin1: bool = False) -> Column:
    """Strip markup, invisible characters and surrounding whitespace from a heading.

    `drop_latin1` also removes U+00A0 to U+00FF. This clears mojibake from UTF-8 pages decoded as
    Latin-1, but also removes valid accented letters.
    """
    removal_pattern = (
        rf"{_INVISIBLE_CHARS_PATTERN}|[\u00a0-\u00ff]"
        if drop_latin1
        else _INVISIBLE_CHARS_PATTERN
    )
    return strip_whitespace(F.regexp_replace(strip_markup(html), removal_pattern, ""))


def text_snippet(html: Column, width: int = 250) -> Column:
    """Convert HTML to a single line of plain text, truncated to `width` for display."""
    whitespace_pattern = rf"{SPACE_PATTERN}{{2,}}|[{SPACE_PATTERN}&&[^ ]]"
    return F.substring(
        F.trim(F.regexp_replace(strip_markup(html), whitespace_pattern, " ")), 1, width
    )


def ellipsize(text: Column, width: int) -> Column:
    """Keep the first `width` characters, appending `...` only if the text was truncated."""
    return F.when(
        F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))
    ).otherwise(text)


def contains_word(text: Column, word: Column) -> Column:
    """Check whether the literal `word` occurs with no adjacent ASCII letter, digit or underscore."""
    escaped_word = F.replace(word, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return text.contains(word) & F.rlike(
        text, F.concat(F.lit(r"(?<!\w)\Q"), escaped_word, F.lit(r"\E(?!\w)"))
    )


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize the lowercased text, returning the matches of `pattern` in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
