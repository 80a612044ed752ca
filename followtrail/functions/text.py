"""Column expressions for usernames, biographies and picture URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A-?[0-9]+\z"
_WORD = r"([\p{L}\p{M}\p{Nd}_]+)"
_HASHTAG = f"#{_WORD}"
_MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_.]*[A-Za-z0-9_])"
_LINK = r"(https?:(?=//)(\S*[^\s/.,])?)"
_LINK_OR_MENTION = r"(https?://|@)\S*"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse digits with an optional minus sign as `data_type`; null if invalid or on overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_query_string(url: Column | str) -> Column:
    """Strip a URL's query string, which changes even when the picture does not."""
    return F.substring_index(url, "?", 1)


def extract_hashtags(text: Column | str) -> Column:
    """Extract distinct hashtags, lowercased and without the `#`."""
    matches = F.regexp_extract_all(text, F.lit(_HASHTAG))
    return F.array_distinct(F.transform(matches, lambda tag: F.lower(tag)))


def extract_mentions(text: Column | str) -> Column:
    """Extract distinct mentioned handles, lowercased. Email addresses are ignored."""
    matches = F.regexp_extract_all(text, F.lit(_MENTION))
    return F.array_distinct(F.transform(matches, lambda handle: F.lower(handle)))


def extract_links(text: Column | str) -> Column:
    """Extract distinct URLs without trailing punctuation."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_LINK)))


def extract_words(text: Column | str) -> Column:
    """Extract distinct lowercased words in order, excluding URLs and mentions."""
    cleaned_text = F.regexp_replace(F.lower(text), _LINK_OR_MENTION, " ")
    return F.array_distinct(F.regexp_extract_all(cleaned_text, F.lit(_WORD)))
