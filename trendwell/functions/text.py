"""Entity rules over post text, as Spark column expressions.

The rules are those of the collector: a hashtag is a space-separated token
that starts with ``#``; a URL is any match of ``URL_PATTERN``; a host is the
authority of a URL without user info or port.  Every expression treats a null
text as a text without entities and returns an empty array for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL: scheme (any case), ':' then '//' or backslashes, then the body
# characters the collector accepts.  There is no left boundary, so 'sftp://x'
# yields 'ftp://x', and the body may be empty.
URL_PATTERN = r"(?i:https?|ftp|gopher|telnet|file):(?://|\\)+[A-Za-z0-9_#$%&()+,./:;<=?@\\~-]*"

# The host of a URL: after 'scheme://' and optional user info, up to the first
# '/', '?', '#' or ':'.  No match, or an empty group, means no host.
HOST_PATTERN = r"^[A-Za-z]+://(?:[^/?#@]*@)?([^/?#:]*)"

# A hashtag: a token that begins after the start of the text or after a
# U+0020 space, starts with '#', and runs to the next U+0020.  This equals
# splitting on single spaces and keeping the pieces that start with '#'.
HASHTAG_PATTERN = r"(?:^|(?<= ))#[^ ]*"

# Substrings that mark a host as a photo service (case-sensitive).
PHOTO_NEEDLES = ("instagram", "pic.twitter.com")


def _text(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col, F.lit(""))


def hashtags(text: Column | str) -> Column:
    """Hashtag tokens of ``text`` in text order, verbatim, repeats kept."""
    return F.regexp_extract_all(_text(text), F.lit(HASHTAG_PATTERN), 0)


def urls(text: Column | str) -> Column:
    """Successive non-overlapping URL matches of ``text``, left to right."""
    return F.regexp_extract_all(_text(text), F.lit(URL_PATTERN), 0)


def host_of(url: Column | str) -> Column:
    """The host of one URL, or '' when it has none."""
    col = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(col, HOST_PATTERN, 1)


def hosts(url_array: Column) -> Column:
    """Non-empty hosts of an array of URLs, in order."""
    return F.filter(F.transform(url_array, host_of), lambda h: h != "")


def is_secure_url(url: Column | str) -> Column:
    """True for URLs whose scheme is written 'https' in lower case."""
    col = F.col(url) if isinstance(url, str) else url
    return col.startswith("https")


def is_photo_host(host: Column | str, needles: tuple[str, ...] = PHOTO_NEEDLES) -> Column:
    """True for hosts containing one of ``needles`` (case-sensitive)."""
    col = F.col(host) if isinstance(host, str) else host
    cond = F.lit(False)
    for needle in needles:
        cond = cond | col.contains(needle)
    return cond
