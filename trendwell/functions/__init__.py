"""Column expressions shared by every operator: tokens, links, emoji, windows."""

from trendwell.functions.text import (
    HASHTAG_PATTERN, HOST_PATTERN, PHOTO_NEEDLES, URL_PATTERN,
    hashtags, host_of, hosts, is_photo_host, is_secure_url, urls,
)
from trendwell.functions.time import minute_window, posted_at, second_window

__all__ = [
    "HASHTAG_PATTERN", "HOST_PATTERN", "PHOTO_NEEDLES", "URL_PATTERN",
    "hashtags", "host_of", "hosts", "is_photo_host", "is_secure_url", "urls",
    "minute_window", "posted_at", "second_window",
]
