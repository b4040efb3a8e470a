"""URL parts as text operations: they work on scheme-less URLs too, where parse_url gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemes removed from the front of a URL before the host is read.
URL_SCHEMES = ("http", "https", "android-app")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _without_scheme(c) -> Column:
    schemes = "|".join(s.replace("-", r"\-") for s in URL_SCHEMES)
    return F.regexp_replace(_col(c), rf"^({schemes})://", "")


def url_host(c) -> Column:
    """Host: the URL without a leading scheme, cut before the first '/', then before '?'."""
    return F.substring_index(F.substring_index(_without_scheme(c), "/", 1), "?", 1)


def url_path(c) -> Column:
    """Path: the text after the first '/' past the host, cut before '?' or '#'; '' when
    the URL has no '/'."""
    return F.regexp_extract(_without_scheme(c), r"^[^/]*/([^?#]*)", 1)


def url_parameter(c, name: str) -> Column:
    """Value of query parameter ``name`` (the name following '?' or '&'), up to the next
    '&' or '#'; NULL when absent or empty. No percent-decoding."""
    quoted = "".join(ch if ch.isalnum() else "\\" + ch for ch in name)
    return F.nullif(F.regexp_extract(_col(c), rf"[?&]{quoted}=([^&#]*)", 1), F.lit(""))
