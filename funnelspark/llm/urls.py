"""Parse and normalize URLs. Any string is accepted, since crawls contain many malformed URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures host, port, path and query. The scheme, userinfo and fragment are ignored.
_URL_PATTERN = (
    r"(?s)^\s*(?:[a-zA-Z][\w+.-]*+://)?(?:[^/?#@]*+@)?"
    r"(\[[^/?#\]]*+\]|[^/?#:]*+)(:\d*+)?([^?#]*+)\??([^#]*+)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname."""
    return F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))


def reversed_host(url: Column) -> Column:
    """Return the host labels in reverse order without 'www', e.g. 'com,example,blog'."""
    labels = F.split(F.regexp_replace(extract_host(url), r"^www\d*\.", ""), r"\.")
    return F.array_join(F.reverse(labels), ",")


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts pages by domain, e.g. 'com,example)/a?x=1&y=2'.

    Drops the scheme, default ports and fragment, sorts the query parameters, and replaces spaces
    and control characters with '%20'. A null URL is treated as an empty string.
    """
    url = F.coalesce(url, F.lit(""))
    port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat_ws(
        "",
        reversed_host(url),
        F.when(~port.isin(":", ":80", ":443"), port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")
