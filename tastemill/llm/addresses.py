"""Column expressions for parsing and normalizing URLs. Malformed URLs never raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    trim,
    when,
)

# Captures host, port, path and query. Scheme and userinfo are optional and not captured.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
)

# A host's last two labels, or three for a generic label under a ccTLD, as in "example.co.uk".
_DOMAIN_PATTERN = r"([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL or bare hostname. Null yields an empty string."""
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    return coalesce(rtrim(host, lit(".")), lit(""))


def extract_domain(host: Column | str) -> Column:
    """Extract the registered domain from a host."""
    return regexp_extract(host, _DOMAIN_PATTERN, 1)


def extract_tld(host: Column | str) -> Column:
    """Extract the top-level domain, or an empty string if the host has no dot."""
    return regexp_extract(host, r"\.([^.]+)$", 1)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to its canonical form. Null input yields null.

    Removes the scheme, userinfo, ``www.``, default port, fragment and tracking parameters,
    lowercases the host and sorts the remaining query parameters. The path's case is preserved.
    """
    port, path, query = (
        trim(regexp_extract(url, _URL_PATTERN, group)) for group in (2, 3, 4)
    )
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return concat(
        regexp_replace(extract_host(url), r"^www\.", ""),
        when(port.isin("", "80", "443"), "").otherwise(concat(lit(":"), port)),
        when(path == "", "/").otherwise(path),
        rtrim(concat(lit("?"), array_join(sort_array(params), "&")), lit("?")),
    )
