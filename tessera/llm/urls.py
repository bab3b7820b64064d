"""Canonical URLs and host names as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_url(url: Column) -> Column:
    """One spelling per page: no fragment, default port or tracking parameter; lower-case host, ``https``.

    The remaining query parameters are sorted and an empty path becomes ``/``. Null stays null and
    text that is no http(s) URL stays as it is, trimmed.
    """
    url = F.trim(url)
    pattern = r"(?i)^(https?)://([^/?#]*)([^?#]*)(?:\?([^#]*))?(?:#.*)?$"
    part = lambda i: F.regexp_extract(url, pattern, i)
    host = F.regexp_replace(F.lower(part(2)), r":(80|443)$", "")
    kept = F.filter(F.split(part(4), "&"), lambda p: (p != "") & ~F.lower(p).rlike(r"^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"))
    query = F.array_join(F.array_sort(kept), "&")
    path = F.when(part(3) == "", "/").otherwise(part(3))
    return F.when(url.rlike(pattern), F.concat(F.lit("https://"), host, path,
                                               F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))\
        .otherwise(url)


def host_of(url: Column) -> Column:
    """The lower-case host of an http(s) URL without port and user, or null."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^https?://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", F.regexp_replace(host, r"\.$", ""))


def domains_of(host: Column) -> Column:
    """A host name and every domain above it down to two labels: ``a.b.c`` gives ``a.b.c`` and ``b.c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
