"""URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL: the text after the first ``://`` up to ``/``, ``?``, ``#`` or ``:``.

    Anything up to a last ``@`` in that text is removed; case and subdomains are kept.
    NULL when there is no ``://`` or the host is empty.
    """
    authority = F.regexp_extract(url, r"^.*?://([^/?#:]*)", 1)
    host = F.regexp_extract(authority, r"([^@]*)$", 1)
    return F.when(url.contains("://") & (host != ""), host)
