"""Host extraction with the lenient reading of the original counting job.

The counting job read hosts with a forgiving URL parser: a missing scheme is
assumed to be ``http://``, credentials and ports are skipped, and case, ``www.``,
trailing dots, underscores, commas and non-ASCII letters are all kept. Spark's
``parse_url`` is stricter (it rejects underscores, commas, spaces and non-ASCII
hosts), so it would silently lose visits. The rule is expressed as one Java regex
evaluated JVM-side, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The host rule: scheme http or https in any case, optional credentials, then the
# host (a bracketed IPv6 literal or a run of characters other than / ? # : @ [ ]),
# an optional numeric port, and then a path, query or fragment start or the end.
HOST_PATTERN = r"^(?i:https?)://(?:[^/?#@]*@)?(\[[0-9A-Fa-f:.]+\]|[^/?#:@\[\]]*)(?::[0-9]*)?(?:[/?#]|$)"

# Trailing control characters and spaces (U+0000 to U+0020) are ignored.
TRAILING_BLANKS = "".join(chr(c) for c in range(0x21))

# Java regex flag: only "\n" ends a line, so "$" means the end of the text once
# trailing blanks are gone (as in the pattern's plain reading).
_UNIX_LINES = "(?d)"


def with_default_scheme(url: Column) -> Column:
    """Put ``http://`` in front of a URL that does not start with lower-case ``http``."""
    return F.when(url.startswith("http"), url).otherwise(F.concat(F.lit("http://"), url))


def host_matches(url: Column) -> Column:
    """The host rule's matches as an array: ``[host]``, or ``[]`` for a malformed URL.

    The pattern is anchored, so there is at most one match. Exploding this
    array keeps exactly the readable visits, and the host is computed once per
    row: a filter on an exploded column cannot be pushed below the explode,
    so Catalyst does not copy the regex into pushed-down filters.
    """
    prepared = F.rtrim(with_default_scheme(url), F.lit(TRAILING_BLANKS))
    return F.regexp_extract_all(prepared, F.lit(_UNIX_LINES + HOST_PATTERN), 1)


def url_host(url: Column) -> Column:
    """The host of ``url`` by the lenient rule; NULL for a NULL or malformed URL.

    A match can give the empty string (``/path``, ``''``).
    """
    return F.get(host_matches(url), 0)


def without_commas(value: Column) -> Column:
    """Remove every comma, as the packed ``nation,host`` keys require."""
    return F.translate(value, ",", "")


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_upper(value: Column) -> Column:
    """Upper-case ASCII letters only; other letters are left alone."""
    return F.translate(value, _LOWER, _UPPER)


def ascii_lower(value: Column) -> Column:
    """Lower-case ASCII letters only; other letters are left alone."""
    return F.translate(value, _UPPER, _LOWER)
