"""URL rules that turn result and profile URLs into usernames and hosts.

Two username rules exist side by side, because the catalogue and the
operational store were built with different ones:

- the *positional* rule (catalogue): the 4th '/'-separated piece of the URL,
  case and fragments kept, any sub-path accepted;
- the *path* rule (operational): parse the URL path, lower-case it and accept
  only a bare profile path or a post/reel path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# first path segments that name a site section rather than a profile
RESERVED_SEGMENTS = ["p", "reel", "tv", "explore", "stories", "directory"]

# URL pieces: an optional scheme, an optional //host, then the path
_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/#]*)?([^#]*)"
_HOST_PATTERN = r"://([^/?#:]*)"
_FIRST_SEGMENT_PATTERN = r"^(?:[A-Za-z]+:)?(?://[^/?#]*)?/?([^/?#]*)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_query_and_slashes(url: str | Column) -> Column:
    """The URL up to its first '?', with all trailing '/' removed."""
    return F.regexp_replace(F.substring_index(_col(url), "?", 1), r"/+\z", "")


def positional_username(url: str | Column, reserved: list[str] = RESERVED_SEGMENTS) -> Column:
    """Username by path position: the 4th '/'-piece unless it is reserved.

    Empty pieces count, so ``https://host//name`` gives the empty string and a
    scheme-less ``host/a/p/X`` gives ``X``. NULL when there is no such piece.
    """
    pieces = F.split(strip_query_and_slashes(url), "/", -1)
    fourth = F.get(pieces, 3)
    return F.when((F.size(pieces) >= 4) & ~fourth.isin(*reserved), fourth)


def url_path(url: str | Column) -> Column:
    """The path of a URL: query and trailing '/' dropped, scheme and //host
    removed, cut at the first '#', and a final ``;params`` part removed."""
    path = F.regexp_extract(strip_query_and_slashes(url), _PATH_PATTERN, 1)
    return F.regexp_replace(path, r";[^/]*\z", "")


def path_segments(url: str | Column) -> Column:
    """Lower-cased, non-empty '/'-separated segments of the URL path."""
    parts = F.split(url_path(url), "/", -1)
    return F.transform(F.filter(parts, lambda s: s != ""), lambda s: F.lower(s))


def operational_username(segments: Column, profiles: bool = True, posts: bool = True,
                         reels: bool = True, reserved: list[str] = RESERVED_SEGMENTS) -> Column:
    """Username by path parsing, from :func:`path_segments`.

    One segment is a profile URL; two or more are a post (second segment ``p``)
    or a reel (``reel``) of the first segment. Each kind can be switched off.
    """
    n = F.size(segments)
    first, second = F.get(segments, 0), F.get(segments, 1)
    not_reserved = ~first.isin(*reserved)
    kinds = []
    if posts:
        kinds.append("p")
    if reels:
        kinds.append("reel")
    single = (n == 1) & not_reserved if profiles else F.lit(False)
    nested = (n >= 2) & not_reserved & second.isin(*kinds) if kinds else F.lit(False)
    return F.when(single | nested, first)


def url_host(url: str | Column) -> Column:
    """Lower-cased host after the first '://', up to '/', '?', '#' or ':'.

    NULL when the URL has no '://' or the host is empty.
    """
    u = _col(url)
    host = F.lower(F.regexp_extract(u, _HOST_PATTERN, 1))
    return F.when(F.instr(u, "://") > 0, F.nullif(host, F.lit("")))


def first_path_segment(url: str | Column) -> Column:
    """First path segment after scheme and host, as written; NULL when empty."""
    seg = F.regexp_extract(_col(url), _FIRST_SEGMENT_PATTERN, 1)
    return F.when(_col(url).isNotNull(), F.nullif(seg, F.lit("")))


def profile_url(prefix: str, username: str | Column, trailing_slash: bool = False) -> Column:
    """Profile page URL: ``prefix`` + username (+ '/' when asked)."""
    parts = [F.lit(prefix), _col(username)]
    if trailing_slash:
        parts.append(F.lit("/"))
    return F.concat(*parts)
