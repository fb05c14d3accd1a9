"""String keys as native column expressions: file-safe names, file stems, request keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a file-safe key keeps: Unicode letters, decimal digits and the space.
SAFE_KEY_DROP = r"[^\p{L}\p{Nd} ]"
# Characters a request key keeps: Unicode letters, any numeric character and the space.
REQUEST_KEY_DROP = r"[^\p{L}\p{N} ]"
REQUEST_KEY_LENGTH = 50
REQUEST_KEY_PREFIX = "analysis_"

# Search templates of the downloader: the bulk query, the two fallbacks, and outside requests.
BULK_QUERY = "ytsearch1:{title} {artist} audio"
FALLBACK_QUERIES = ("scsearch1:{title} {artist}", "ytsearch1:{title} {artist} lyrics")
OUTSIDE_QUERY = "ytsearch1:{text} official audio"
LINK_PREFIXES = ("http://", "https://")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_key(title, artist) -> Column:
    """``title - artist`` keeping letters, decimal digits and spaces, right-trimmed.

    The hyphen is dropped, so title and artist end up two spaces apart. Case,
    accents and non-Latin letters stay. A null name gives a null key.
    """
    joined = F.concat(_col(title), F.lit(" - "), _col(artist))
    return F.rtrim(F.regexp_replace(joined, SAFE_KEY_DROP, ""))


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_stem(path) -> Column:
    """File name without its last '.extension'; a name without '.' is unchanged."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def file_ext(path) -> Column:
    """What follows the final '.' of the file name, or '' when there is none."""
    return F.regexp_extract(file_name(path), r"\.([^.]*)\z", 1)


def request_key(text) -> Column:
    """Cache key of an outside request: alphanumerics and spaces, right-trimmed, 50 chars."""
    kept = F.rtrim(F.regexp_replace(_col(text), REQUEST_KEY_DROP, ""))
    return F.concat(F.lit(REQUEST_KEY_PREFIX), F.substring(kept, 1, REQUEST_KEY_LENGTH))


def _fill(template: str, **cols: Column) -> Column:
    """Fill a ``{name}`` template with column values (a null value gives null)."""
    parts = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(cols[rest[start + 1:end]])
        rest = rest[end + 1:]
    return F.concat(*parts)


def bulk_query(title, artist, template: str = BULK_QUERY) -> Column:
    """The downloader's first search string for a catalog line ({title} and {artist} are filled)."""
    return _fill(template, title=_col(title), artist=_col(artist))


def fallback_queries(title, artist, templates=FALLBACK_QUERIES) -> Column:
    """The search strings tried in turn when the first one finds nothing."""
    return F.array(*[_fill(t, title=_col(title), artist=_col(artist)) for t in templates])


def outside_query(text, template: str = OUTSIDE_QUERY, link_prefixes=LINK_PREFIXES) -> Column:
    """A link passes through unchanged (case-sensitive prefixes); free text becomes a search string."""
    t = _col(text)
    is_link = None
    for prefix in link_prefixes:
        cond = t.startswith(prefix)
        is_link = cond if is_link is None else is_link | cond
    return F.when(is_link, t).otherwise(_fill(template, text=t))
