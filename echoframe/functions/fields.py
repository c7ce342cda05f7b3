"""Column expressions that parse the delimited fields of a post.

List fields (``entities``, ``mentions``, ``hashtags``, ``urls``) use the
literal ``null;`` as their empty marker; now and then a field is SQL NULL or
the empty string instead. All parsing here is built-in Spark expressions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_MARKER = "null;"
URL_SEPARATOR = ":-:"

# Sentiment is "<positive> <negative>", both integers, e.g. "2 -1".
SENTIMENT_PATTERN = r"^([+-]?[0-9]+) ([+-]?[0-9]+)$"
# Authority of a link: after an optional scheme, "//" up to "/", "?" or "#".
URL_AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
# Path of a link: after the optional scheme and authority, up to "?" or "#".
URL_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marker_filled(c: str | Column) -> Column:
    """The field with NULL or the empty string replaced by ``null;``."""
    c = col_(c)
    return F.when(c.isNull() | (c == ""), F.lit(EMPTY_MARKER)).otherwise(c)


def is_empty_list(c: str | Column) -> Column:
    """True for ``null;``, the empty string or NULL."""
    c = col_(c)
    return c.isNull() | (c == "") | (c == EMPTY_MARKER)


def starts_with_marker(c: str | Column) -> Column:
    """1 if the (marker-filled) field starts with ``null;``, else 0."""
    return marker_filled(c).startswith(EMPTY_MARKER).cast("int")


def sentiment_positive(c: str | Column = "sentiment") -> Column:
    """First integer of a well-formed sentiment, else NULL."""
    c = col_(c)
    return F.when(c.rlike(SENTIMENT_PATTERN),
                  F.regexp_extract(c, SENTIMENT_PATTERN, 1).try_cast("int"))


def sentiment_negative(c: str | Column = "sentiment") -> Column:
    """Second integer of a well-formed sentiment, sign kept, else NULL."""
    c = col_(c)
    return F.when(c.rlike(SENTIMENT_PATTERN),
                  F.regexp_extract(c, SENTIMENT_PATTERN, 2).try_cast("int"))


def space_list(c: str | Column) -> Column:
    """Pieces of a space-separated list field, empty pieces dropped.

    ``null;``, the empty string and NULL give an empty array.
    """
    c = col_(c)
    return F.when(is_empty_list(c), F.array().cast("array<string>")).otherwise(
        F.filter(F.split(c, " "), lambda p: p != ""))


def url_list(c: str | Column = "urls") -> Column:
    """Links of the ``urls`` field (split on ``:-:``), blank pieces dropped.

    ``null;``, the empty string and NULL give an empty array.
    """
    c = col_(c)
    return F.when(is_empty_list(c), F.array().cast("array<string>")).otherwise(
        F.filter(F.split(c, URL_SEPARATOR), lambda p: F.trim(p) != ""))


def entity_pieces(c: str | Column = "entities") -> Column:
    """Pieces of ``entities`` that end in ``;`` and contain ``:``.

    The text after the final ``;`` is not a finished piece and is dropped.
    NULL gives an empty array.
    """
    parts = F.split(F.coalesce(col_(c), F.lit("")), ";")
    finished = F.slice(parts, 1, F.size(parts) - 1)
    return F.filter(finished, lambda p: p.contains(":"))


def entity_surface(piece: Column) -> Column:
    """Field 1 of an entity piece: the text before its first ``:``."""
    return F.substring_index(piece, ":", 1)


def entity_annotation(piece: Column) -> Column:
    """Field 2 of an entity piece: the text between its first and second ``:``."""
    return F.substring_index(F.substring_index(piece, ":", 2), ":", -1)


def entity_count(c: str | Column = "entities") -> Column:
    """Number of finished pieces with a ``:``; 0 for the marker or NULL."""
    return F.size(entity_pieces(c))


def entity_annotated_text(c: str | Column = "entities") -> Column:
    """Annotations joined by spaces, ``%28`` and ``%29`` removed."""
    return F.array_join(
        F.transform(entity_pieces(c),
                    lambda p: F.replace(F.replace(entity_annotation(p), F.lit("%28"), F.lit("")),
                                        F.lit("%29"), F.lit(""))),
        " ")


def entity_surface_text(c: str | Column = "entities") -> Column:
    """Surface forms joined by single spaces ('' when there is none)."""
    return F.array_join(F.transform(entity_pieces(c), entity_surface), " ")


def url_authorities(c: str | Column = "urls") -> Column:
    """Authority of each link, port and user info kept, '' when absent."""
    return F.transform(url_list(c), lambda u: F.regexp_extract(u, URL_AUTHORITY_PATTERN, 1))


def url_hosts_text(c: str | Column = "urls") -> Column:
    """Link authorities with ``.`` as ``_``, space-joined and lowercased."""
    c = col_(c)
    hosts = F.lower(F.array_join(
        F.transform(url_authorities(c), lambda h: F.replace(h, F.lit("."), F.lit("_"))), " "))
    return F.when(marker_filled(c).startswith(EMPTY_MARKER), F.lit("")).otherwise(hosts)


def url_paths_text(c: str | Column = "urls") -> Column:
    """Link paths without query, fragment or last-segment ``;params``."""
    c = col_(c)
    paths = F.array_join(
        F.transform(url_list(c), lambda u: F.regexp_replace(
            F.regexp_extract(u, URL_PATH_PATTERN, 1), r";[^/]*$", "")),
        " ")
    return F.when(marker_filled(c).startswith(EMPTY_MARKER), F.lit("")).otherwise(paths)
