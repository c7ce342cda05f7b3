"""Feature tables as compressed text with a header, read back without loss.

Fields are separated by tabs. A backslash begins the few values and characters
that plain fields can't hold: ``\\N`` is NULL and ``\\e`` an empty text, and
``\\t``, ``\\n``, ``\\r``, ``\\0`` and ``\\\\`` stand for a tab, the line breaks,
the zero character and the backslash itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
_FORMAT = {"sep": "\t", "quote": "\0", "escape": "\0", "header": "true", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class MissingColumn(ValueError):
    """A chosen column isn't in the header of a text table."""


def _as_text(name: str, kind: str) -> Column:
    value = F.col(f"`{name}`")
    if kind == "string":
        text = F.replace(value, F.lit("\\"), F.lit("\\\\"))
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
        text = F.when(value == "", "\\e").otherwise(text)
    elif kind == "timestamp":
        text = F.date_format(value, _TIME)
    elif kind in ("boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date") or kind.startswith("decimal"):
        text = value.cast("string")
    else:
        raise ValueError(f"column {name} of type {kind} has no text form")
    return F.coalesce(text, F.lit("\\N")).alias(name)


def _from_text(name: str, kind: str) -> Column:
    text = F.col(f"`{name}`")
    if kind == "string":
        def plain(piece: Column) -> Column:
            for character, escape in _ESCAPES.items():
                piece = F.replace(piece, F.lit(escape), F.lit(character))
            return piece
        # Between two escaped backslashes, every other backslash begins an escape.
        text = F.when(text == "\\e", "").otherwise(F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\"))
    return F.when(F.col(f"`{name}`") != "\\N", text).cast(kind).alias(name)


def write_text_table(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to the folder ``path`` as gzip-compressed text; every file begins with the names of the columns."""
    rows.select(*[_as_text(name, kind) for name, kind in rows.dtypes]).write.options(**_FORMAT, compression="gzip").csv(path)


def read_text_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """The chosen ``columns`` (name to type) of a table that :func:`write_text_table` wrote, in the order given."""
    table = spark.read.options(**_FORMAT, nullValue="\0", enforceSchema="false").csv(path)
    missing = [name for name in columns if name not in table.columns]
    if missing:
        raise MissingColumn(f"{path} has no column {', '.join(missing)}")
    return table.select(*[_from_text(name, kind) for name, kind in columns.items()])
