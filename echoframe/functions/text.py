"""Text cleaning and tokenisers.

Three tokenisers serve different features and are not interchangeable:

* word tokens -- maximal runs of two or more letters, digits or ``_`` in the
  lowercased text (trend scoring, count and TF-IDF vectors, SVD);
* space tokens -- a plain split on single spaces (field lengths, corpora);
* sequence tokens -- lowercase, split on white space and ASCII punctuation
  except the apostrophe (hashed id sequences).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from echoframe.functions.fields import col_, is_empty_list

WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# ASCII punctuation other than the apostrophe, plus white space.
SEQUENCE_SPLIT_PATTERN = r"[\s!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"

# Word replacements applied, in this order, by the tag cleaner.
TAG_REPLACEMENTS = [("2019", "19"), ("coronavirus", "covid")]


def word_tokens(c: str | Column) -> Column:
    """Word tokens of the lowercased text, repeats kept, in text order."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(WORD_TOKEN_PATTERN), F.lit(0))


def list_word_tokens(c: str | Column) -> Column:
    """Word tokens of a list field; ``null;``, empty and NULL give none."""
    c = col_(c)
    return F.when(is_empty_list(c), F.array().cast("array<string>")).otherwise(word_tokens(c))


def sequence_tokens(c: str | Column) -> Column:
    """Sequence tokens: lowercase, split on white space and punctuation."""
    return F.filter(F.split(F.lower(F.coalesce(col_(c), F.lit(""))), SEQUENCE_SPLIT_PATTERN),
                    lambda t: t != "")


def clean_tag_text(c: str | Column) -> Column:
    """Normalise hashtag or mention text into cleaned tokens.

    In order: lowercase; keep only ASCII letters, digits and spaces; replace
    ``2019`` by ``19`` and then ``coronavirus`` by ``covid``. An empty result
    becomes ``null``, a digits-only result ``num<digits>``; otherwise each
    one-character token gets the prefix ``only``. A result made only of
    digits and spaces becomes ``null``. NULL gives ``null``.
    """
    t = F.regexp_replace(F.lower(col_(c)), r"[^a-z0-9 ]", "")
    for old, new in TAG_REPLACEMENTS:
        t = F.replace(t, F.lit(old), F.lit(new))
    repaired = (
        F.when(t == "", F.lit("null"))
        .when(t.rlike(r"^[0-9]+$"), F.concat(F.lit("num"), t))
        .otherwise(F.array_join(
            F.transform(F.split(t, " "),
                        lambda w: F.when(F.length(w) == 1, F.concat(F.lit("only"), w)).otherwise(w)),
            " ")))
    return F.when(col_(c).isNull(), F.lit("null")).when(
        repaired.rlike(r"^[0-9 ]+$"), F.lit("null")).otherwise(repaired)


def letters_only_lower(c: Column) -> Column:
    """Runs of non-ASCII-letters as one space, trimmed, lowercased."""
    return F.lower(F.trim(F.regexp_replace(c, r"[^A-Za-z]+", " ")))
