"""Count vectors, TF-IDF weights, vocabulary and pretrained-vector pooling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.functions.fields import is_empty_list, marker_filled
from echoframe.functions.text import word_tokens
from echoframe.operators.vectors import smoothed_tfidf, term_counts, weighted_mean_vectors
from echoframe.plans.sql_common import with_posts
from echoframe.sources.storage import written
from echoframe.sources.tweets import load_posts, load_tag_vectors

log = logging.getLogger(__name__)

TAG_VECTOR_DIM = 64
VOCABULARY_SIZE = 1000


def hashtag_term_counts(posts: DataFrame) -> DataFrame:
    """(tweet_id, token, tf, present) over the word tokens of hashtags.

    NULL or empty hashtags count as ``null;``, whose token is ``null``.
    """
    terms = term_counts(posts, "tweet_id", word_tokens(marker_filled("hashtags")))
    return terms.withColumn("present", F.lit(1))


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post and hashtag word, its count and presence."""
    return hashtag_term_counts(load_posts(spark, tables_dir))


_FILLED_H = "(CASE WHEN hashtags IS NULL OR hashtags = '' THEN 'null;' ELSE hashtags END)"

COUNT_VECTORS_SQL = with_posts(f"""
SELECT tweet_id, token, count(*) AS tf, 1 AS present
FROM (SELECT tweet_id, unnest(regexp_extract_all(lower({_FILLED_H}), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS token FROM posts)
GROUP BY 1, 2""")


def hashtag_documents(posts: DataFrame) -> DataFrame:
    """Posts whose hashtags field is a real list (not a marker, empty or NULL)."""
    return posts.where(~is_empty_list("hashtags"))


def hashtag_tfidf(posts: DataFrame, normalise: bool = True) -> DataFrame:
    """(tweet_id, token, tf, raw[, weight]) over hashtag documents.

    N, the number of documents, is a scalar subquery evaluated once.
    """
    docs = hashtag_documents(posts)
    terms = term_counts(docs, "tweet_id", word_tokens("hashtags"))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    return smoothed_tfidf(terms, "tweet_id", n_docs, normalise=normalise)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post and hashtag word, its smoothed, unit-normalised TF-IDF weight."""
    return hashtag_tfidf(load_posts(spark, tables_dir)).select("tweet_id", "token", "tf", "weight")


_DOCS_CTE = ("docs AS (SELECT tweet_id, hashtags FROM posts "
             "WHERE hashtags IS NOT NULL AND hashtags <> '' AND hashtags <> 'null;')")
_TERMS_CTE = ("terms AS (SELECT tweet_id, token, count(*) AS tf FROM (SELECT tweet_id, "
              "unnest(regexp_extract_all(lower(hashtags), '[\\p{L}\\p{N}_]{2,}')) AS token FROM docs) GROUP BY 1, 2)")
_RAW_CTE = ("raw AS (SELECT tweet_id, token, tf, tf * (ln((1 + (SELECT count(*) FROM docs)) / "
            "(1 + count(*) OVER (PARTITION BY token))) + 1) AS raw FROM terms)")

TFIDF_WEIGHTS_SQL = with_posts("""
SELECT tweet_id, token, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY tweet_id)) AS weight FROM raw""",
                               _DOCS_CTE, _TERMS_CTE, _RAW_CTE)


def top_tokens(posts: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """(token, total): the ``k`` most frequent word tokens of training posts' joined text.

    The text is hashtags, mentions and urls joined by spaces. Ties at the
    cut are broken by token so that the result is reproducible; the final
    top-k is a per-partition top-k merged once.
    """
    blank = F.lit("")
    text = F.concat_ws(" ", F.coalesce("hashtags", blank), F.coalesce("mentions", blank),
                       F.coalesce("urls", blank))
    train = posts.where(F.col("split") == "train")
    totals = (train.select(F.explode(word_tokens(text)).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("total")))
    return totals.orderBy(F.col("total").desc(), F.col("token")).limit(k)


def top_k_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 most frequent word tokens of training posts' text."""
    return top_tokens(load_posts(spark, tables_dir))


TOP_K_VOCABULARY_SQL = with_posts(f"""
SELECT token, count(*) AS total
FROM (SELECT unnest(regexp_extract_all(lower(coalesce(hashtags, '') || ' ' || coalesce(mentions, '') || ' ' ||
        coalesce(urls, '')), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS token FROM posts WHERE split = 'train')
GROUP BY token ORDER BY total DESC, token LIMIT {VOCABULARY_SIZE}""")


def hashtag_embeddings(posts: DataFrame, tag_vectors: DataFrame) -> DataFrame:
    """(tweet_id, embedding, split): TF-IDF-weighted mean of hashtag word vectors.

    The per-post L2 norm cancels in the weighted mean, so raw weights are
    used. Posts that are no document, or have no token with a vector, get
    zeros.
    """
    weights = hashtag_tfidf(posts, normalise=False)
    pooled = weighted_mean_vectors(weights, "tweet_id", "raw", tag_vectors.select("token", "vector"))
    zeros = F.array_repeat(F.lit(0.0), TAG_VECTOR_DIM)
    return (posts.select("tweet_id", "split").join(pooled, "tweet_id", "left")
            .select("tweet_id", F.coalesce("embedding", zeros).alias("embedding"), "split"))


def hashtag_embedding_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the TF-IDF-weighted mean of each post's hashtag word vectors per split, and return the block."""
    posts = written(load_posts(spark, tables_dir).select("tweet_id", "split", "hashtags"), "posts")
    block = written(hashtag_embeddings(posts, load_tag_vectors(spark, tables_dir)), "hashtag-embeddings", by="split")
    share_without_vector(block)
    return block.drop("split")


def share_without_vector(block: DataFrame) -> float:
    """Share of posts whose embedding is all zeros (no document or no known word)."""
    row = block.agg(F.avg(F.forall("embedding", lambda x: x == 0.0).cast("double")).alias("s")).first()
    share = float(row["s"] or 0.0)
    log.info("posts without a hashtag vector: %.4f", share)
    return share
