"""echoframe: social-post engagement features and retweet models on Spark.

The package turns a table of crawled social posts into per-post and per-user
features (activity counts, profile statistics, sentiment, hashtag trends, text
vectors and embeddings), splits the labelled posts, trains boosted-tree and
linear regressors on Spark MLlib and writes integer retweet predictions.

Layout:

* ``sources``   -- reading crawls, keeping the latest crawl, labels, sinks.
* ``functions`` -- column expressions: field parsing, text cleaning, hashing.
* ``operators`` -- DataFrame-to-DataFrame building blocks (group statistics,
  trend scoring, vectorisation, splits, models, sketches).
* ``plans``     -- named jobs that read a tables folder and return a result.
* ``streaming`` -- Structured Streaming versions of the crawl merge and counts.
"""

__version__ = "0.1.0"
