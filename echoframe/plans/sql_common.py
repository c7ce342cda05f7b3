"""SQL fragments shared by the reference queries of the jobs.

Each job module keeps its reference SQL as a constant named after what it
computes. The SQL runs in DuckDB over views named like the tables and is
used by the test-suite to check the Spark jobs row by row.
"""

# Posts: the latest crawl of each tweet_id, plus its creation time as a
# UTC wall-clock timestamp ``ts``.
POSTS_CTE = """posts AS (
  SELECT *, timezone('UTC', created_at) AS ts
  FROM tweets
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY crawled_at DESC) = 1
)"""


def with_posts(body: str, *more_ctes: str) -> str:
    """``WITH posts AS (...), <more> <body>``."""
    ctes = ",\n".join((POSTS_CTE,) + more_ctes)
    return f"WITH {ctes}\n{body}"
