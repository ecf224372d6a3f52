"""Reference SQL (DuckDB dialect) for the post reports, over the raw ``feed_pages`` table."""

_POSTS = r"""
occ AS (
  SELECT page_no, fetched_at, unnest(response.items) AS p FROM feed_pages
),
flat AS (
  SELECT p.id AS post_id,
         timezone('Europe/Moscow', to_timestamp(p.date)) AS posted_at,
         p.text AS text,
         coalesce(regexp_extract_all(p.text, '#[\p{L}\p{N}_]+'), []::VARCHAR[]) AS tags,
         p.views.count AS views, p.likes.count AS likes, p.comments.count AS comments,
         p.reposts.count AS reposts, fetched_at,
         row_number() OVER (PARTITION BY p.id ORDER BY fetched_at DESC, page_no DESC) AS pick
  FROM occ
),
posts AS (
  SELECT post_id, posted_at, text, tags, views, likes, comments, reposts, fetched_at
  FROM flat WHERE pick = 1
)"""


def _top_tags(where: str) -> str:
    return (
        "WITH"
        + _POSTS
        + f""",
tags AS (SELECT lower(unnest(tags)) AS tag FROM posts WHERE {where}),
counts AS (SELECT tag, count(*)::BIGINT AS occurrences FROM tags GROUP BY tag)
SELECT row_number() OVER (ORDER BY occurrences DESC, tag)::INT AS rank, tag, occurrences,
       occurrences / (SELECT sum(occurrences) FROM counts) AS share
FROM counts ORDER BY rank LIMIT 10"""
    )


FEED_INGEST_SQL = "WITH" + _POSTS + "\nSELECT * FROM posts"

TOP_TAGS_SQL = _top_tags("TRUE")
TOP_TAGS_LIKED_SQL = _top_tags("likes > 100")
TOP_TAGS_COMMENTED_SQL = _top_tags("comments > 3")

TOP_TAGS_BY_VIEWS_SQL = (
    "WITH"
    + _POSTS
    + """,
tags AS (SELECT lower(unnest(tags)) AS tag, views FROM posts),
means AS (SELECT tag, avg(views) AS mean_views FROM tags GROUP BY tag HAVING avg(views) IS NOT NULL)
SELECT row_number() OVER (ORDER BY mean_views DESC, tag)::INT AS rank, tag, mean_views
FROM means ORDER BY rank LIMIT 10"""
)

MONTHLY_VIEWS_SQL = (
    "WITH"
    + _POSTS
    + """
SELECT date_trunc('month', posted_at)::DATE AS month,
       strftime(date_trunc('month', posted_at), '%Y-%b') AS month_label,
       count(*)::BIGINT AS posts, avg(views) AS mean_views
FROM posts GROUP BY 1, 2"""
)

LENGTH_VS_VIEWS_SQL = (
    "WITH"
    + _POSTS
    + """,
rated AS (SELECT length(text) AS len, views FROM posts WHERE views IS NOT NULL AND text IS NOT NULL),
edges AS (SELECT min(len)::DOUBLE AS lo, max(len)::DOUBLE AS hi FROM rated),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(greatest(floor((len - lo) / ((hi - lo) / 20.0))::INT + 1, 1), 20) END AS bin,
         views, lo, hi
  FROM rated JOIN edges ON TRUE
)
SELECT bin::INT AS bin, any_value(lo) + (bin - 1) * (any_value(hi) - any_value(lo)) / 20.0 AS lower,
       any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 20.0 AS upper,
       count(*)::BIGINT AS posts, avg(views) AS mean_views
FROM binned GROUP BY bin"""
)

DAYPART_VIEWS_SQL = (
    "WITH"
    + _POSTS
    + """,
parts(day_part, part_order, lo, hi) AS (
  VALUES ('До 6:00', 1, 0, 6), ('До 12:00', 2, 7, 12), ('До 18:00', 3, 13, 18), ('До 00:00', 4, 19, 23)
)
SELECT day_part, part_order::INT AS part_order, coalesce(avg(p.views), 0.0) AS mean_views
FROM parts LEFT JOIN posts p ON hour(p.posted_at) BETWEEN parts.lo AND parts.hi
GROUP BY day_part, part_order"""
)
