"""Reference SQL (DuckDB dialect) for the recommender queries.

Each statement restates a job's result over the raw tables registered as
views under their own names. Tests compare the Spark jobs with them.
"""

# Distinct lines of known products with last order and train / test split.
_PREPARED = """
lines AS (
  SELECT DISTINCT order_id, user_id, order_number, order_dow, order_hour_of_day,
         days_since_prior_order, product_id, add_to_cart_order, reordered
  FROM transactions
),
kept AS (
  SELECT l.*, p.aisle_id, p.department_id
  FROM lines l JOIN products p ON l.product_id = p.product_id
),
prepared AS (
  SELECT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
         product_id, add_to_cart_order, reordered, aisle_id, department_id,
         max(order_number) OVER (PARTITION BY user_id) AS last_order,
         CASE WHEN order_number = max(order_number) OVER (PARTITION BY user_id)
              THEN 'test' ELSE 'train' END AS split
  FROM kept
)"""

_FEATURES = (
    _PREPARED
    + """,
feats AS (
  SELECT product_id, max(aisle_id) AS aisle_id, max(department_id) AS department_id,
         count(DISTINCT user_id)::BIGINT AS n_users,
         quantile_cont(order_dow, 0.5)::DOUBLE AS median_dow,
         quantile_cont(order_hour_of_day, 0.5)::DOUBLE AS median_hour_of_day,
         avg(days_since_prior_order) AS mean_days_between_orders,
         quantile_cont(add_to_cart_order, 0.5)::DOUBLE AS median_cart_position,
         sum(reordered)::BIGINT AS total_reordered
  FROM prepared WHERE split = 'train'
  GROUP BY product_id
)"""
)

_NEIGHBORS = (
    _FEATURES
    + """,
space AS (
  SELECT product_id, n_users::DOUBLE AS a, mean_days_between_orders AS b,
         median_cart_position AS c, total_reordered::DOUBLE AS d,
         aisle_id, department_id, floor(median_dow) AS dw, floor(median_hour_of_day) AS hr
  FROM feats WHERE mean_days_between_orders IS NOT NULL
),
pairs AS (
  SELECT p.product_id, q.product_id AS neighbor_id,
         sqrt((p.a - q.a) * (p.a - q.a) + (p.b - q.b) * (p.b - q.b) + (p.c - q.c) * (p.c - q.c)
              + (p.d - q.d) * (p.d - q.d)
              + 2 * ((p.aisle_id <> q.aisle_id)::INT + (p.department_id <> q.department_id)::INT
                     + (p.dw <> q.dw)::INT + (p.hr <> q.hr)::INT)) AS distance
  FROM space p JOIN space q ON TRUE
),
neighbors AS (
  SELECT * FROM (
    SELECT product_id, neighbor_id, distance,
           row_number() OVER (PARTITION BY product_id ORDER BY round(distance, 9), neighbor_id)::INT AS rank
    FROM pairs
  ) WHERE rank <= 10
)"""
)

_HISTORY = """
weights AS (
  SELECT user_id, product_id, count(*)::BIGINT AS weight
  FROM prepared WHERE split = 'train' GROUP BY user_id, product_id
),
history AS (
  SELECT * FROM (
    SELECT user_id, product_id, weight,
           row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, product_id)::INT AS rank
    FROM weights
  ) WHERE rank <= 10
)"""

_RECS = (
    _NEIGHBORS
    + ","
    + _HISTORY
    + """,
candidates AS (
  SELECT h.user_id, n.neighbor_id AS product_id, min((n.distance + 1) / h.weight) AS score
  FROM history h JOIN neighbors n ON h.product_id = n.product_id
  GROUP BY h.user_id, n.neighbor_id
),
recs AS (
  SELECT * FROM (
    SELECT user_id, product_id, score,
           row_number() OVER (PARTITION BY user_id ORDER BY score, product_id)::INT AS rank
    FROM candidates
  ) WHERE rank <= 10
)"""
)

BASKET_LINES_SQL = "WITH" + _PREPARED + "\nSELECT * FROM prepared"

PRODUCT_FEATURES_SQL = "WITH" + _FEATURES + "\nSELECT * FROM feats"

COLD_PRODUCTS_SQL = (
    "WITH" + _FEATURES + "\nSELECT product_id, n_users FROM feats WHERE mean_days_between_orders IS NULL"
)

PRODUCT_NEIGHBORS_SQL = (
    "WITH" + _NEIGHBORS + "\nSELECT product_id, rank, neighbor_id, distance FROM neighbors"
)

NEIGHBORS_TOP5_SQL = (
    "WITH" + _NEIGHBORS + "\nSELECT product_id, rank, neighbor_id, distance FROM neighbors WHERE rank <= 5"
)

USER_TOP_PRODUCTS_SQL = (
    "WITH" + _PREPARED + "," + _HISTORY + "\nSELECT user_id, rank, product_id, weight FROM history"
)

NEXT_BASKET_SQL = "WITH" + _RECS + "\nSELECT user_id, rank, product_id, score FROM recs"

RECOMMENDER_EVALUATION_SQL = (
    "WITH"
    + _RECS
    + """,
bought AS (SELECT DISTINCT user_id, product_id FROM prepared WHERE split = 'test'),
n_bought AS (SELECT user_id, count(*) AS n FROM bought GROUP BY user_id),
marked AS (
  SELECT r.user_id, r.rank, (b.product_id IS NOT NULL)::INT AS hit, nb.n
  FROM recs r JOIN n_bought nb ON r.user_id = nb.user_id
  LEFT JOIN bought b ON r.user_id = b.user_id AND r.product_id = b.product_id
),
cum AS (
  SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY rank) AS hits_so_far FROM marked
),
per_user AS (
  SELECT user_id, sum(hit) / 10.0 AS precision,
         sum(CASE WHEN hit = 1 THEN hits_so_far / rank ELSE 0 END) / least(10, any_value(n)) AS ap
  FROM cum GROUP BY user_id
)
SELECT count(*)::BIGINT AS users, avg(precision) AS precision_at_10, avg(ap) AS map_at_10 FROM per_user"""
)
