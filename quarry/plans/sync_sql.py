"""Reference SQL (DuckDB dialect) for the keyed synchronisation queries."""

_PRODUCT_BATCH = """
p_src AS (SELECT DISTINCT * FROM product_updates WHERE product_id IS NOT NULL),
p_bad AS (SELECT product_id FROM p_src GROUP BY product_id HAVING count(*) > 1),
p_acc AS (SELECT s.* FROM p_src s ANTI JOIN p_bad b USING (product_id)),
p_tgt AS (SELECT DISTINCT * FROM products)"""

_VALID = """order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
  AND add_to_cart_order >= 1 AND reordered IN (0, 1)"""

_TRANSACTION_BATCH = f"""
t_src AS (SELECT DISTINCT * FROM transaction_updates WHERE {_VALID}),
t_bad AS (SELECT order_id, user_id, product_id FROM t_src GROUP BY ALL HAVING count(*) > 1),
t_acc AS (SELECT s.* FROM t_src s ANTI JOIN t_bad b USING (order_id, user_id, product_id)),
t_tgt AS (SELECT DISTINCT * FROM transactions)"""

PRODUCT_CATALOG_UPSERT_SQL = (
    "WITH"
    + _PRODUCT_BATCH
    + """
SELECT t.* FROM p_tgt t ANTI JOIN p_acc a USING (product_id)
UNION ALL
SELECT * FROM p_acc"""
)

PRODUCT_CATALOG_FULL_SYNC_SQL = "WITH" + _PRODUCT_BATCH + "\nSELECT * FROM p_acc"

TRANSACTION_UPSERT_SQL = (
    "WITH"
    + _TRANSACTION_BATCH
    + """
SELECT t.* FROM t_tgt t ANTI JOIN t_acc a USING (order_id, user_id, product_id)
UNION ALL
SELECT * FROM t_acc"""
)

SYNC_REPORT_SQL = (
    "WITH"
    + _PRODUCT_BATCH
    + ","
    + _TRANSACTION_BATCH
    + f"""
SELECT 'products' AS target_table,
       (SELECT count(*) FROM p_acc a SEMI JOIN p_tgt t USING (product_id))::BIGINT AS updated,
       (SELECT count(*) FROM p_acc a ANTI JOIN p_tgt t USING (product_id))::BIGINT AS inserted,
       0::BIGINT AS deleted,
       (SELECT count(*) FROM product_updates u
        WHERE u.product_id IS NULL OR u.product_id IN (SELECT product_id FROM p_bad))::BIGINT AS rejected_rows
UNION ALL
SELECT 'transactions',
       (SELECT count(*) FROM t_acc a SEMI JOIN t_tgt t USING (order_id, user_id, product_id))::BIGINT,
       (SELECT count(*) FROM t_acc a ANTI JOIN t_tgt t USING (order_id, user_id, product_id))::BIGINT,
       0::BIGINT,
       (SELECT count(*) FROM transaction_updates u
        WHERE NOT coalesce(({_VALID}), false)
           OR EXISTS (SELECT 1 FROM t_bad b WHERE b.order_id = u.order_id AND b.user_id = u.user_id
                      AND b.product_id = u.product_id))::BIGINT"""
)
