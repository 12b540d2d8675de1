"""DuckDB reference queries that compute the order jobs' expected results from the raw tables."""

from martwright.functions.duckdb_sql import business_date, parse_utc_timestamp


def _orders_ctes(poll_filter: str = "true") -> str:
    return f"""
entries AS (
    SELECT *, unnest(orders) AS entry, generate_subscripts(orders, 1) AS place
    FROM order_polls WHERE http_status = 200 AND ({poll_filter})),
winners AS (
    SELECT DISTINCT ON (entry.order_id) feed_id, logical_date, fetched_at, response_id, entry,
           lower(trim(entry.store_id, ' ')) AS store_id, lower(trim(entry.product_id, ' ')) AS product_id
    FROM entries
    WHERE entry.order_id NOTNULL AND entry.store_id NOTNULL AND entry.product_id NOTNULL
      AND entry.quantity NOTNULL AND entry.unit_price_eur NOTNULL
    ORDER BY fetched_at DESC, response_id DESC, place DESC)"""


_MASTER_DATA_CTES = """
stores AS (
    SELECT DISTINCT ON (1) lower(trim(store_id, ' ')) AS store_id, store_name, region, true AS has_store
    FROM shop_stores ORDER BY row_no DESC),
products AS (
    SELECT DISTINCT ON (1) lower(trim(product_id, ' ')) AS product_id, product_name, category, true AS has_product
    FROM shop_products ORDER BY row_no DESC)"""

_FEED_DAYS_CTE = f"""
feed_days AS (
    SELECT feed_id, unnest(generate_series(DATE '2026-03-20', DATE '2026-04-09', INTERVAL 1 DAY))::DATE AS logical_date
    FROM (SELECT feed_id FROM run_log UNION SELECT feed_id FROM order_polls)),
builds AS (FROM run_log WHERE step_name = 'build_analytics' AND status = 'success'),
due AS (
    SELECT *, logical_date = DATE '2026-04-09' AS is_open
    FROM feed_days ANTI JOIN (
        FROM builds WHERE logical_date < DATE '2026-04-09' AND {business_date("finished_at")} > logical_date)
    USING (feed_id, logical_date))"""

_LABEL_COLUMNS = """
    logical_date AS sales_date, store_id, coalesce(store_name, 'Unknown store') AS store_name,
    coalesce(region, 'Unknown region') AS region, product_id,
    coalesce(product_name, 'Unknown product') AS product_name, coalesce(category, 'Unassigned') AS category"""
_GROSS_SALES = "coalesce(sum(entry.quantity * entry.unit_price_eur), 0)::DECIMAL(18,2) AS gross_sales_eur"
_MEASURES = f"count(*) AS order_count, sum(entry.quantity)::BIGINT AS total_quantity, {_GROSS_SALES}"

DAILY_PRODUCT_SALES = f"""
WITH {_orders_ctes()}, {_MASTER_DATA_CTES}
SELECT {_LABEL_COLUMNS}, {_MEASURES}
FROM winners LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id) GROUP BY ALL"""

ORDER_DETAIL_REPORT = f"""
WITH {_orders_ctes()}, {_MASTER_DATA_CTES}
SELECT {_LABEL_COLUMNS}, entry.order_id, entry.quantity, entry.unit_price_eur,
       (entry.quantity * entry.unit_price_eur)::DECIMAL(18,2) AS total_amount_eur
FROM winners LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)"""

ORDERS_BACKFILL = f"""
WITH {_orders_ctes("fetched_at < TIMESTAMP '2026-04-02' OR logical_date BETWEEN DATE '2026-03-31' AND DATE '2026-04-05'")}
SELECT logical_date AS sales_date, store_id, product_id, {_MEASURES} FROM winners GROUP BY ALL"""

ORDERS_STAGING_UPSERT = f"""
WITH {_orders_ctes()}
SELECT entry.order_id, feed_id, logical_date AS order_date, entry.store_id, entry.product_id, entry.quantity,
       entry.unit_price_eur, {parse_utc_timestamp("entry.source_updated_at")} AS source_updated_at, fetched_at AS loaded_at
FROM winners"""

ORDERS_PUBLISH_GATE = f"""
WITH {_orders_ctes()}, {_MASTER_DATA_CTES}
SELECT logical_date AS sales_date, count(*) AS order_count,
       count(*) FILTER (has_store ISNULL OR has_product ISNULL) AS failing_orders,
       count(DISTINCT product_id) FILTER (has_product ISNULL) AS unknown_products,
       count(DISTINCT store_id) FILTER (has_store ISNULL) AS unknown_stores, failing_orders = 0 AS published,
       CASE WHEN published THEN count(DISTINCT (store_id, product_id)) ELSE 0 END AS published_rows
FROM winners LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id) GROUP BY logical_date"""

ORDER_LAYER_COUNTS = f"""
WITH {_orders_ctes()},
polled AS (
    SELECT logical_date, count(*) AS responses,
           coalesce(sum(order_count) FILTER (http_status = 200), 0)::BIGINT AS declared_orders,
           coalesce(sum(len(orders)) FILTER (http_status = 200), 0)::BIGINT AS raw_entries
    FROM (SELECT DISTINCT ON (response_id) * FROM order_polls) GROUP BY logical_date)
SELECT logical_date, responses, declared_orders, raw_entries, count(entry) AS staged_orders,
       raw_entries - count(entry) AS dropped_entries,
       count(DISTINCT (store_id, product_id)) FILTER (store_id NOTNULL) AS sales_rows
FROM polled LEFT JOIN winners USING (logical_date) GROUP BY logical_date, responses, declared_orders, raw_entries"""

ORDERS_SCHEDULED_CATCHUP = f"""
WITH {_orders_ctes()}, {_FEED_DAYS_CTE}
SELECT feed_id, logical_date, is_open, count(entry) AS order_count, {_GROSS_SALES}
FROM due LEFT JOIN winners USING (feed_id, logical_date) GROUP BY ALL"""

PENDING_LOAD_DATES = f"""
WITH {_FEED_DAYS_CTE}
SELECT feed_id, logical_date,
       CASE WHEN is_open THEN 'open_day'
            WHEN EXISTS (FROM builds WHERE feed_id = due.feed_id AND logical_date = due.logical_date)
                THEN 'loaded_while_open'
            WHEN EXISTS (FROM run_log WHERE feed_id = due.feed_id AND logical_date = due.logical_date) THEN 'failed'
            ELSE 'never_run' END AS reason,
       row_number() OVER (PARTITION BY feed_id ORDER BY logical_date)::INT AS queue_position
FROM due WHERE NOT is_open OR feed_id NOT IN (SELECT feed_id FROM due WHERE NOT is_open)"""

ORDER_EXTRACT_RETRIES = """
WITH tries AS (
    SELECT *, unnest([1, 2, 3]) AS attempt_no FROM (SELECT DISTINCT feed_id, run_id, logical_date FROM order_polls)),
recorded AS (SELECT DISTINCT ON (feed_id, run_id, logical_date, attempt_no) * FROM order_polls ORDER BY response_id),
answered AS (
    SELECT *, CASE WHEN http_status = 200 AND orders NOTNULL THEN 'success'
                   WHEN http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 'rejected'
                   WHEN attempt_no = 3 THEN 'exhausted' END AS outcome
    FROM tries LEFT JOIN recorded USING (feed_id, run_id, logical_date, attempt_no))
SELECT DISTINCT ON (feed_id, run_id, logical_date) feed_id, run_id, logical_date, outcome, attempt_no AS attempts,
       http_status AS last_status, CASE WHEN outcome = 'success' THEN len(orders) ELSE 0 END::INT AS orders_received,
       [0, 1, 3][attempt_no] AS wait_seconds
FROM answered WHERE outcome NOTNULL ORDER BY attempt_no"""

SHOP_DIMENSIONS_REFRESH = """
(SELECT DISTINCT ON (product_id) 'product' AS dimension, product_id AS member_id, product_name AS member_name,
        category, base_price_eur
 FROM shop_products WHERE product_id NOTNULL ORDER BY row_no DESC)
UNION ALL BY NAME
(SELECT DISTINCT ON (store_id) 'store' AS dimension, store_id AS member_id, store_name AS member_name, city, region
 FROM shop_stores WHERE store_id NOTNULL ORDER BY row_no DESC)"""

ORDERS_DELETION_SYNC = f"""
WITH {_orders_ctes()},
final_lists AS (
    SELECT DISTINCT ON (feed_id, logical_date) feed_id, logical_date, fetched_at AS listed_at, response_id AS list_id,
           [listed.order_id FOR listed IN orders IF listed.order_id NOTNULL] AS order_ids
    FROM order_polls WHERE http_status = 200 AND is_final AND len(orders) = order_count
    ORDER BY fetched_at DESC, response_id DESC)
SELECT entry.order_id, feed_id, logical_date AS order_date,
       (entry.quantity * entry.unit_price_eur)::DECIMAL(18,2) AS amount_eur,
       listed_at NOTNULL AND (listed_at, list_id) > (fetched_at, response_id)
           AND NOT list_contains(order_ids, entry.order_id) AS is_deleted,
       CASE WHEN is_deleted THEN listed_at END AS deleted_at
FROM winners LEFT JOIN final_lists USING (feed_id, logical_date)"""

ORDERS_EXTRACT_TO_SALES = f"""
WITH {_FEED_DAYS_CTE}, {_MASTER_DATA_CTES},
last_runs AS (
    SELECT DISTINCT ON (feed_id, logical_date) feed_id, logical_date, run_id
    FROM order_polls SEMI JOIN due USING (feed_id, logical_date) ORDER BY fetched_at DESC, response_id DESC),
tries AS (
    SELECT DISTINCT ON (feed_id, logical_date, attempt_no) *
    FROM order_polls SEMI JOIN last_runs USING (feed_id, logical_date, run_id)
    WHERE attempt_no BETWEEN 1 AND 3 ORDER BY response_id),
settling AS (
    SELECT DISTINCT ON (feed_id, logical_date) response_id FROM tries
    WHERE http_status = 200 AND orders NOTNULL OR http_status BETWEEN 400 AND 499 AND http_status <> 429
    ORDER BY attempt_no),
{_orders_ctes("response_id IN (FROM settling)")}
SELECT * EXCLUDE (region, category) FROM (
    SELECT {_LABEL_COLUMNS}, {_MEASURES}
    FROM winners LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id) GROUP BY ALL)"""

ORDERS_RECOVERY_FROM_LOG = """
WITH slots AS (
    SELECT feed_id, clock, unnest(generate_series(DATE '2026-03-20', clock::DATE, INTERVAL 1 DAY))::DATE AS logical_date
    FROM (SELECT DISTINCT feed_id FROM order_polls),
         unnest(['2026-03-30 18:00', '2026-04-04 18:00', '2026-04-09 18:00']::TIMESTAMP[]) clocks (clock)),
answered AS (
    SELECT DISTINCT ON (slots.feed_id, slots.logical_date, clock) slots.*, len(orders) AS received,
           coalesce(http_status = 200 AND orders NOTNULL, false) AS loads,
           CASE WHEN loads OR http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 1 ELSE 3 END AS tries,
           loads AND clock::DATE > slots.logical_date AS closes
    FROM slots LEFT JOIN order_polls polls
      ON polls.feed_id = slots.feed_id AND polls.logical_date = slots.logical_date AND fetched_at <= clock
    ORDER BY fetched_at DESC, response_id DESC),
requested AS (
    FROM answered
    QUALIFY coalesce(clock <= min(clock) FILTER (closes) OVER (PARTITION BY feed_id, logical_date), true))
SELECT feed_id, logical_date,
       CASE WHEN bool_or(closes) THEN 'done' WHEN bool_or(loads) THEN 'loaded_while_open' ELSE 'failed' END AS state,
       count(*)::INT AS runs, sum(tries)::INT AS attempts, sum(tries - loads::INT)::INT AS failed_attempts,
       (arg_max(received, clock) FILTER (loads))::INT AS orders_received
FROM requested GROUP BY feed_id, logical_date"""
