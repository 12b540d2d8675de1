"""Expected results of the retail jobs, as DuckDB SQL queries over the raw tables."""

from martwright.functions.duckdb_sql import ratio

_IN_CALENDAR = "order_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'"

_STAR = f"""
facts AS (
    SELECT * FROM retail_export
    WHERE {_IN_CALENDAR} AND store_name NOTNULL AND product_name NOTNULL AND customer_id NOTNULL
      AND payment_type NOTNULL AND quantity NOTNULL AND total_amount NOTNULL),
stores AS (
    SELECT row_number() OVER (ORDER BY store_name) AS store_key, store_name, store_city, store_region
    FROM (SELECT DISTINCT ON (store_name) * FROM retail_export WHERE store_name NOTNULL ORDER BY line_no)),
products AS (
    SELECT row_number() OVER (ORDER BY product_category NULLS LAST, product_name) AS product_key,
           product_name, product_category, product_brand
    FROM (SELECT DISTINCT ON (product_name) * FROM retail_export WHERE product_name NOTNULL ORDER BY line_no)),
customers AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
           customer_id, customer_name, customer_segment, customer_city
    FROM (SELECT DISTINCT ON (customer_id) * FROM retail_export WHERE customer_id NOTNULL ORDER BY line_no)),
payments AS (
    SELECT row_number() OVER (ORDER BY payment_type) AS payment_key, payment_type
    FROM (SELECT DISTINCT payment_type FROM retail_export WHERE payment_type NOTNULL)),
sales AS (
    SELECT * FROM (SELECT line_no, order_id, order_date, sold_at, store_name, product_name, customer_id,
                          payment_type, quantity, unit_price, total_amount FROM facts)
    JOIN stores USING (store_name) JOIN products USING (product_name)
    JOIN customers USING (customer_id) JOIN payments USING (payment_type))"""

_ORDERS = """
kept AS (
    SELECT * FROM retail_export
    WHERE quantity > 0 AND order_date NOTNULL AND customer_id NOTNULL AND store_name NOTNULL
      AND product_name NOTNULL AND payment_type NOTNULL AND unit_price NOTNULL AND total_amount NOTNULL),
headers AS (
    SELECT DISTINCT ON (order_id) order_id, order_date, customer_id, store_name, payment_type
    FROM kept ORDER BY line_no),
order_lines AS (
    SELECT headers.*, line_no, product_name, quantity, unit_price, total_amount
    FROM kept JOIN headers USING (order_id))"""

_WEBSHOP = """
valid AS (
    SELECT * FROM retail_export
    WHERE order_date NOTNULL AND customer_id NOTNULL AND customer_name NOTNULL AND customer_segment NOTNULL
      AND product_code NOTNULL AND product_name NOTNULL AND product_category NOTNULL
      AND quantity NOTNULL AND unit_price NOTNULL)"""

_CAMPAIGNS = """
valid AS (
    SELECT * FROM retail_export
    WHERE COLUMNS(* EXCLUDE (sold_at, product_code, store_name, store_city, store_region)) NOTNULL)"""

_VERSIONS = f"""
states AS (
    SELECT DISTINCT ON (customer_id, order_date)
           customer_id, order_date, customer_city AS city, customer_segment AS segment
    FROM retail_export WHERE customer_id NOTNULL AND {_IN_CALENDAR} ORDER BY line_no DESC),
openings AS (
    SELECT customer_id, city, segment,
           CASE WHEN row_number() OVER days = 1 THEN DATE '2025-01-01' ELSE order_date END AS valid_from
    FROM states WINDOW days AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY row_number() OVER days = 1
         OR city IS DISTINCT FROM lag(city) OVER days OR segment IS DISTINCT FROM lag(segment) OVER days),
versions AS (
    SELECT *, coalesce(lead(valid_from) OVER changes - 1, DATE '9999-12-31') AS valid_to,
           lead(valid_from) OVER changes ISNULL AS is_current
    FROM openings WINDOW changes AS (PARTITION BY customer_id ORDER BY valid_from))"""

_DATE_KEY = "strftime(order_date, '%Y%m%d')::INT AS date_key"
_QUANTITY = "sum(quantity)::BIGINT AS total_quantity"
_REVENUE = "sum(total_amount)::DECIMAL(18,2) AS revenue"
_BUYERS = "count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count"
_DAY_PART = """
    CASE WHEN hour(sold_at) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(sold_at) BETWEEN 12 AND 13 THEN 'noon'
         WHEN hour(sold_at) BETWEEN 14 AND 17 THEN 'afternoon' WHEN hour(sold_at) BETWEEN 18 AND 22 THEN 'evening'
         ELSE 'night' END"""

RETAIL_STAR_LOAD = f"""
WITH {_STAR}
SELECT line_no, {_DATE_KEY}, store_key, product_key, customer_key, payment_key, quantity, unit_price, total_amount
FROM sales"""

WEBSHOP_STAR_LOAD = f"""
WITH {_WEBSHOP}
SELECT row_number() OVER (ORDER BY order_date, order_id, product_code, line_no) AS sale_key, order_date, order_id,
       dense_rank() OVER (ORDER BY customer_id) AS customer_key,
       dense_rank() OVER (ORDER BY product_code) AS product_key,
       first_value(customer_segment) OVER (PARTITION BY customer_id ORDER BY line_no) AS customer_segment,
       first_value(product_category) OVER (PARTITION BY product_code ORDER BY line_no) AS product_category,
       quantity, (quantity * unit_price)::DECIMAL(18,2) AS amount
FROM valid"""

WEBSHOP_PRODUCT_SALES = f"""
WITH {_WEBSHOP}
SELECT product_code, arg_min(product_name, line_no) AS product_name,
       arg_min(product_category, line_no) AS product_category,
       {_QUANTITY}, sum(quantity * unit_price)::DECIMAL(18,2) AS revenue
FROM valid GROUP BY product_code"""

CAMPAIGN_STAR_LOAD = f"""
WITH {_CAMPAIGNS}
SELECT line_no, {_DATE_KEY}, order_id,
       dense_rank() OVER (ORDER BY customer_id) AS customer_key,
       dense_rank() OVER (ORDER BY product_name, product_brand) AS product_key,
       dense_rank() OVER (ORDER BY campaign_name, campaign_type, traffic_source) AS campaign_key,
       dense_rank() OVER (ORDER BY payment_type) AS payment_key, quantity, total_amount
FROM valid"""

WEEKDAY_CAMPAIGN_SALES = f"""
WITH {_CAMPAIGNS}
SELECT isodow(order_date)::INT AS iso_weekday, dayname(order_date) AS day_name, campaign_type,
       count(*) AS line_count, {_REVENUE}
FROM valid GROUP BY ALL"""

SEGMENT_CATEGORY_SALES = f"""
WITH {_CAMPAIGNS}
SELECT customer_segment, product_category, count(*) AS line_count, {_REVENUE}
FROM (SELECT first_value(customer_segment) OVER (PARTITION BY customer_id ORDER BY line_no) AS customer_segment,
             first_value(product_category) OVER (PARTITION BY product_name, product_brand ORDER BY line_no)
                 AS product_category,
             total_amount
      FROM valid)
GROUP BY ALL"""

RETAIL_NORMALIZE_ORDERS = f"""
WITH {_STAR}, {_ORDERS},
orders AS (
    SELECT row_number() OVER (ORDER BY order_id) AS order_key, *
    FROM (SELECT order_id, order_date, customer_id, store_name, payment_type, count(*) AS line_count,
                 sum(total_amount)::DECIMAL(18,2) AS payment_amount
          FROM order_lines GROUP BY ALL))
SELECT order_key, 'ORD-' || repeat('0', 6 - length(order_id::TEXT)) || order_id AS order_number, order_date,
       'completed' AS status, customer_id, store_key AS store_id, payment_type, line_count, payment_amount,
       CASE WHEN payment_type IN ('Card', 'Gift card') THEN upper(left(md5(order_key || payment_type), 8)) END
           AS authorization_code
FROM orders JOIN stores USING (store_name)"""

STAR_FROM_NORMALIZED = f"""
WITH {_STAR}, {_ORDERS}
SELECT line_no, {_DATE_KEY}, store_key, product_key, customer_key, payment_key, quantity, unit_price, total_amount
FROM order_lines JOIN stores USING (store_name) JOIN products USING (product_name)
JOIN customers USING (customer_id) JOIN payments USING (payment_type)
WHERE {_IN_CALENDAR}"""

LOAD_ROUTE_RECONCILIATION = f"""
WITH {_STAR}, {_ORDERS}
SELECT order_id, order_date, customer_id, store_name, product_name, payment_type, quantity, total_amount,
       count(*) FILTER (is_direct) AS direct_rows, count(*) FILTER (NOT is_direct) AS normalized_rows
FROM (SELECT *, true AS is_direct FROM facts
      UNION ALL BY NAME SELECT *, false AS is_direct FROM order_lines WHERE {_IN_CALENDAR})
GROUP BY ALL HAVING direct_rows <> normalized_rows"""

CUSTOMER_DIMENSION = f"""
WITH {_STAR}
SELECT customer_key, customer_id, regexp_extract(customer_name, '^[^ ]*') AS first_name,
       regexp_replace(customer_name, '^[^ ]* ?', '') AS last_name, customer_segment AS segment, customer_city AS city
FROM customers"""

CUSTOMER_KEYS_INCREMENTAL = """
WITH lines AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month
    FROM retail_export WHERE customer_id NOTNULL AND order_date NOTNULL),
customers AS (
    SELECT customer_id, customer_name, customer_segment, customer_city,
           min(month) OVER (PARTITION BY customer_id) AS first_month, month AS last_month
    FROM lines QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month DESC, line_no DESC) = 1)
SELECT row_number() OVER (ORDER BY first_month, customer_id) AS customer_key, * FROM customers"""

# The surrogate key is excluded because it depends on how the input was batched across runs.
CUSTOMER_VERSIONS = f"WITH {_VERSIONS} SELECT * FROM versions"

SALES_BY_CUSTOMER_VERSION = f"""
WITH {_STAR}, {_VERSIONS}
SELECT versions.customer_id, valid_from, valid_to, city, segment, is_current, count(line_no) AS line_count,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS revenue
FROM versions LEFT JOIN facts ON facts.customer_id = versions.customer_id AND order_date BETWEEN valid_from AND valid_to
GROUP BY ALL"""

DATE_DIMENSION = f"""
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM retail_export)
SELECT {_DATE_KEY}, order_date AS full_date, year(order_date)::INT AS year_no, quarter(order_date)::INT AS quarter_no,
       month(order_date)::INT AS month_no, day(order_date)::INT AS day_of_month,
       dayofyear(order_date)::INT AS day_of_year, week(order_date)::INT AS iso_week,
       isodow(order_date)::INT AS iso_weekday, dayname(order_date) AS day_name, monthname(order_date) AS month_name,
       isodow(order_date) > 5 AS is_weekend, isodow(order_date) <= 5 AS is_workday,
       EXISTS (FROM retail_export WHERE retail_export.order_date = days.order_date) AS is_observed
FROM days"""

PRODUCT_SNOWFLAKE = f"""
WITH {_STAR}
SELECT product_key, product_name,
       CASE WHEN product_category NOTNULL THEN dense_rank() OVER (ORDER BY product_category) END AS category_key,
       product_category AS category_name,
       CASE WHEN product_brand NOTNULL THEN dense_rank() OVER (ORDER BY product_brand) END AS brand_key,
       product_brand AS brand_name
FROM products"""

PRODUCT_SKU_CATALOG = """
SELECT printf('SKU-%04d', row_number() OVER (ORDER BY product_name, product_category, product_brand)) AS sku,
       product_name, product_category, dense_rank() OVER (ORDER BY product_category) AS category_id,
       product_brand, min(unit_price) AS base_price
FROM retail_export WHERE product_name NOTNULL AND product_category NOTNULL AND unit_price NOTNULL
GROUP BY product_name, product_category, product_brand"""

CATEGORY_SALES = f"""
WITH {_STAR}
SELECT product_category AS category, count(*) AS line_count, {_QUANTITY}, {_REVENUE},
       {ratio("sum(total_amount)", "count(*)")} AS avg_line_amount
FROM sales GROUP BY product_category"""

DAILY_STORE_SALES = f"""
WITH {_STAR}
SELECT order_date, dayname(order_date) AS day_name, store_name, store_city, count(*) AS line_count,
       {_QUANTITY}, {_REVENUE}
FROM sales GROUP BY ALL"""

TOP_PRODUCTS = f"""
WITH {_STAR}
SELECT row_number() OVER (ORDER BY revenue DESC, product_name)::INT AS product_rank, *
FROM (SELECT product_name, product_category AS category, product_brand AS brand, {_QUANTITY}, {_REVENUE}
      FROM sales GROUP BY ALL)
QUALIFY product_rank <= 10"""

PAYMENT_SHARE = f"""
WITH {_STAR}
SELECT payment_type, line_count, revenue, {ratio("100 * revenue", "sum(revenue) OVER ()", 1)} AS share_pct
FROM (SELECT payment_type, count(*) AS line_count, {_REVENUE} FROM facts GROUP BY ALL)"""

SEGMENT_SUMMARY = f"""
WITH {_STAR}
SELECT customer_segment AS segment, count(DISTINCT customer_id) AS customer_count, count(*) AS line_count, {_REVENUE},
       {ratio("sum(total_amount)", "count(*)")} AS avg_line_amount,
       {ratio("sum(total_amount)", "count(DISTINCT customer_id)")} AS revenue_per_customer
FROM sales GROUP BY customer_segment"""

REGION_RUNNING_SALES = f"""
WITH {_STAR}
SELECT region, order_date, revenue AS daily_revenue,
       sum(revenue) OVER (PARTITION BY region ORDER BY order_date)::DECIMAL(18,2) AS running_revenue
FROM (SELECT store_region AS region, order_date, {_REVENUE} FROM sales GROUP BY ALL)"""

PRODUCT_RANK_IN_CATEGORY = f"""
WITH {_STAR}
SELECT *, rank() OVER best_first::INT AS revenue_rank, dense_rank() OVER best_first::INT AS revenue_dense_rank
FROM (SELECT product_category AS category, product_name, {_QUANTITY}, {_REVENUE} FROM sales GROUP BY ALL)
WINDOW best_first AS (PARTITION BY category ORDER BY revenue DESC)"""

SNOWFLAKE_CATEGORY_WEEKDAY_SALES = f"""
WITH {_STAR}
SELECT product_category AS category_name, dayname(order_date) AS day_name, count(*) AS line_count, {_REVENUE}
FROM sales GROUP BY ALL"""

HOURLY_SALES = f"""
WITH {_STAR},
hours AS (
    SELECT hour(sold_at)::INT + 1 AS time_key, hour(sold_at)::INT AS hour_no, {_DAY_PART} AS day_part,
           hour(sold_at) BETWEEN 8 AND 17 AS is_business_hour, count(*) AS line_count, {_REVENUE}
    FROM facts WHERE sold_at NOTNULL GROUP BY ALL),
periods AS (
    SELECT *, sum(revenue) OVER (PARTITION BY is_business_hour) AS part, (SELECT sum(total_amount) FROM facts) AS whole
    FROM hours)
SELECT * EXCLUDE (part, whole), {ratio("100 * part", "whole", 1)} AS period_share_pct FROM periods"""

STORE_DAYPART_SALES = f"""
WITH {_STAR}
SELECT store_name, {_DAY_PART} AS day_part, count(*) AS line_count, {_REVENUE}
FROM facts WHERE sold_at NOTNULL GROUP BY ALL"""

SALES_DETAIL_REPORT = f"""
WITH {_STAR}
SELECT line_no, order_date, dayname(order_date) AS day_name, store_name, store_city, store_region, product_name,
       product_category, product_brand, customer_name, customer_segment, payment_type, quantity, total_amount
FROM sales"""

SALES_KPI_DRILLDOWN = f"""
WITH {_STAR}
SELECT grain,
       CASE WHEN grain = 'total' THEN DATE '2025-01-01' ELSE date_trunc(grain, order_date)::DATE END AS period_start,
       {_REVENUE}, {_BUYERS}, {ratio("sum(total_amount)", "count(DISTINCT order_id)")} AS avg_order_value
FROM (SELECT *, unnest(['total', 'year', 'quarter', 'month', 'day']) AS grain FROM facts)
GROUP BY grain, period_start"""

SALES_KPI_CUBE = f"""
WITH {_STAR}
SELECT grouping(store_region, customer_segment, product_category)::INT AS rolled_up, store_region AS region,
       customer_segment AS segment, product_category AS category, {_QUANTITY}, {_REVENUE}, {_BUYERS}
FROM sales GROUP BY CUBE (store_region, customer_segment, product_category) HAVING count(*) > 0"""

# Exact distinct counts, used as the baseline for the approximate counts.
EXACT_ACTIVE_CUSTOMERS = f"""
WITH {_STAR}
SELECT store_name, month_start, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM facts)
GROUP BY CUBE (store_name, month_start) HAVING count(*) > 0"""

RETAIL_QUARANTINE = f"""
WITH originals AS (SELECT * EXCLUDE (line_no), min(line_no) AS line_no FROM retail_export GROUP BY ALL),
verdicts AS (
    SELECT line_no, concat_ws(',',
        CASE WHEN order_date ISNULL OR customer_id ISNULL OR store_name ISNULL OR product_name ISNULL
                  OR payment_type ISNULL THEN 'missing_key' END,
        CASE WHEN quantity ISNULL OR unit_price ISNULL OR total_amount ISNULL THEN 'missing_measure' END,
        CASE WHEN NOT {_IN_CALENDAR} THEN 'date_range' END,
        CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
        CASE WHEN payment_type NOT IN ('Card', 'Cash', 'Gift card', 'Transfer', 'Invoice') THEN 'payment_accepted' END,
        CASE WHEN length(product_name) > 100 THEN 'name_length' END,
        CASE WHEN total_amount <> quantity * unit_price THEN 'amount_mismatch' END,
        CASE WHEN line_no NOT IN (SELECT line_no FROM originals) THEN 'duplicate_line' END) AS failed_rules
    FROM retail_export)
SELECT line_no, failed_rules = '' AS is_clean, failed_rules FROM verdicts"""

RETAIL_GRAIN_CHECK = """
SELECT order_id, product_name, count(*) AS line_count, count(DISTINCT content) AS distinct_lines,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM (SELECT line_no, order_id, product_name, row(*COLUMNS(* EXCLUDE (line_no))) AS content FROM retail_export)
WHERE product_name NOTNULL GROUP BY ALL HAVING count(*) > 1"""

_ATTRIBUTE_VALUES = " UNION ALL ".join(
    f"SELECT '{dimension}' AS dimension, {key}::TEXT AS natural_key, '{attribute}' AS attribute, "
    f"{attribute} AS value, line_no FROM retail_export WHERE {key} NOTNULL"
    for dimension, key, attributes in [
        (
            "customer",
            "customer_id",
            ["customer_name", "customer_city", "customer_segment"],
        ),
        ("store", "store_name", ["store_city", "store_region"]),
        ("product", "product_name", ["product_category", "product_brand"]),
    ]
    for attribute in attributes
)

DIMENSION_CONFLICT_REPORT = f"""
SELECT dimension, natural_key, attribute, count(DISTINCT [value]) AS value_count, kept_value,
       count(*) FILTER (value IS DISTINCT FROM kept_value) AS conflicting_lines
FROM (SELECT *, first_value(value) OVER (PARTITION BY dimension, natural_key, attribute ORDER BY line_no) AS kept_value
      FROM ({_ATTRIBUTE_VALUES}))
GROUP BY ALL HAVING value_count > 1"""

DATABASE_PUBLISH_READBACK = """
SELECT line_no, order_id, order_date, customer_id, product_name, quantity, total_amount FROM retail_export"""

LATE_ARRIVING_DIMENSION_LOAD = """
WITH records AS (FROM customer_feed WHERE customer_id NOTNULL),
arrivals AS (
    SELECT customer_id, row_number() OVER (ORDER BY received_at, record_id) AS known_key,
           1 + (received_at >= '2025-07-01')::INT + (received_at >= '2026-01-01')::INT AS arrival_run
    FROM (SELECT DISTINCT ON (customer_id) * FROM records ORDER BY received_at, record_id)),
newest AS (SELECT DISTINCT ON (customer_id) * FROM records ORDER BY received_at DESC, record_id DESC)
SELECT line_no, order_date, customer_id, coalesce(known_key, -1) AS customer_key,
       CASE WHEN known_key ISNULL THEN 'Unknown' ELSE newest.customer_name END AS customer_name,
       CASE WHEN known_key ISNULL THEN 'Unknown' ELSE newest.customer_segment END AS customer_segment, total_amount,
       1 + (order_date >= '2025-07-01')::INT + (order_date >= '2026-01-01')::INT AS loaded_run,
       CASE WHEN arrival_run > loaded_run THEN arrival_run END AS repaired_run
FROM retail_export LEFT JOIN arrivals USING (customer_id) LEFT JOIN newest USING (customer_id)
WHERE order_date BETWEEN '2025-01-01' AND '2026-12-31' AND store_name NOTNULL AND product_name NOTNULL
  AND customer_id NOTNULL AND payment_type NOTNULL AND quantity NOTNULL AND total_amount NOTNULL"""

STOCK_BALANCE_BY_MONTH = """
WITH periods AS (
    SELECT 'month' AS grain, make_date(2026, month, 1) AS period_start, make_date(2026, month + 1, 1) AS period_end
    FROM range(1, 7) months (month)
    UNION ALL SELECT 'quarter', make_date(2026, month, 1), make_date(2026, month + 3, 1)
    FROM range(1, 7, 3) months (month)),
closings AS (
    SELECT DISTINCT ON (grain, period_start, store_no, product_id) *, stock_date < period_start AS carried
    FROM periods JOIN stock_levels ON stock_date < period_end
    WHERE store_no NOTNULL AND product_id NOTNULL AND quantity NOTNULL
    ORDER BY stock_date DESC, reported_at DESC, level_id DESC)
SELECT grain, period_start, store_no, sum(quantity)::BIGINT AS closing_quantity, count(*) AS item_count,
       count(*) FILTER (carried) AS carried_items
FROM closings GROUP BY grain, period_start, ROLLUP (store_no)"""
