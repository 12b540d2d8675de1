"""DuckDB reference queries that compute the monitoring jobs' expected results from the raw tables."""

from martwright.functions.duckdb_sql import business_date

RECENT_RUN_STEPS = "SELECT * FROM run_log ORDER BY log_id DESC LIMIT 25"

RUN_STEP_HISTORY = """
WITH steps AS (
    SELECT count(*) AS attempts, count(DISTINCT run_id) AS runs, count(*) FILTER (status = 'error') AS errors,
           max(log_id) AS log_id
    FROM run_log GROUP BY feed_id, logical_date, step_name)
SELECT feed_id, logical_date, step_name, attempts, runs, errors, run_id AS last_run_id, status AS last_status,
       rows_loaded AS last_rows_loaded, message AS last_message, finished_at AS last_finished_at
FROM steps JOIN run_log USING (log_id)"""

RUN_AUDIT_SUMMARY = f"""
SELECT actor, step_name, {business_date("started_at")} AS business_date, count(*) AS actions,
       count(*) FILTER (status = 'error') AS errors, count(DISTINCT feed_id) AS feeds,
       sum(rows_loaded)::BIGINT AS rows_loaded, min(started_at) AS first_started_at,
       max(finished_at) AS last_finished_at
FROM run_log GROUP BY ALL"""

SOURCE_FRESHNESS = """
WITH loads (source_name, load_time) AS (
    SELECT 'taxi_trips', loaded_at FROM taxi_trips
    UNION ALL SELECT 'post_feed', loaded_at FROM post_feed
    UNION ALL SELECT 'user_payloads', fetched_at FROM user_payloads
    UNION ALL SELECT 'order_polls', fetched_at FROM order_polls WHERE http_status = 200
    UNION ALL SELECT 'api_responses', fetched_at FROM api_responses WHERE http_status = 200
    UNION ALL SELECT 'order_uploads', uploaded_at FROM order_uploads
    UNION ALL SELECT unnest(['taxi_trips', 'post_feed', 'user_payloads', 'order_polls', 'api_responses',
                             'order_uploads']), NULL)
SELECT source_name, max(load_time) FILTER (load_time <= TIMESTAMP '2026-04-10') AS newest_load,
       (epoch_us(TIMESTAMP '2026-04-10') - epoch_us(newest_load)) // 1000000 AS age_seconds,
       coalesce(age_seconds > 2592000, true) AS is_stale
FROM loads GROUP BY source_name"""
