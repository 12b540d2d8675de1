"""DuckDB reference queries that compute the expected streaming output from the raw tables."""

from martwright.plans.trips.duckdb_sql import IS_COMPLETED, TRIP_SECONDS

STREAMED_TRIPS = f"""
SELECT DISTINCT trip_id, pickup_datetime AS pickup_ts, dropoff_datetime AS dropoff_ts, pickup_zip, trip_distance,
       fare_amount, total_amount, {TRIP_SECONDS} / 60 AS trip_minutes
FROM taxi_trips WHERE {IS_COMPLETED}"""

HOURLY_ZONE_TRIPS = """
SELECT pickup_zip, date_trunc('hour', pickup_datetime) AS hour_start, count(*) FILTER (NOT is_late) AS trip_count,
       coalesce(sum(fare_amount::DECIMAL(18,2)) FILTER (NOT is_late), 0)::DECIMAL(18,2) AS fare_total,
       count(*) FILTER (is_late) AS late_trips
FROM (SELECT DISTINCT *, loaded_at > pickup_datetime + INTERVAL 24 HOURS AS is_late FROM taxi_trips)
WHERE pickup_datetime NOTNULL AND pickup_zip NOTNULL GROUP BY ALL"""

POLL_HEALTH = """
SELECT feed_id, fetched_at::DATE AS poll_date, max(fetched_at) AS last_poll_at,
       max(fetched_at) FILTER (delivered) AS last_delivery_at,
       max(len(orders)) FILTER (delivered)::INT AS largest_delivery, max(attempt_no) AS most_attempts,
       count(*) AS polls, count(*) FILTER (delivered IS NOT TRUE) AS failed_polls
FROM (SELECT DISTINCT *, http_status = 200 AND orders NOTNULL AS delivered FROM order_polls) GROUP BY ALL"""
