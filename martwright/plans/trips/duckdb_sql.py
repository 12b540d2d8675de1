"""DuckDB reference queries that compute the expected output of the trip jobs from the raw tables."""

from martwright.functions.duckdb_sql import ratio

TRIP_SECONDS = "date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime))"
IS_COMPLETED = (
    "fare_amount > 0 AND trip_distance > 0 AND dropoff_datetime > pickup_datetime"
)


def _sum_sql(column: str) -> str:
    return f"sum({column}::DECIMAL(18,2))::DECIMAL(18,2)"


def _mean_sql(column: str, factor: str = "1") -> str:
    return ratio(f"sum({column}::DECIMAL(18,2)) * {factor}", f"count({column})")


_SILVER_FROM_CLAUSE = (
    f"FROM taxi_trips WHERE year(pickup_datetime) = 2016 AND {IS_COMPLETED}"
)

_GOLD_MEASURES = f"""
    count(*) AS trip_count, {_sum_sql("total_amount")} AS total_revenue, {_mean_sql("total_amount")} AS avg_revenue_per_trip,
    {ratio(f"sum({TRIP_SECONDS})", "60 * count(*)", 1)} AS avg_trip_minutes,
    {_mean_sql("trip_distance")} AS avg_trip_distance"""

_VERSION_CTES = """
v0 AS (
    SELECT DISTINCT trip_id, pickup_datetime, dropoff_datetime, trip_distance, fare_amount, pickup_zip FROM taxi_trips),
v1 AS (SELECT * REPLACE (CASE WHEN fare_amount < 2.5 THEN 2.5 ELSE fare_amount END AS fare_amount) FROM v0),
v2 AS (FROM v1 WHERE trip_distance ISNULL OR trip_distance <= 50),
fixes AS (
    SELECT DISTINCT ON (trip_id) trip_id, fare_amount
    FROM fare_corrections ORDER BY issued_at DESC, correction_id DESC),
v3 AS (
    FROM v2 ANTI JOIN fixes USING (trip_id)
    UNION ALL SELECT trip_id, pickup_datetime, dropoff_datetime, trip_distance, fixes.fare_amount, pickup_zip
    FROM fixes LEFT JOIN v2 USING (trip_id))"""

_DATED_TRIPS_CTE = """
trips AS (
    SELECT DISTINCT pickup_datetime::DATE AS pickup_date, trip_id, pickup_datetime, fare_amount
    FROM taxi_trips WHERE pickup_datetime NOTNULL)"""

TRIPS_SILVER = f"""
SELECT trip_id, pickup_datetime AS pickup_ts, dropoff_datetime AS dropoff_ts, passenger_count, trip_distance,
       fare_amount, total_amount,
       CASE WHEN regexp_full_match(payment_type, ' *[0-9]{{1,9}} *') THEN payment_type::INT END AS payment_type,
       {TRIP_SECONDS} / 60 AS trip_minutes
{_SILVER_FROM_CLAUSE}"""

TRIPS_MEDALLION_GOLD = f"SELECT pickup_datetime::DATE AS pickup_date, {_GOLD_MEASURES} {_SILVER_FROM_CLAUSE} GROUP BY 1"

TRIPS_GOLD_AIRPORT = f"""
SELECT pickup_datetime::DATE AS pickup_date, trip_distance > 10 AS is_airport_trip, {_GOLD_MEASURES}
{_SILVER_FROM_CLAUSE} GROUP BY 1, 2"""

TRIPS_UPDATE_DELETE_MERGE = f"WITH {_VERSION_CTES} SELECT * FROM v3"

TRIPS_VERSION_HISTORY = f"WITH {_VERSION_CTES} " + " UNION ALL ".join(
    f"""
SELECT {version_no} AS version_no, '{operation}' AS operation, count(later.trip_id) AS row_count,
       coalesce({_sum_sql("later.fare_amount")}, 0) AS fare_total, count(*) FILTER (earlier.trip_id ISNULL) AS inserted,
       count(*) FILTER (earlier.trip_id = later.trip_id AND earlier.fare_amount IS DISTINCT FROM later.fare_amount)
           AS updated,
       count(*) FILTER (later.trip_id ISNULL) AS deleted, row_count - inserted - updated AS unchanged
FROM {previous_version} earlier FULL JOIN v{version_no} later ON earlier.trip_id = later.trip_id"""
    for version_no, (operation, previous_version) in enumerate(
        {
            "write": "(FROM v0 LIMIT 0)",
            "update": "v0",
            "delete": "v1",
            "merge": "v2",
        }.items()
    )
)

TRIPS_FORMAT_CONVERSION = """
SELECT * EXCLUDE (pickup_zip, loaded_at), year(pickup_datetime)::INT AS pickup_year,
       month(pickup_datetime)::INT AS pickup_month
FROM taxi_trips"""

TRIPS_PARTITIONED_LAYOUT = f"""
SELECT read_name, year(pickup_datetime)::INT AS pickup_year, month(pickup_datetime)::INT AS pickup_month,
       count(*) AS trip_count, {_sum_sql("fare_amount")} AS fare_total
FROM (SELECT 'all' AS read_name, * FROM taxi_trips
      UNION ALL SELECT 'january', * FROM taxi_trips WHERE month(pickup_datetime) = 1
      UNION ALL SELECT 'payment_1', * FROM taxi_trips WHERE payment_type = '1')
GROUP BY ALL"""

TRIPS_COMPACTION = "SELECT * FROM taxi_trips"

TRIP_BAND_SUMMARY = f"""
SELECT pickup_zip,
       CASE WHEN trip_distance < 2 THEN '0-2 mi' WHEN trip_distance < 5 THEN '2-5 mi' ELSE '5+ mi' END AS distance_band,
       count(*) AS trip_count, {_mean_sql("trip_distance")} AS avg_trip_distance, {_mean_sql("fare_amount")} AS avg_fare_amount,
       {_mean_sql("trip_distance", "1.60934")} AS avg_trip_distance_km,
       {_mean_sql("fare_amount", "0.92")} AS avg_fare_amount_eur
FROM taxi_trips WHERE pickup_zip NOTNULL AND trip_distance > 0 AND fare_amount > 0 GROUP BY 1, 2"""

TRIP_FEATURES = f"""
SELECT trip_id, trip_distance, fare_amount, {TRIP_SECONDS} / 60 AS trip_minutes,
       CASE WHEN trip_distance < 1 THEN 'short' WHEN trip_distance < 5 THEN 'medium' ELSE 'long' END AS trip_class,
       CASE WHEN trip_distance > 5 THEN fare_amount / trip_distance END AS fare_per_mile
FROM taxi_trips WHERE fare_amount >= 2.5 AND trip_minutes > 0"""

DAILY_TRIP_SUMMARY = f"""
WITH days AS (
    SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, {_mean_sql("fare_amount")} AS avg_fare,
           {_sum_sql("fare_amount")} AS total_fare, {_mean_sql("trip_distance")} AS avg_distance
    FROM taxi_trips GROUP BY 1),
best AS (
    SELECT pickup_date, row_number() OVER (ORDER BY avg_fare DESC, pickup_date)::INT AS top_day_rank
    FROM days WHERE pickup_date NOTNULL AND avg_fare NOTNULL QUALIFY top_day_rank <= 5)
SELECT * FROM days LEFT JOIN best USING (pickup_date)"""

HOLIDAY_TRIP_EFFECT = f"""
SELECT coalesce(pickup_datetime::DATE IN ('2016-01-01', '2016-01-18', '2016-02-15'), false) AS is_holiday, day_name,
       count(*) AS trip_count, {_mean_sql("fare_amount")} AS avg_fare
FROM (SELECT 'All' AS day_name, * FROM taxi_trips
      UNION ALL SELECT dayname(pickup_datetime), * FROM taxi_trips WHERE pickup_datetime NOTNULL)
GROUP BY 1, 2"""

TRIPS_PER_HOLIDAY = f"""
SELECT pickup_date, holiday_name, count(*) AS trip_count, {_mean_sql("fare_amount")} AS avg_fare
FROM taxi_trips JOIN (VALUES (DATE '2016-01-01', 'New Year''s Day'), (DATE '2016-01-18', 'Martin Luther King Jr. Day'),
                             (DATE '2016-02-15', 'Presidents'' Day')) holidays (pickup_date, holiday_name)
     ON pickup_datetime::DATE = pickup_date
GROUP BY 1, 2"""

TOP_FARES_PER_DAY = f"""
WITH {_DATED_TRIPS_CTE}
SELECT pickup_date, row_number() OVER (PARTITION BY pickup_date ORDER BY fare_amount DESC, trip_id)::INT AS fare_rank,
       trip_id, pickup_datetime, fare_amount
FROM trips WHERE fare_amount NOTNULL QUALIFY fare_rank <= 3"""

TRIP_FARE_SEQUENCE = f"""
WITH {_DATED_TRIPS_CTE},
scanned AS (
    SELECT trip_id, pickup_date, fare, lag(fare) OVER day AS prev_fare, lead(fare) OVER day AS next_fare,
           sum(fare) OVER day AS total, count(fare) OVER day AS fares
    FROM (SELECT *, fare_amount::DECIMAL(18,2) AS fare FROM trips)
    WINDOW day AS (PARTITION BY pickup_date ORDER BY pickup_datetime, trip_id))
SELECT trip_id, pickup_date, fare AS fare_amount, prev_fare, next_fare,
       (fare - prev_fare)::DECIMAL(18,2) AS fare_delta, {ratio("total", "fares")} AS running_avg_fare
FROM scanned"""

FIRST_LAST_TRIP_PER_DAY = f"""
WITH {_DATED_TRIPS_CTE}
SELECT * FROM (
    SELECT DISTINCT ON (pickup_date) pickup_date, trip_id AS first_trip_id, pickup_datetime AS first_pickup,
           fare_amount AS first_fare
    FROM trips ORDER BY pickup_datetime, trip_id)
JOIN (
    SELECT DISTINCT ON (pickup_date) pickup_date, trip_id AS last_trip_id, pickup_datetime AS last_pickup,
           fare_amount AS last_fare
    FROM trips ORDER BY pickup_datetime DESC, trip_id DESC)
USING (pickup_date)"""

TRIP_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count({column}) AS value_count, count(*) FILTER ({column} ISNULL) AS null_count,
       avg({column}) AS mean_value, stddev_samp({column}) AS stddev_value, min({column})::DOUBLE AS min_value,
       max({column})::DOUBLE AS max_value
FROM taxi_trips"""
    for column in ("passenger_count", "trip_distance", "fare_amount", "total_amount")
)

CATALOG_PUBLISH_READBACK = f"""
SELECT publication_no, layer, pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
       sum(total_amount::DECIMAL(18,2))::DECIMAL(18,2) AS total_revenue
FROM (SELECT *, unnest(['bronze', 'silver', 'gold']) AS layer
      FROM (SELECT *, unnest([1, 2]) AS publication_no FROM taxi_trips))
WHERE (publication_no = 2 OR loaded_at < TIMESTAMP '2016-03-01')
  AND (layer = 'bronze' OR year(pickup_datetime) = 2016 AND {IS_COMPLETED})
GROUP BY ALL"""
