"""DuckDB reference queries that compute the expected country, weather and position job output from the raw table."""

from martwright.functions.duckdb_sql import ratio, parse_date, title_case

_RESPONSES_CTE = """
answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM api_responses WHERE http_status = 200)"""

_CURRENT_COUNTRIES_CTES = f"""
newest AS (
    SELECT DISTINCT ON (region) region, doc FROM answers
    WHERE endpoint = 'countries' AND region NOTNULL AND json_type(doc) = 'ARRAY'
    ORDER BY fetched_at DESC, response_id DESC),
listed AS (
    SELECT coalesce(country ->> '$.name.common', 'Unknown') AS country_name, country ->> '$.capital[0]' AS capital,
           coalesce((country ->> 'population')::BIGINT, 0) AS population,
           coalesce(trunc((country ->> 'area')::DOUBLE), 0)::BIGINT AS area_km2,
           upper(region[1]) || lower(region[2:]) AS continent
    FROM (SELECT region, unnest(doc -> '$[*]') AS country FROM newest)),
current_countries AS (
    SELECT *, CASE WHEN area_km2 > 0 THEN {ratio("population", "area_km2")} ELSE 0 END::DECIMAL(18,2) AS density
    FROM listed)"""

_STAGED_COUNTRIES_CTE = """
countries AS (
    SELECT DISTINCT ON (country_code)
           country ->> 'cca3' AS country_code, country ->> '$.name.common' AS country_name,
           country ->> '$.capital[0]' AS capital, try_cast(country ->> '$.latlng[0]' AS DECIMAL(7,4)) AS latitude,
           try_cast(country ->> '$.latlng[1]' AS DECIMAL(7,4)) AS longitude,
           (country ->> 'population')::BIGINT AS population, try_cast(country ->> 'area' AS DECIMAL(12,2)) AS area_km2,
           coalesce(json_keys(country, 'currencies')[1], '') AS currency_code,
           coalesce((country -> '$.currencies.*')[1] ->> 'name', '') AS currency_name
    FROM (SELECT fetched_at, response_id, unnest(doc -> '$[*]') AS country,
                 generate_subscripts(doc -> '$[*]', 1) AS place
          FROM answers WHERE endpoint = 'countries')
    WHERE country_code NOTNULL AND country_name NOTNULL
    ORDER BY fetched_at DESC, response_id DESC, place DESC)"""

_STAGED_WEATHER_CTES = f"""
reports AS (
    SELECT *, unnest(docs) AS report, generate_subscripts(docs, 1) AS report_no
    FROM (SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN doc -> '$[*]' ELSE [doc] END AS docs
          FROM answers WHERE endpoint = 'daily' AND city_name NOTNULL AND country_code NOTNULL)),
readings AS (
    SELECT *, {parse_date("day")} AS observation_date,
           try_cast((report ->> '$.daily.temperature_2m_max[*]')[place] AS DECIMAL(5,1)) AS temp_max_c,
           try_cast((report ->> '$.daily.temperature_2m_min[*]')[place] AS DECIMAL(5,1)) AS temp_min_c,
           try_cast((report ->> '$.daily.precipitation_sum[*]')[place] AS DECIMAL(7,1)) AS precipitation_mm,
           try_cast((report ->> '$.daily.wind_speed_10m_max[*]')[place] AS DECIMAL(5,1)) AS wind_speed_max_kmh
    FROM (SELECT *, unnest(report ->> '$.daily.time[*]') AS day,
                 generate_subscripts(report ->> '$.daily.time[*]', 1) AS place FROM reports)),
weather AS (
    SELECT country_code, city_name, observation_date, first_value(latitude) OVER arrival AS latitude,
           first_value(longitude) OVER arrival AS longitude, temp_max_c, temp_min_c, precipitation_mm,
           wind_speed_max_kmh, fetched_at AS loaded_at
    FROM readings WHERE observation_date NOTNULL
    WINDOW arrival AS (PARTITION BY country_code, city_name, observation_date
                       ORDER BY fetched_at, response_id, report_no, place)
    QUALIFY lead(place) OVER arrival ISNULL)"""

COUNTRIES_FULL_REFRESH = (
    f"WITH {_RESPONSES_CTE}, {_CURRENT_COUNTRIES_CTES} SELECT * FROM current_countries"
)

CONTINENT_POPULATION = f"""
WITH {_RESPONSES_CTE}, {_CURRENT_COUNTRIES_CTES}
SELECT continent, count(*) AS country_count, count(*) FILTER (population > 5000000) AS populous_count,
       sum(population)::BIGINT AS population
FROM current_countries GROUP BY continent"""

COUNTRY_DENSITY_RANKING = f"""
WITH {_RESPONSES_CTE}, {_CURRENT_COUNTRIES_CTES}
SELECT row_number() OVER (ORDER BY density DESC, country_name, continent, population, area_km2, capital)::INT
           AS density_rank, *
FROM current_countries QUALIFY density_rank <= 20"""

COUNTRY_STAGING_UPSERT = (
    f"WITH {_RESPONSES_CTE}, {_STAGED_COUNTRIES_CTE} SELECT * FROM countries"
)

WEATHER_STAGING_UPSERT = (
    f"WITH {_RESPONSES_CTE}, {_STAGED_WEATHER_CTES} SELECT * FROM weather"
)

DAILY_WEATHER_MART = f"""
WITH {_RESPONSES_CTE}, {_STAGED_COUNTRIES_CTE}, {_STAGED_WEATHER_CTES}
SELECT observation_date, city_name, country_code, {title_case("trim(country_name, ' ')")} AS country_name,
       {title_case("trim(capital, ' ')")} AS capital, population, upper(trim(currency_code, ' ')) AS currency_code,
       temp_max_c, temp_min_c, {ratio("temp_max_c + temp_min_c", "2", 1)}::DECIMAL(5,1) AS temp_avg_c,
       coalesce(precipitation_mm, 0)::DECIMAL(7,1) AS precipitation_mm,
       coalesce(wind_speed_max_kmh, 0)::DECIMAL(5,1) AS wind_speed_max_kmh
FROM weather LEFT JOIN countries USING (country_code) WHERE temp_max_c NOTNULL"""

WEATHER_QUALITY_SUMMARY = f"""
WITH {_RESPONSES_CTE}, {_STAGED_COUNTRIES_CTE}, {_STAGED_WEATHER_CTES}
SELECT count(*) AS weather_rows, (SELECT count(*) FROM countries) AS countries_rows,
       count(*) - count(temp_max_c) AS null_temperatures, count(*) - count(temp_min_c) AS null_min_temperatures,
       count(*) - count(country_name) AS unknown_country_rows,
       CASE WHEN count(*) = count(temp_max_c) THEN 'OK' ELSE 'WARNING' END AS status
FROM weather LEFT JOIN countries USING (country_code)"""

POSITION_READINGS_LOAD = f"""
WITH {_RESPONSES_CTE},
positions AS (
    SELECT DISTINCT ON (observation_time) make_timestamp((doc ->> 'timestamp')::BIGINT * 1000000) AS observation_time,
           try_cast(doc ->> '$.iss_position.latitude' AS DECIMAL(8,4)) AS north,
           try_cast(doc ->> '$.iss_position.longitude' AS DECIMAL(8,4)) AS east, fetched_at AS seen_at
    FROM answers WHERE endpoint = 'position' AND observation_time NOTNULL AND north NOTNULL AND east NOTNULL
    ORDER BY fetched_at DESC, response_id DESC)
SELECT DISTINCT ON (observation_time) observation_time, north AS latitude, east AS longitude,
       try_cast(doc ->> '$.current.temperature_2m' AS DECIMAL(5,1)) AS temp_c,
       try_cast(doc ->> '$.current.wind_speed_10m' AS DECIMAL(5,1)) AS wind_speed_kmh,
       (doc ->> '$.current.weather_code')::INT AS weather_code
FROM positions LEFT JOIN (FROM answers WHERE endpoint = 'current')
     ON latitude = north AND longitude = east AND fetched_at >= seen_at
ORDER BY fetched_at, response_id"""

API_EXTRACT_LANDING = f"""
WITH asked AS (
    SELECT endpoint, fetched_at::DATE AS request_date, fetched_at, response_id,
           CASE WHEN endpoint = 'countries' THEN region END AS region,
           CASE WHEN endpoint = 'daily' THEN country_code END AS country_code,
           CASE WHEN endpoint = 'daily' THEN city_name END AS city_name,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc,
           CASE WHEN endpoint = 'countries' THEN 1 ELSE 4 END AS allowed
    FROM api_responses
    WHERE endpoint = 'countries' AND region NOTNULL OR endpoint = 'daily' AND country_code || city_name NOTNULL),
settled AS (
    SELECT DISTINCT ON (endpoint, request_date, region, country_code, city_name) *,
           doc NOTNULL AND turn <= allowed AS landed
    FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, request_date, region, country_code, city_name
                                       ORDER BY fetched_at, response_id) AS turn FROM asked)
    ORDER BY landed DESC, turn)
SELECT endpoint, request_date, region, country_code, city_name,
       CASE WHEN landed THEN 'landed' ELSE 'failed' END AS outcome,
       CASE WHEN landed THEN turn ELSE allowed END::INT AS attempts,
       CASE WHEN landed THEN response_id END AS response_id,
       CASE WHEN NOT landed THEN NULL
            WHEN endpoint = 'countries' THEN json_array_length(doc)
            ELSE len([day FOR day IN (doc ->> '$.daily.time[*]') || (doc ->> '$[*].daily.time[*]')
                      IF {parse_date("day")} NOTNULL]) END::BIGINT AS record_count
FROM settled"""
