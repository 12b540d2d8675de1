"""DuckDB reference queries for the user and post jobs, run against the raw tables."""

from martwright.functions.duckdb_sql import ratio, title_case, parse_utc_timestamp

_STAGING_CTES = f"""
deliveries AS (
    SELECT user_id, login.uuid, name.first AS first_name, name.last AS last_name, email, location.city,
           location.state, location.country, location.street.number || ' ' || location.street.name AS street,
           location.postcode, {parse_utc_timestamp("registered.date")} AS registered_at, fetched_at, delivery_id
    FROM user_payloads WHERE login.uuid NOTNULL),
users AS (SELECT DISTINCT ON (user_id) * FROM deliveries ORDER BY fetched_at DESC, delivery_id DESC),
posts AS (
    SELECT DISTINCT ON (post_id) *, length(trim(body, ' '))::INT AS body_length
    FROM post_feed WHERE post_id NOTNULL ORDER BY loaded_at, delivery_id)"""

_DIMENSION_CTE = f"""
dim_users AS (
    SELECT uuid AS user_key, user_id, given AS first_name, family AS last_name, given || ' ' || family AS full_name,
           lower(trim(email, ' ')) AS email, trim(city, ' ') AS city, trim(country, ' ') AS country, registered_at
    FROM (SELECT *, {title_case("trim(first_name, ' ')")} AS given, {title_case("trim(last_name, ' ')")} AS family
          FROM users))"""

_HISTORY_CTES = """
loads AS (
    SELECT DISTINCT ON (user_id, fetched_at) *, [city, state, country, street] AS address
    FROM deliveries ORDER BY delivery_id DESC),
openings AS (
    FROM loads QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY user_id ORDER BY fetched_at)),
versions AS (
    SELECT user_id, uuid, first_name, last_name, email, city, street, state, country, fetched_at AS valid_from,
           lead(fetched_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY user_id ORDER BY fetched_at) AS valid_to
    FROM openings)"""

_PROFILE_CTES = """
accounts AS (
    SELECT DISTINCT ON (user_id) *, nullif(lower(trim(email, ' ')), '') AS email_key
    FROM user_payloads ORDER BY fetched_at DESC, delivery_id DESC),
records AS (
    SELECT DISTINCT ON (kind, email_key) * EXCLUDE (email), lower(trim(email, ' ')) AS email_key
    FROM account_extracts WHERE email_key <> '' ORDER BY updated_at DESC NULLS LAST, record_id DESC),
profiles AS (
    SELECT accounts.*, status.account_status, status.source_system, preferences.newsletter_opt_in,
           preferences.preferred_channel, loyalty.loyalty_tier, loyalty.risk_level, loyalty.updated_at AS snapshot_date,
           status.kind NOTNULL AS has_status, preferences.kind NOTNULL AS has_preferences,
           loyalty.kind NOTNULL AS has_loyalty
    FROM accounts
    LEFT JOIN (FROM records WHERE kind = 'status') status USING (email_key)
    LEFT JOIN (FROM records WHERE kind = 'preferences') preferences USING (email_key)
    LEFT JOIN (FROM records WHERE kind = 'loyalty') loyalty USING (email_key))"""

_MEAN_LENGTH = ratio("sum(body_length)", "count(body_length)", 0) + "::BIGINT"

USERS_STAGING_UPSERT = f"""
WITH {_STAGING_CTES},
ids AS (
    SELECT row_number() OVER (ORDER BY fetched_at, delivery_id) AS staging_id, user_id
    FROM (SELECT DISTINCT ON (user_id) * FROM deliveries ORDER BY fetched_at, delivery_id))
SELECT * EXCLUDE (fetched_at, delivery_id), fetched_at AS loaded_at FROM ids JOIN users USING (user_id)"""

POSTS_INSERT_NEW = (
    f"WITH {_STAGING_CTES} SELECT post_id, user_id, title, body, loaded_at FROM posts"
)

USER_DIMENSION_MART = f"WITH {_STAGING_CTES}, {_DIMENSION_CTE} SELECT * FROM dim_users"

POST_FACT_MART = f"""
WITH {_STAGING_CTES}, {_DIMENSION_CTE}
SELECT post_id, user_key, full_name AS author_name, trim(title, ' ') AS title, trim(body, ' ') AS body,
       body_length, loaded_at
FROM posts LEFT JOIN dim_users USING (user_id)"""

USER_POST_SUMMARY = f"""
WITH {_STAGING_CTES}, {_DIMENSION_CTE}
SELECT user_id, user_key, first_name, last_name, count(post_id) AS total_posts, avg(body_length) AS avg_post_length,
       max(loaded_at) AS last_post_loaded_at
FROM dim_users LEFT JOIN posts USING (user_id) GROUP BY ALL"""

POST_ACTIVITY_DAILY = f"""
WITH {_STAGING_CTES}
SELECT uuid AS user_key, loaded_at::DATE AS load_date, count(*) AS posts_count, {_MEAN_LENGTH} AS avg_body_length,
       sum(body_length)::BIGINT AS total_body_chars
FROM posts LEFT JOIN users USING (user_id) GROUP BY user_key, load_date"""

USER_WAREHOUSE_SIZES = f"""
WITH {_STAGING_CTES}, {_HISTORY_CTES}
SELECT unnest(['staging_users', 'dim_users', 'user_post_summary', 'user_activity_report']) AS table_name,
       count(*) AS row_count FROM users
UNION ALL SELECT unnest(['staging_posts', 'fct_posts']), count(*) FROM posts
UNION ALL SELECT 'snap_users', count(*) FROM versions
UNION ALL SELECT 'post_activity_daily', count(*)
FROM (SELECT DISTINCT uuid, loaded_at::DATE FROM posts LEFT JOIN users USING (user_id))"""

USER_ADDRESS_SNAPSHOT = f"WITH {_STAGING_CTES}, {_HISTORY_CTES} SELECT * FROM versions"

USER_ADDRESS_CHANGES = f"""
WITH {_STAGING_CTES}, {_HISTORY_CTES}
SELECT user_id, count(*) AS version_count, min(valid_from) AS first_seen, max(valid_from) AS unchanged_since
FROM versions GROUP BY user_id"""

USERS_AS_OF = f"""
WITH {_STAGING_CTES}, {_HISTORY_CTES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY valid_from)::INT AS version_no FROM versions)
SELECT as_of, user_id, version_no, city, street, state, country, valid_from
FROM (SELECT *, unnest(['2026-02-15', '2026-03-01', '2026-03-15'])::TIMESTAMP AS as_of FROM numbered)
WHERE valid_from <= as_of AND as_of < valid_to"""

POSTS_WITH_ADDRESS_AT_TIME = f"""
WITH {_STAGING_CTES}, {_HISTORY_CTES}
SELECT post_id, posts.user_id, loaded_at, city, country, valid_from
FROM posts ASOF LEFT JOIN versions ON posts.user_id = versions.user_id AND loaded_at >= valid_from"""

USER_ACTIVITY_REPORT = f"""
WITH {_STAGING_CTES}, {_DIMENSION_CTE}, {_HISTORY_CTES},
homes AS (SELECT DISTINCT ON (user_id) * FROM loads ORDER BY fetched_at DESC),
former AS (
    SELECT DISTINCT ON (user_id) user_id, loads.city, loads.country
    FROM loads JOIN homes USING (user_id) WHERE loads.address IS DISTINCT FROM homes.address
    ORDER BY loads.fetched_at DESC),
activity AS (
    SELECT user_id, count(*) AS posts, {_MEAN_LENGTH} AS mean_length, max(loaded_at) AS last_post_at
    FROM posts GROUP BY user_id)
SELECT user_id, user_key, full_name, dim_users.email, homes.city AS current_city, homes.country AS current_country,
       former.city AS previous_city, former.country AS previous_country, coalesce(posts, 0) AS total_posts,
       coalesce(mean_length, 0) AS avg_post_length, last_post_at, dim_users.registered_at
FROM dim_users JOIN homes USING (user_id) LEFT JOIN former USING (user_id) LEFT JOIN activity USING (user_id)"""

USER_LOAD_CHANGE_SUMMARY = """
WITH days AS (
    SELECT DISTINCT ON (user_id, load_date) user_id, fetched_at::DATE AS load_date,
           [name.first, name.last, email, location.city, location.state, location.country, location.postcode,
            location.street.number::TEXT, location.street.name] AS content
    FROM user_payloads WHERE login.uuid NOTNULL ORDER BY fetched_at DESC, delivery_id DESC),
changes AS (
    SELECT load_date, count(*) FILTER (earlier ISNULL) AS inserted,
           count(*) FILTER (earlier NOTNULL AND earlier IS DISTINCT FROM content) AS updated,
           count(*) FILTER (earlier IS NOT DISTINCT FROM content) AS unchanged
    FROM (SELECT *, lag(content) OVER (PARTITION BY user_id ORDER BY load_date) AS earlier FROM days)
    GROUP BY load_date)
SELECT *, sum(inserted) OVER (ORDER BY load_date)::BIGINT AS total_users FROM changes"""

MART_TEST_SUITE = f"""
WITH {_STAGING_CTES},
tests (test_name, failures) AS (
    SELECT 'raw_uuid_not_null', count(*) FROM user_payloads WHERE login.uuid ISNULL
    UNION ALL SELECT 'raw_post_id_not_null', count(*) FROM post_feed WHERE post_id ISNULL
    UNION ALL SELECT 'raw_post_id_unique', count(post_id)
              FROM (SELECT post_id FROM post_feed GROUP BY post_id HAVING count(*) > 1)
    UNION ALL SELECT 'user_key_unique', count(*) FROM (SELECT uuid FROM users GROUP BY uuid HAVING count(*) > 1)
    UNION ALL SELECT 'user_email_not_null', count(*) FROM users WHERE email ISNULL
    UNION ALL SELECT 'user_email_valid', count(*) FROM users WHERE NOT contains(email, '@')
    UNION ALL SELECT 'post_user_not_null', count(*) FROM posts WHERE user_id ISNULL
    UNION ALL SELECT 'post_user_relationship', count(user_id) FROM posts ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'post_no_orphans', count(*) FROM posts ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'post_body_not_null', count(*) FROM posts WHERE body ISNULL)
SELECT *, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM tests"""

ORPHAN_POSTS = f"""
WITH {_STAGING_CTES}
SELECT post_id, user_id, loaded_at, CASE WHEN user_id ISNULL THEN 'null_user' ELSE 'unknown_user' END AS reason
FROM posts ANTI JOIN users USING (user_id)"""

USER_PROFILE_INTEGRATION = rf"""
WITH {_PROFILE_CTES}
SELECT user_id, trim(regexp_replace(concat(name.first, ' ', name.last), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS full_name,
       login.username, lower(trim(email, ' ')) AS email, phone, location.city, company.name AS company_name,
       account_status, source_system, newsletter_opt_in, preferred_channel,
       NOT has_status OR NOT has_preferences AS has_missing_additional_data
FROM profiles"""

PROFILE_LOYALTY_ENRICHMENT = f"""
WITH {_PROFILE_CTES}
SELECT user_id, lower(trim(email, ' ')) AS email, account_status, loyalty_tier, risk_level, snapshot_date,
       has_loyalty AS in_snapshot
FROM profiles"""

PROFILE_COVERAGE_SUMMARY = f"""
WITH {_PROFILE_CTES}
SELECT 'account_status' AS measure, account_status AS label, count(*) AS user_count FROM profiles GROUP BY 2
UNION ALL SELECT 'preferred_channel', preferred_channel, count(*) FROM profiles GROUP BY 2
UNION ALL SELECT 'matched', 'status', count(*) FROM profiles WHERE has_status
UNION ALL SELECT 'matched', 'preferences', count(*) FROM profiles WHERE has_preferences
UNION ALL SELECT 'matched', 'loyalty', count(*) FROM profiles WHERE has_loyalty"""

EMAIL_KEY_RECONCILIATION = f"""
WITH {_PROFILE_CTES},
ours AS (SELECT unnest(['status', 'preferences']) AS kind, email_key FROM accounts WHERE email_key NOTNULL),
theirs AS (SELECT kind, email_key FROM records WHERE kind IN ('status', 'preferences'))
SELECT *, 'matched' AS match_class FROM (FROM ours INTERSECT FROM theirs)
UNION ALL SELECT *, 'users_only' FROM (FROM ours EXCEPT FROM theirs)
UNION ALL SELECT *, 'extract_only' FROM (FROM theirs EXCEPT FROM ours)"""

LINKED_ACCOUNT_GROUPS = f"""
WITH RECURSIVE {_PROFILE_CTES},
links AS (
    SELECT user_id, email_key AS link FROM accounts WHERE contains(email_key, '@')
    UNION ALL SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS link FROM accounts WHERE link <> ''),
spokes AS (SELECT user_id, min(user_id) OVER (PARTITION BY link) AS hub FROM links),
edges (user_id, neighbour) AS (SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM accounts ANTI JOIN (FROM edges WHERE neighbour < user_id) USING (user_id)
    UNION SELECT neighbour, origin FROM reached JOIN edges USING (user_id) WHERE origin < neighbour)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id"""

# The email token is omitted because it depends on a secret.
MASKED_USERS = f"""
WITH {_PROFILE_CTES}
SELECT user_id, name.first[1] || repeat('*', length(name.first) - 1) AS first_name,
       name.last[1] || repeat('*', length(name.last) - 1) AS last_name,
       mailbox[1] || repeat('*', length(mailbox) - 1) || regexp_extract(email, '@[^@]*$') AS email,
       regexp_replace(phone[:length(phone) - length(ending)], '[0-9]', '*', 'g') || ending AS phone, location.country
FROM (SELECT *, regexp_replace(email, '@[^@]*$', '') AS mailbox,
             regexp_extract(phone, '([0-9][^0-9]*){{0,4}}$') AS ending FROM accounts)"""

ROLE_BASED_VIEWS = f"""
WITH {_PROFILE_CTES}
SELECT 'steward' AS role_name, user_id, email, phone, location.city, location.country FROM profiles
UNION ALL SELECT 'analyst', user_id, NULL, NULL, location.city, location.country FROM profiles
UNION ALL SELECT 'marketer', user_id, email, NULL, NULL, location.country FROM profiles WHERE newsletter_opt_in"""

ACCOUNT_FILES_LOAD = """
SELECT 'csv' AS file_format, record_id, email, account_status, source_system, NULL::BOOLEAN AS newsletter_opt_in,
       NULL::VARCHAR AS preferred_channel, updated_at
FROM account_extracts WHERE kind = 'status'
UNION ALL
SELECT unnest(['json_array', 'json_lines']), record_id, email, NULL, NULL, newsletter_opt_in, preferred_channel,
       updated_at
FROM account_extracts WHERE kind = 'preferences' """

USER_ERASURE = f"""
WITH {_STAGING_CTES}, {_HISTORY_CTES},
erased AS (
    SELECT user_id, CASE WHEN bool_or(action = 'delete') THEN 'delete' ELSE 'anonymise' END AS action
    FROM erasure_requests WHERE user_id NOTNULL AND action IN ('delete', 'anonymise') GROUP BY user_id),
emails AS (SELECT DISTINCT user_id, lower(trim(email, ' ')) AS email_key FROM user_payloads WHERE email_key <> ''),
owned AS (
    SELECT user_id, unnest(['staging_users', 'dim_users']) AS table_name FROM users
    UNION ALL SELECT user_id, unnest(['staging_posts', 'fct_posts']) FROM posts
    UNION ALL SELECT user_id, 'snap_users' FROM versions
    UNION ALL SELECT user_id, 'staging_accounts'
    FROM emails JOIN account_extracts ON email_key = lower(trim(email, ' '))),
listed AS (
    SELECT *, unnest(['staging_users', 'dim_users', 'staging_posts', 'fct_posts', 'snap_users', 'staging_accounts'])
              AS table_name FROM erased)
SELECT user_id, table_name, action, count(owned.user_id) FILTER (action = 'delete') AS rows_deleted,
       count(owned.user_id) FILTER (action = 'anonymise') AS rows_anonymised
FROM listed LEFT JOIN owned USING (user_id, table_name) GROUP BY ALL"""
