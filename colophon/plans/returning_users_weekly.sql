-- New and returning human visitors per site and Toronto Monday-to-Sunday week.
WITH uw AS (
    SELECT DISTINCT property_name, user_id, (CAST(timezone('America/Toronto', "timestamp") AS DATE) - CAST(isodow(CAST(timezone('America/Toronto', "timestamp") AS DATE)) - 1 AS INTEGER)) AS week_start
    FROM client_events
    WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND user_id IS NOT NULL
),
flagged AS (
    SELECT *, week_start > min(week_start) OVER (PARTITION BY property_name, user_id) AS is_returning
    FROM uw
)
SELECT property_name, week_start, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE is_returning) AS BIGINT) AS returning_users,
       CAST(count(*) - count(*) FILTER (WHERE is_returning) AS BIGINT) AS new_users
FROM flagged
GROUP BY 1, 2
