-- Human events and ad revenue by arrival lag in UTC days, with the cumulative revenue share.
WITH e AS (
    SELECT property_name, type, revenue,
           CAST(lag AS INTEGER) AS lag_days
    FROM (
        SELECT *, CAST(timezone('UTC', received_at) AS DATE) - CAST(timezone('UTC', "timestamp") AS DATE) AS lag
        FROM client_events
        WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
    )
),
a AS (
    SELECT property_name, lag_days, CAST(count(*) AS BIGINT) AS events,
           coalesce(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS rev
    FROM e GROUP BY 1, 2
)
SELECT property_name, lag_days, events, CAST(rev AS DOUBLE) AS ad_revenue,
       CASE WHEN sum(rev) OVER (PARTITION BY property_name) = 0 THEN NULL
            ELSE CAST(sum(rev) OVER (PARTITION BY property_name ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                 / CAST(sum(rev) OVER (PARTITION BY property_name) AS DOUBLE) END AS revenue_share_by_lag
FROM a
