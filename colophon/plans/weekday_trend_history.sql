-- Each site-day's page views against the same weekday of up to four earlier weeks.
WITH d AS (
    SELECT property_name, CAST(timezone('America/Toronto', session_start) AS DATE) AS day,
           count(*) FILTER (WHERE type = 'page_impression') AS pv, count(DISTINCT session_id) AS s
    FROM client_events
    WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND session_start IS NOT NULL
    GROUP BY 1, 2
),
b AS (
    SELECT c.property_name, c.day, c.pv, sum(p.pv) AS bsum, count(p.pv) AS k
    FROM d c LEFT JOIN d p ON p.property_name = c.property_name
         AND p.day IN (c.day - 7, c.day - 14, c.day - 21, c.day - 28)
    GROUP BY 1, 2, 3
),
x AS (SELECT *, CASE WHEN k > 0 THEN bsum ELSE pv END AS bs, CASE WHEN k > 0 THEN k ELSE 1 END AS bk FROM b)
SELECT property_name, day, CAST(pv AS BIGINT) AS page_views,
       CAST(bs AS DOUBLE) / bk AS baseline_pageviews, CAST(k AS BIGINT) AS baseline_days,
       CAST(round_even((CASE WHEN (bs) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(pv AS HUGEINT) * (bk) - (bs)) AS HUGEINT) * 1000000000000) // (bs) AS DECIMAL(38,0)) * 0.000000000001) END), 1) AS DOUBLE) AS pv_percent_change,
       CASE WHEN (CASE WHEN (bs) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(pv AS HUGEINT) * (bk) - (bs)) AS HUGEINT) * 1000000000000) // (bs) AS DECIMAL(38,0)) * 0.000000000001) END) > 10 THEN 'high' WHEN (CASE WHEN (bs) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(pv AS HUGEINT) * (bk) - (bs)) AS HUGEINT) * 1000000000000) // (bs) AS DECIMAL(38,0)) * 0.000000000001) END) < -10 THEN 'low' ELSE 'normal' END AS pv_trend
FROM x
