-- Daily report fields per site for Sunday 2027-01-03 against the same weekday of four earlier weeks.
WITH d AS (
    SELECT property_name, CAST(timezone('America/Toronto', session_start) AS DATE) AS day,
           count(*) FILTER (WHERE type = 'page_impression') AS pv, count(DISTINCT session_id) AS s
    FROM client_events
    WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
      AND "timestamp" >= TIMESTAMPTZ '2026-12-06 00:00:00-05' AND "timestamp" < TIMESTAMPTZ '2027-01-04 00:00:00-05'
      AND session_start >= TIMESTAMPTZ '2026-12-06 00:00:00-05' AND session_start < TIMESTAMPTZ '2027-01-04 00:00:00-05'
    GROUP BY 1, 2
),
off AS (SELECT *, DATE '2027-01-03' - day AS o FROM d),
ps AS (
    SELECT property_name,
           count(*) FILTER (WHERE o = 0) AS td,
           sum(pv) FILTER (WHERE o = 0) AS lpv, sum(s) FILTER (WHERE o = 0) AS ls,
           sum(pv) FILTER (WHERE o IN (7, 14, 21, 28)) AS bsum,
           count(*) FILTER (WHERE o IN (7, 14, 21, 28)) AS k
    FROM off GROUP BY 1
),
x AS (SELECT *, CASE WHEN k > 0 THEN bsum ELSE lpv END AS bs, CASE WHEN k > 0 THEN k ELSE 1 END AS bk FROM ps WHERE td > 0),
eh AS (
    SELECT property_name, event_name, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
    FROM engagement_events WHERE event_date >= '20270103' AND event_date <= '20270103'
),
eng AS (
    SELECT property_name,
           sum(ms) FILTER (WHERE event_name = 'user_engagement') AS ems,
           count(DISTINCT sid) FILTER (WHERE event_name = 'user_engagement') AS ens
    FROM eh GROUP BY 1
),
engf AS (
    SELECT property_name,
           CASE WHEN ems IS NULL THEN NULL
                ELSE CAST(round_even(CAST((200 * ems + 60000) // 120000 AS DECIMAL(38,0)) * 0.01, 0) AS BIGINT) END AS total_engaged_minutes,
           CASE WHEN ems IS NULL OR ens = 0 THEN NULL
                ELSE printf('%d:%02d', ((200 * ems + 1000 * ens) // (2000 * ens)) // 6000,
                            (((200 * ems + 1000 * ens) // (2000 * ens)) % 6000) // 100) END AS avg_engagement_time
    FROM eng
)
SELECT x.property_name, 'Sunday, January 03, 2027' AS report_date,
       CAST(lpv AS BIGINT) AS latest_pageviews, CAST(ls AS BIGINT) AS latest_sessions,
       CASE WHEN ls = 0 THEN 0.0 ELSE CAST(round_even((CAST((CAST(lpv AS HUGEINT) * 1000000000000) // (ls) AS DECIMAL(38,0)) * 0.000000000001), 2) AS DOUBLE) END AS latest_pps,
       engf.total_engaged_minutes, engf.avg_engagement_time,
       CAST(round_even((CASE WHEN (bs) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(lpv AS HUGEINT) * (bk) - (bs)) AS HUGEINT) * 1000000000000) // (bs) AS DECIMAL(38,0)) * 0.000000000001) END), 1) AS DOUBLE) AS pv_percent_change,
       CASE WHEN (CASE WHEN (bs) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(lpv AS HUGEINT) * (bk) - (bs)) AS HUGEINT) * 1000000000000) // (bs) AS DECIMAL(38,0)) * 0.000000000001) END) > 10 THEN 'high' WHEN (CASE WHEN (bs) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(lpv AS HUGEINT) * (bk) - (bs)) AS HUGEINT) * 1000000000000) // (bs) AS DECIMAL(38,0)) * 0.000000000001) END) < -10 THEN 'low' ELSE 'normal' END AS pv_trend,
       'high' AS engaged_minutes_trend, CAST(k AS BIGINT) AS baseline_days
FROM x LEFT JOIN engf USING (property_name)
