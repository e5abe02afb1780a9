-- Engaged minutes of the week of 2026-12-28 against up to four earlier weeks with hits.
WITH h AS (
    SELECT property_name, (CAST(try_strptime(event_date, '%Y%m%d') AS DATE) - CAST(isodow(CAST(try_strptime(event_date, '%Y%m%d') AS DATE)) - 1 AS INTEGER)) AS week_start, event_name, list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
    FROM engagement_events WHERE event_date >= '20261130' AND event_date <= '20270103'
),
w AS (
    SELECT property_name, week_start, CAST(coalesce(sum(ms) FILTER (WHERE event_name = 'user_engagement'), 0) AS HUGEINT) AS ms
    FROM h GROUP BY 1, 2
),
b AS (
    SELECT c.property_name, c.ms, sum(p.ms) AS s, count(p.ms) AS k
    FROM w c LEFT JOIN w p ON p.property_name = c.property_name
         AND p.week_start IN (c.week_start - 7, c.week_start - 14, c.week_start - 21, c.week_start - 28)
    WHERE c.week_start = DATE '2026-12-28'
    GROUP BY 1, 2
),
x AS (
    SELECT property_name, ms, k,
           CASE WHEN k > 0 THEN s ELSE ms END AS bs, CASE WHEN k > 0 THEN k ELSE 1 END AS bk
    FROM b
)
SELECT property_name, CAST((200 * (ms) + (60000)) // (2 * (60000)) AS DOUBLE) / 100 AS engaged_minutes,
       CAST(bs AS DOUBLE) / (bk * 60000) AS baseline_minutes, CAST(k AS BIGINT) AS baseline_weeks,
       CAST(round_even((CASE WHEN (bs) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(ms AS HUGEINT) * (bk) - (bs)) AS HUGEINT) * 1000000000000) // (bs) AS DECIMAL(38,0)) * 0.000000000001) END), 1) AS DOUBLE) AS percent_change,
       CASE WHEN (CASE WHEN (bs) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(ms AS HUGEINT) * (bk) - (bs)) AS HUGEINT) * 1000000000000) // (bs) AS DECIMAL(38,0)) * 0.000000000001) END) > 10 THEN 'high' WHEN (CASE WHEN (bs) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(ms AS HUGEINT) * (bk) - (bs)) AS HUGEINT) * 1000000000000) // (bs) AS DECIMAL(38,0)) * 0.000000000001) END) < -10 THEN 'low' ELSE 'normal' END AS trend
FROM x
