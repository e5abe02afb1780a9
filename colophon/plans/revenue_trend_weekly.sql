-- Weekly ad revenue (UTC weeks) of allowed articles against up to four earlier weeks.
WITH ev AS (
    SELECT e.property_name, (CAST(timezone('UTC', e."timestamp") AS DATE) - CAST(isodow(CAST(timezone('UTC', e."timestamp") AS DATE)) - 1 AS INTEGER)) AS week_start, e.type, e.revenue
    FROM client_events e
    JOIN post_metadata m ON m.property_name = e.property_name AND m.wp_post_id = e.wp_post_id
    WHERE e.property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f') AND e.is_bot = false AND e.wp_post_id <> 0 AND e.url <> ''
      AND m.post_type IS NOT NULL AND m.post_type NOT IN ('page', 'hub-page', 'contest', 'content_module', 'grid')
),
w AS (
    SELECT property_name, week_start,
           count(*) FILTER (WHERE type = 'ad_impression' AND revenue > 0) AS paid,
           coalesce(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS rev
    FROM ev GROUP BY 1, 2
),
b AS (
    SELECT c.property_name, c.week_start, c.paid, c.rev, sum(p.rev) AS bsum, count(p.rev) AS k
    FROM w c LEFT JOIN w p ON p.property_name = c.property_name
         AND p.week_start IN (c.week_start - 7, c.week_start - 14, c.week_start - 21, c.week_start - 28)
    GROUP BY 1, 2, 3, 4
),
x AS (
    SELECT *, CASE WHEN k > 0 THEN bsum ELSE rev END AS bs, CASE WHEN k > 0 THEN k ELSE 1 END AS bk,
           CAST(rev * 1000000000000 AS HUGEINT) AS ri,
           CAST((CASE WHEN k > 0 THEN bsum ELSE rev END) * 1000000000000 AS HUGEINT) AS bi
    FROM b
)
SELECT property_name, week_start, CAST(paid AS BIGINT) AS paid_impressions, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(bs AS DOUBLE) / bk AS baseline_revenue, CAST(k AS BIGINT) AS baseline_weeks,
       CAST(round_even((CASE WHEN (bi) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(ri AS HUGEINT) * (bk) - (bi)) AS HUGEINT) * 1000000000000) // (bi) AS DECIMAL(38,0)) * 0.000000000001) END), 1) AS DOUBLE) AS percent_change,
       CASE WHEN (CASE WHEN (bi) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(ri AS HUGEINT) * (bk) - (bi)) AS HUGEINT) * 1000000000000) // (bi) AS DECIMAL(38,0)) * 0.000000000001) END) > 10 THEN 'high' WHEN (CASE WHEN (bi) = 0 THEN CAST(0 AS DECIMAL(38,12)) ELSE (CAST((CAST(100 * (CAST(ri AS HUGEINT) * (bk) - (bi)) AS HUGEINT) * 1000000000000) // (bi) AS DECIMAL(38,0)) * 0.000000000001) END) < -10 THEN 'low' ELSE 'normal' END AS trend
FROM x
