-- Ad revenue per thousand human page impressions per site and UTC day.
WITH a AS (
    SELECT property_name, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           CAST(count(*) FILTER (WHERE type = 'page_impression') AS BIGINT) AS page_views,
           CAST(coalesce(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) AS ad_revenue
    FROM client_events
    WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
    GROUP BY 1, 2
)
SELECT property_name, day, page_views, ad_revenue,
       CASE WHEN page_views = 0 THEN NULL ELSE ad_revenue * 1000 / CAST(page_views AS DOUBLE) END AS page_rpm
FROM a
