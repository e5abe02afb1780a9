-- Paid share of ad impressions and realised eCPM per site and UTC day.
WITH a AS (
    SELECT property_name, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           CAST(count(*) FILTER (WHERE type = 'ad_impression') AS BIGINT) AS ad_impressions,
           CAST(count(*) FILTER (WHERE type = 'ad_impression' AND revenue > 0) AS BIGINT) AS paid_impressions,
           CAST(sum(CAST(coalesce(revenue, 0) AS DECIMAL(28, 12))) FILTER (WHERE type = 'ad_impression') AS DOUBLE) AS imp_revenue
    FROM client_events
    WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
    GROUP BY 1, 2
)
SELECT a.property_name, a.day, a.ad_impressions, a.paid_impressions,
       CAST(a.paid_impressions AS DOUBLE) / a.ad_impressions AS fill_rate,
       a.imp_revenue / a.ad_impressions * 1000 AS realized_ecpm,
       coalesce(r.blended_ecpm, 0.0) AS blended_ecpm
FROM a LEFT JOIN rate_card r USING (property_name)
WHERE a.ad_impressions > 0
