-- Negative-revenue ad events per stored site name and UTC day, bots included.
SELECT property_name, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(count(*) FILTER (WHERE revenue < 0) AS BIGINT) AS events,
       CAST(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE revenue < 0) AS DOUBLE) AS total_adjustment,
       CAST(sum(CAST(coalesce(revenue, 0) AS DECIMAL(28, 12))) AS DOUBLE) AS ad_revenue
FROM client_events
WHERE type IN ('ad_impression', 'ad_click')
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE revenue < 0) > 0
