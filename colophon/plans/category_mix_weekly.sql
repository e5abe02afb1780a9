-- Share of each website category in a site's weekly human page impressions.
WITH pv AS (
    SELECT e.property_name, (CAST(timezone('America/Toronto', e."timestamp") AS DATE) - CAST(isodow(CAST(timezone('America/Toronto', e."timestamp") AS DATE)) - 1 AS INTEGER)) AS week_start,
           CASE WHEN e.wp_post_id IS NULL OR e.wp_post_id = 0 OR m.property_name IS NULL THEN 'homepage'
                WHEN split_part(coalesce(replace(m.permalink, 'https://https://', 'https://'), ''), '/', 4) = '' THEN 'homepage'
                ELSE split_part(coalesce(replace(m.permalink, 'https://https://', 'https://'), ''), '/', 4) END AS category
    FROM client_events e LEFT JOIN post_metadata m ON e.property_name = m.property_name AND e.wp_post_id = m.wp_post_id
    WHERE e.is_bot = false AND e.property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND e.type = 'page_impression'
),
mix AS (SELECT property_name, week_start, category, CAST(count(*) AS BIGINT) AS page_views FROM pv GROUP BY 1, 2, 3)
SELECT property_name, week_start, category, page_views,
       CAST(page_views AS DOUBLE) / sum(page_views) OVER (PARTITION BY property_name, week_start) AS share
FROM mix
