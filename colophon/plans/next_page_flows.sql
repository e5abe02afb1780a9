-- Where readers go from each page of a visit: on to another page, or away (NULL).
WITH pages AS (
    SELECT DISTINCT event_id, property_name, session_id, wp_post_id, "timestamp"
    FROM client_events
    WHERE type = 'page_impression' AND is_bot = false AND session_id IS NOT NULL AND wp_post_id IS NOT NULL
      AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
),
steps AS (
    SELECT property_name, wp_post_id AS from_post_id,
           lead(wp_post_id) OVER (PARTITION BY property_name, session_id ORDER BY "timestamp", event_id) AS to_post_id
    FROM pages
),
flows AS (SELECT property_name, from_post_id, to_post_id, count(*) AS moves FROM steps GROUP BY ALL)
SELECT *, moves / CAST(sum(moves) OVER (PARTITION BY property_name, from_post_id) AS DOUBLE) AS share
FROM flows
