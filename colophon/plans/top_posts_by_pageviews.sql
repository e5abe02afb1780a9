-- Ten most-viewed articles per site in the week of Monday 2026-12-28 (Toronto dates).
WITH wk AS (
    SELECT property_name, wp_post_id FROM client_events
    WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND type = 'page_impression' AND wp_post_id <> 0
      AND "timestamp" >= TIMESTAMPTZ '2026-12-28 00:00:00-05' AND "timestamp" < TIMESTAMPTZ '2027-01-04 00:00:00-05'
),
counts AS (SELECT property_name, wp_post_id, CAST(count(*) AS BIGINT) AS page_views FROM wk GROUP BY 1, 2),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY property_name ORDER BY page_views DESC, wp_post_id) AS INTEGER) AS rank
    FROM counts
)
SELECT r.property_name, r.rank, r.wp_post_id, r.page_views, m.title
FROM ranked r LEFT JOIN post_metadata m USING (property_name, wp_post_id)
WHERE r.rank <= 10
