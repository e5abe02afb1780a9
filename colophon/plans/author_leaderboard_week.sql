-- Bylines ranked by human page impressions per site in the week of Monday 2026-12-28.
WITH wk AS (
    SELECT property_name, wp_post_id FROM client_events
    WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND type = 'page_impression' AND wp_post_id <> 0
      AND "timestamp" >= TIMESTAMPTZ '2026-12-28 00:00:00-05' AND "timestamp" < TIMESTAMPTZ '2027-01-04 00:00:00-05'
),
per_author AS (
    SELECT w.property_name, m.author_display_name, CAST(count(*) AS BIGINT) AS page_views,
           CAST(count(DISTINCT w.wp_post_id) AS BIGINT) AS posts
    FROM wk w JOIN post_metadata m USING (property_name, wp_post_id)
    WHERE m.author_display_name IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY property_name ORDER BY page_views DESC, author_display_name) AS INTEGER) AS rank
    FROM per_author
)
SELECT property_name, rank, author_display_name, page_views, posts FROM ranked WHERE rank <= 10
