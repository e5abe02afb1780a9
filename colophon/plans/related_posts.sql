-- For each article the ten others of its site that share most of its readers.
WITH readers AS (
    SELECT DISTINCT e.property_name, e.wp_post_id, e.user_id
    FROM client_events e
    JOIN post_metadata m ON m.property_name = e.property_name AND m.wp_post_id = e.wp_post_id
    WHERE e.type = 'page_impression' AND e.is_bot = false AND e.user_id IS NOT NULL
      AND e.property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
      AND m.post_type NOT IN ('page', 'hub-page', 'contest', 'content_module', 'grid')
),
sizes AS (SELECT property_name, wp_post_id, count(*) AS n FROM readers GROUP BY ALL),
pairs AS (
    SELECT a.property_name, a.wp_post_id, b.wp_post_id AS related_post_id, count(*) AS shared_readers
    FROM readers a
    JOIN readers b ON a.property_name = b.property_name AND a.user_id = b.user_id AND a.wp_post_id <> b.wp_post_id
    GROUP BY ALL
    HAVING count(*) >= 2
),
scored AS (
    SELECT p.*, p.shared_readers / CAST(a.n + b.n - p.shared_readers AS DOUBLE) AS similarity
    FROM pairs p
    JOIN sizes a ON a.property_name = p.property_name AND a.wp_post_id = p.wp_post_id
    JOIN sizes b ON b.property_name = p.property_name AND b.wp_post_id = p.related_post_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY property_name, wp_post_id ORDER BY similarity DESC, shared_readers DESC, related_post_id) AS rank
    FROM scored
)
SELECT r.property_name, r.wp_post_id, r.rank, r.related_post_id, m.title AS related_title, r.shared_readers, r.similarity
FROM ranked r
JOIN post_metadata m ON m.property_name = r.property_name AND m.wp_post_id = r.related_post_id
WHERE r.rank <= 10
