-- What each version of an article earned while it was in force.
WITH changes AS (
    SELECT property_name, wp_post_id, modified_at, 'upsert' AS op, -1 AS update_id, post_type, author_display_name, title, permalink FROM post_metadata
    UNION ALL
    SELECT DISTINCT property_name, wp_post_id, modified_at, op, update_id, post_type, author_display_name, title, permalink FROM post_updates
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY property_name, wp_post_id, modified_at ORDER BY update_id DESC) AS place FROM changes
),
periods AS (
    SELECT *, modified_at AS valid_from, lead(modified_at) OVER (PARTITION BY property_name, wp_post_id ORDER BY modified_at) AS valid_to
    FROM latest WHERE place = 1
),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY property_name, wp_post_id ORDER BY valid_from) AS version,
           split_part(coalesce(replace(permalink, 'https://https://', 'https://'), ''), '/', 4) AS section
    FROM periods WHERE op <> 'delete'
)
SELECT v.property_name, v.wp_post_id, v.valid_from, v.valid_to, v.title AS article_title, v.author_display_name,
       CASE WHEN v.section = '' THEN 'homepage' ELSE v.section END AS website_category,
       count(*) FILTER (WHERE e.type = 'ad_impression' AND e.revenue > 0) AS paid_impressions,
       CAST(coalesce(sum(CAST(e.revenue AS DECIMAL(28, 12))) FILTER (WHERE e.type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) AS total_revenue,
       count(DISTINCT e.page_view_id) AS pageviews, count(DISTINCT e.session_id) AS sessions
FROM client_events e
JOIN versions v ON v.property_name = e.property_name AND v.wp_post_id = e.wp_post_id
 AND (e."timestamp" >= v.valid_from OR v.version = 1) AND (v.valid_to IS NULL OR e."timestamp" < v.valid_to)
WHERE e.property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f')
  AND e.is_bot = false AND e.wp_post_id <> 0 AND e.url <> ''
  AND v.post_type NOT IN ('page', 'hub-page', 'contest', 'content_module', 'grid')
GROUP BY ALL
