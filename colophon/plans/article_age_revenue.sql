-- Revenue and page views per site and article age in whole UTC days.
WITH ev AS (
    SELECT property_name, wp_post_id, "timestamp", received_at,
           strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS dt_event,
           type, revenue, user_id, page_view_id, session_id
    FROM client_events
    WHERE property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f')
      AND is_bot = false AND wp_post_id <> 0 AND url <> '' AND "timestamp" IS NOT NULL
      AND "timestamp" >= TIMESTAMPTZ '2026-12-22 00:00:00+00'
),
meta AS (
    SELECT property_name, wp_post_id, post_type,
           replace(permalink, 'https://https://', 'https://') AS cleaned_url,
           CASE WHEN split_part(coalesce(replace(permalink, 'https://https://', 'https://'), ''), '/', 4) = '' THEN 'homepage'
                ELSE split_part(coalesce(replace(permalink, 'https://https://', 'https://'), ''), '/', 4) END AS website_category,
           published_at, author_display_name, title, lexeme_count, sentiment, permalink
    FROM post_metadata
),
allowed AS (
    SELECT * FROM meta WHERE post_type IS NOT NULL AND post_type NOT IN ('page', 'hub-page', 'contest', 'content_module', 'grid')
)
SELECT e.property_name,
       CAST(CAST(timezone('UTC', e."timestamp") AS DATE) - CAST(timezone('UTC', m.published_at) AS DATE) AS INTEGER) AS age_days,
       CAST(count(DISTINCT e.wp_post_id) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE type = 'ad_impression' AND revenue > 0) AS BIGINT) AS paid_impressions, CAST(coalesce(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) AS total_revenue,
       CAST(count(DISTINCT page_view_id) AS BIGINT) AS pageviews
FROM ev e JOIN allowed m USING (property_name, wp_post_id)
GROUP BY 1, 2
