-- Ten highest-earning articles per site and day of the content ROI table.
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
),
agg AS (
    SELECT property_name, wp_post_id, dt_event,
           CAST(count(*) FILTER (WHERE type = 'ad_impression') AS BIGINT) AS total_ad_impressions,
           CAST(count(*) FILTER (WHERE type = 'ad_impression' AND revenue > 0) AS BIGINT) AS ad_impressions_with_revenue,
           CAST(coalesce(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) AS total_revenue,
           CAST(count(DISTINCT user_id) AS BIGINT) AS total_users,
           CAST(count(DISTINCT page_view_id) AS BIGINT) AS total_pageviews,
           CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions
    FROM ev
    GROUP BY property_name, wp_post_id, dt_event
),
ranked AS (
    SELECT a.property_name, a.dt_event,
           CAST(row_number() OVER (PARTITION BY a.property_name, a.dt_event ORDER BY a.total_revenue DESC, a.wp_post_id) AS INTEGER) AS rank,
           a.wp_post_id, m.title AS article_title, a.total_revenue, a.total_pageviews
    FROM agg a JOIN allowed m USING (property_name, wp_post_id)
)
SELECT * FROM ranked WHERE rank <= 10
