-- Whole-history ROI measures per article.
WITH ev AS (
    SELECT property_name, wp_post_id, "timestamp", received_at,
           strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS dt_event,
           type, revenue, user_id, page_view_id, session_id
    FROM client_events
    WHERE property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f')
      AND is_bot = false AND wp_post_id <> 0 AND url <> '' AND "timestamp" IS NOT NULL
      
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
    SELECT e.property_name, e.wp_post_id,
           min(CAST(timezone('UTC', e."timestamp") AS DATE)) AS first_day,
           max(CAST(timezone('UTC', e."timestamp") AS DATE)) AS last_day,
           CAST(count(DISTINCT CAST(timezone('UTC', e."timestamp") AS DATE)) AS BIGINT) AS active_days,
           CAST(count(*) FILTER (WHERE type = 'ad_impression') AS BIGINT) AS ad_impressions, CAST(count(*) FILTER (WHERE type = 'ad_impression' AND revenue > 0) AS BIGINT) AS paid_impressions, CAST(coalesce(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) AS total_revenue,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           CAST(count(DISTINCT page_view_id) AS BIGINT) AS pageviews,
           CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
    FROM ev e JOIN allowed USING (property_name, wp_post_id)
    GROUP BY e.property_name, e.wp_post_id
)
SELECT a.property_name, a.wp_post_id, a.first_day, a.last_day, a.active_days, a.ad_impressions,
       a.paid_impressions, a.total_revenue, a.paid_impressions * coalesce(r.blended_ecpm, 0.0) / 1000 AS blended_revenue,
       a.users, a.pageviews, a.sessions
FROM agg a LEFT JOIN rate_card r USING (property_name)
