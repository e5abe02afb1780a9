-- Daily ROI replay 2026-10-20 .. 2027-01-05: date D holds the events that arrived before min(D + 14 days, 2027-01-05).
WITH ev AS (
    SELECT property_name, wp_post_id, "timestamp", received_at,
           strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS dt_event,
           type, revenue, user_id, page_view_id, session_id
    FROM client_events
    WHERE property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f')
      AND is_bot = false AND wp_post_id <> 0 AND url <> '' AND "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2026-10-06'
),
seen AS (
    SELECT * FROM ev
    WHERE received_at < CAST(least(CAST(timezone('UTC', "timestamp") AS DATE) + 14, DATE '2027-01-05') AS TIMESTAMP) AT TIME ZONE 'UTC'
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
           CAST(count(*) FILTER (WHERE type = 'ad_impression') AS BIGINT) AS total_ad_impressions, CAST(count(*) FILTER (WHERE type = 'ad_impression' AND revenue > 0) AS BIGINT) AS ad_impressions_with_revenue, CAST(coalesce(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) AS total_revenue,
           CAST(count(DISTINCT user_id) AS BIGINT) AS total_users,
           CAST(count(DISTINCT page_view_id) AS BIGINT) AS total_pageviews,
           CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions
    FROM seen GROUP BY property_name, wp_post_id, dt_event
)
SELECT a.property_name, a.wp_post_id, a.dt_event,
       coalesce(r.blended_ecpm, 0.0) AS blended_eCPM,
       a.ad_impressions_with_revenue * coalesce(r.blended_ecpm, 0.0) / 1000 AS total_revenue_blended_ecpm,
       a.total_ad_impressions, a.ad_impressions_with_revenue, a.total_revenue,
       a.total_users, a.total_pageviews, a.total_sessions,
       CASE WHEN a.total_pageviews = 0 THEN NULL ELSE CAST(a.ad_impressions_with_revenue AS DOUBLE) / a.total_pageviews END AS monetizable_imp_per_pv,
       CASE WHEN a.total_sessions = 0 THEN NULL ELSE CAST(a.total_pageviews AS DOUBLE) / a.total_sessions END AS pageviews_per_visit,
       m.website_category, m.title AS article_title
FROM agg a JOIN allowed m USING (property_name, wp_post_id)
LEFT JOIN rate_card r USING (property_name)
