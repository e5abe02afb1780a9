-- NULL (or NaN) cells per column of the content ROI table.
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
roi AS (
SELECT a.property_name, a.wp_post_id, a.dt_event,
       m.cleaned_url, coalesce(m.website_category, 'homepage') AS website_category,
       m.published_at AS wp_publish_date, m.author_display_name, m.title AS article_title,
       m.lexeme_count, m.sentiment, m.permalink AS raw_permalink,
       coalesce(r.blended_ecpm, 0.0) AS blended_eCPM,
       a.ad_impressions_with_revenue * coalesce(r.blended_ecpm, 0.0) / 1000 AS total_revenue_blended_ecpm,
       a.total_ad_impressions, a.ad_impressions_with_revenue, a.total_revenue,
       a.total_users, a.total_pageviews, a.total_sessions,
       CASE WHEN a.total_pageviews = 0 THEN NULL ELSE CAST(a.ad_impressions_with_revenue AS DOUBLE) / a.total_pageviews END AS monetizable_imp_per_pv,
       CASE WHEN a.total_sessions = 0 THEN NULL ELSE CAST(a.total_pageviews AS DOUBLE) / a.total_sessions END AS pageviews_per_visit
FROM agg a JOIN allowed m USING (property_name, wp_post_id) LEFT JOIN rate_card r USING (property_name)
),
counts AS (
    SELECT 'property_name' AS column_name, CAST(count(*) FILTER (WHERE "property_name" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'wp_post_id' AS column_name, CAST(count(*) FILTER (WHERE "wp_post_id" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'dt_event' AS column_name, CAST(count(*) FILTER (WHERE "dt_event" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'cleaned_url' AS column_name, CAST(count(*) FILTER (WHERE "cleaned_url" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'website_category' AS column_name, CAST(count(*) FILTER (WHERE "website_category" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'wp_publish_date' AS column_name, CAST(count(*) FILTER (WHERE "wp_publish_date" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'author_display_name' AS column_name, CAST(count(*) FILTER (WHERE "author_display_name" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'article_title' AS column_name, CAST(count(*) FILTER (WHERE "article_title" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'lexeme_count' AS column_name, CAST(count(*) FILTER (WHERE "lexeme_count" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'sentiment' AS column_name, CAST(count(*) FILTER (WHERE "sentiment" IS NULL OR isnan("sentiment")) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'raw_permalink' AS column_name, CAST(count(*) FILTER (WHERE "raw_permalink" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'blended_eCPM' AS column_name, CAST(count(*) FILTER (WHERE "blended_eCPM" IS NULL OR isnan("blended_eCPM")) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'total_revenue_blended_ecpm' AS column_name, CAST(count(*) FILTER (WHERE "total_revenue_blended_ecpm" IS NULL OR isnan("total_revenue_blended_ecpm")) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'total_ad_impressions' AS column_name, CAST(count(*) FILTER (WHERE "total_ad_impressions" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'ad_impressions_with_revenue' AS column_name, CAST(count(*) FILTER (WHERE "ad_impressions_with_revenue" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'total_revenue' AS column_name, CAST(count(*) FILTER (WHERE "total_revenue" IS NULL OR isnan("total_revenue")) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'total_users' AS column_name, CAST(count(*) FILTER (WHERE "total_users" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'total_pageviews' AS column_name, CAST(count(*) FILTER (WHERE "total_pageviews" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'total_sessions' AS column_name, CAST(count(*) FILTER (WHERE "total_sessions" IS NULL) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'monetizable_imp_per_pv' AS column_name, CAST(count(*) FILTER (WHERE "monetizable_imp_per_pv" IS NULL OR isnan("monetizable_imp_per_pv")) AS BIGINT) AS bad_cells FROM roi
    UNION ALL
    SELECT 'pageviews_per_visit' AS column_name, CAST(count(*) FILTER (WHERE "pageviews_per_visit" IS NULL OR isnan("pageviews_per_visit")) AS BIGINT) AS bad_cells FROM roi
)
SELECT column_name, bad_cells, bad_cells = 0 AS passed FROM counts
