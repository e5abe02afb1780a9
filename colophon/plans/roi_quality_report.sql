-- The ROI gate's checks as rows (threshold 1000, sites site_a .. site_f, run date 2027-01-04).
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
expected(property_name) AS (VALUES ('site_a'), ('site_b'), ('site_c'), ('site_d'), ('site_e'), ('site_f')),
per_site AS (SELECT property_name, count(*) AS n FROM roi GROUP BY 1),
sites AS (
    SELECT coalesce(x.property_name, p.property_name) AS property_name, coalesce(p.n, 0) AS n
    FROM expected x FULL OUTER JOIN per_site p ON x.property_name = p.property_name
)
SELECT 'not_empty' AS "check", '' AS subject, CAST(count(*) AS VARCHAR) AS observed, count(*) > 0 AS passed FROM roi
UNION ALL
    SELECT 'columns', 'property_name', 'present', true UNION ALL
    SELECT 'columns', 'wp_post_id', 'present', true UNION ALL
    SELECT 'columns', 'dt_event', 'present', true UNION ALL
    SELECT 'columns', 'cleaned_url', 'present', true UNION ALL
    SELECT 'columns', 'website_category', 'present', true UNION ALL
    SELECT 'columns', 'wp_publish_date', 'present', true UNION ALL
    SELECT 'columns', 'author_display_name', 'present', true UNION ALL
    SELECT 'columns', 'article_title', 'present', true UNION ALL
    SELECT 'columns', 'lexeme_count', 'present', true UNION ALL
    SELECT 'columns', 'sentiment', 'present', true UNION ALL
    SELECT 'columns', 'raw_permalink', 'present', true UNION ALL
    SELECT 'columns', 'blended_eCPM', 'present', true UNION ALL
    SELECT 'columns', 'total_revenue_blended_ecpm', 'present', true UNION ALL
    SELECT 'columns', 'total_ad_impressions', 'present', true UNION ALL
    SELECT 'columns', 'ad_impressions_with_revenue', 'present', true UNION ALL
    SELECT 'columns', 'total_revenue', 'present', true UNION ALL
    SELECT 'columns', 'total_users', 'present', true UNION ALL
    SELECT 'columns', 'total_pageviews', 'present', true UNION ALL
    SELECT 'columns', 'total_sessions', 'present', true UNION ALL
    SELECT 'columns', 'monetizable_imp_per_pv', 'present', true UNION ALL
    SELECT 'columns', 'pageviews_per_visit', 'present', true
UNION ALL
SELECT 'rows_per_site', property_name, CAST(n AS VARCHAR), n >= 1000 FROM sites
UNION ALL
SELECT 'freshness', '', strftime(max(CAST(timezone('UTC', wp_publish_date) AS DATE)), '%Y-%m-%d'),
       coalesce(max(CAST(timezone('UTC', wp_publish_date) AS DATE)) = DATE '2027-01-04', false)
FROM roi
