-- Content ROI per site, article and UTC day over the 14 days before 2027-01-05 00:00 UTC.
WITH ev AS (
    SELECT property_name, wp_post_id,
           strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS dt_event,
           type, revenue, user_id, page_view_id, session_id
    FROM client_events
    WHERE property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f')
      AND is_bot = false AND wp_post_id <> 0 AND url <> ''
      AND "timestamp" >= TIMESTAMPTZ '2026-12-22 00:00:00+00'
),
meta AS (
    SELECT property_name, wp_post_id,
           replace(permalink, 'https://https://', 'https://') AS cleaned_url,
           published_at, author_display_name, title, lexeme_count, sentiment, permalink
    FROM post_metadata
    WHERE post_type IS NOT NULL
      AND post_type NOT IN ('page', 'hub-page', 'contest', 'content_module', 'grid')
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
)
SELECT a.property_name, a.wp_post_id, a.dt_event,
       m.cleaned_url,
       CASE WHEN split_part(coalesce(m.cleaned_url, ''), '/', 4) = '' THEN 'homepage'
            ELSE split_part(coalesce(m.cleaned_url, ''), '/', 4) END AS website_category,
       m.published_at AS wp_publish_date,
       m.author_display_name,
       m.title AS article_title,
       m.lexeme_count,
       m.sentiment,
       m.permalink AS raw_permalink,
       coalesce(r.blended_ecpm, 0.0) AS blended_eCPM,
       a.ad_impressions_with_revenue * coalesce(r.blended_ecpm, 0.0) / 1000 AS total_revenue_blended_ecpm,
       a.total_ad_impressions,
       a.ad_impressions_with_revenue,
       a.total_revenue,
       a.total_users,
       a.total_pageviews,
       a.total_sessions,
       CASE WHEN a.total_pageviews = 0 THEN NULL
            ELSE CAST(a.ad_impressions_with_revenue AS DOUBLE) / a.total_pageviews END AS monetizable_imp_per_pv,
       CASE WHEN a.total_sessions = 0 THEN NULL
            ELSE CAST(a.total_pageviews AS DOUBLE) / a.total_sessions END AS pageviews_per_visit
FROM agg a
JOIN meta m USING (property_name, wp_post_id)
LEFT JOIN rate_card r USING (property_name)
ORDER BY a.dt_event DESC, a.property_name, a.wp_post_id
