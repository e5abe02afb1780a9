-- ROI rows of 2026-12-22 to 2026-12-28 whose figures differ between the publishes of 2026-12-29 and 2027-01-05.
WITH ev AS (
    SELECT e.*, strftime(timezone('UTC', e."timestamp"), '%Y-%m-%d') AS dt_event
    FROM client_events e
    JOIN post_metadata m ON m.property_name = e.property_name AND m.wp_post_id = e.wp_post_id
    WHERE e.property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f')
      AND e.is_bot = false AND e.wp_post_id <> 0 AND e.url <> ''
      AND m.post_type NOT IN ('page', 'hub-page', 'contest', 'content_module', 'grid')
      AND e."timestamp" >= TIMESTAMPTZ '2026-12-22 00:00:00+00' AND e."timestamp" < TIMESTAMPTZ '2026-12-29 00:00:00+00'
),
publishes AS (SELECT unnest([TIMESTAMPTZ '2026-12-29 00:00:00+00', TIMESTAMPTZ '2027-01-05 00:00:00+00']) AS as_of),
roi AS (
    SELECT p.as_of, property_name, wp_post_id, dt_event,
           count(*) FILTER (WHERE type = 'ad_impression') AS ads,
           count(*) FILTER (WHERE type = 'ad_impression' AND revenue > 0) AS paid,
           CAST(coalesce(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) AS revenue,
           count(DISTINCT user_id) AS users, count(DISTINCT page_view_id) AS pageviews, count(DISTINCT session_id) AS sessions
    FROM ev JOIN publishes p ON ev.received_at < p.as_of
    GROUP BY ALL
),
earlier AS (SELECT * FROM roi WHERE as_of = TIMESTAMPTZ '2026-12-29 00:00:00+00'),
later AS (SELECT * FROM roi WHERE as_of = TIMESTAMPTZ '2027-01-05 00:00:00+00')
SELECT property_name, wp_post_id, dt_event,
       CASE WHEN e.as_of IS NULL THEN 'added' WHEN l.as_of IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.revenue AS earlier_revenue, l.revenue AS later_revenue,
       e.paid AS earlier_paid_impressions, l.paid AS later_paid_impressions,
       e.pageviews AS earlier_pageviews, l.pageviews AS later_pageviews
FROM earlier e FULL JOIN later l USING (property_name, wp_post_id, dt_event)
WHERE e.as_of IS NULL OR l.as_of IS NULL OR abs(e.revenue - l.revenue) >= 0.0000001
   OR (e.ads, e.paid, e.users, e.pageviews, e.sessions) IS DISTINCT FROM (l.ads, l.paid, l.users, l.pageviews, l.sessions)
