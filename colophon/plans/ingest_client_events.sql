-- Landed events: good rows of known sites and event types, one per event id, with the UTC event date.
SELECT DISTINCT "event_id", "timestamp", received_at, property_name, wp_post_id, type, revenue, user_id, page_view_id, session_id, session_start, is_bot, url, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM client_events
WHERE property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND type IN ('page_impression', 'ad_impression', 'ad_click', 'other')
