-- Allow-listed (site, article) pairs seen in the events, whole history.
SELECT DISTINCT property_name, wp_post_id
FROM client_events
WHERE property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f') AND wp_post_id <> 0
