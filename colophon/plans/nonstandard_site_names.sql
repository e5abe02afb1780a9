-- Stored site names equal to a known site only after trimming white space and lower-casing.
SELECT property_name, lower(regexp_replace(property_name, '^\s+|\s+$', '', 'g')) AS canonical, CAST(count(*) AS BIGINT) AS rows
FROM client_events
WHERE property_name NOT IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
  AND lower(regexp_replace(property_name, '^\s+|\s+$', '', 'g')) IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
GROUP BY 1, 2
