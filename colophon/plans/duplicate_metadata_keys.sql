-- Dictionary keys with more than one row.
WITH v AS (SELECT *, count(*) AS n FROM post_metadata GROUP BY ALL)
SELECT property_name, wp_post_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM v GROUP BY property_name, wp_post_id HAVING sum(n) > 1
