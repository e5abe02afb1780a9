-- Parameter keys occurring more than once within one hit, per site, shard and key.
WITH hits AS (SELECT row_number() OVER () AS hit, property_name, event_date, event_params FROM engagement_events),
keys AS (SELECT hit, property_name, event_date, unnest(event_params).key AS key FROM hits),
per_hit AS (SELECT hit, property_name, event_date, key, count(*) AS n FROM keys GROUP BY ALL HAVING count(*) >= 2)
SELECT property_name, event_date, key, CAST(count(*) AS BIGINT) AS hits, CAST(max(n) AS BIGINT) AS max_occurrences
FROM per_hit GROUP BY 1, 2, 3
