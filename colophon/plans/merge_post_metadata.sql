-- The dictionary after applying the change feed, latest change winning.
WITH cand AS (
    SELECT property_name, wp_post_id, post_type, published_at, author_display_name, title, lexeme_count, sentiment, permalink, modified_at, 'upsert' AS op, 0 AS is_update,
           CAST(-9223372036854775808 AS BIGINT) AS uid
    FROM post_metadata
    UNION ALL
    SELECT property_name, wp_post_id, post_type, published_at, author_display_name, title, lexeme_count, sentiment, permalink, modified_at, op, 1 AS is_update, update_id AS uid
    FROM (SELECT DISTINCT * FROM post_updates)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY property_name, wp_post_id ORDER BY modified_at DESC, is_update DESC, uid DESC) AS rn
    FROM cand
)
SELECT property_name, wp_post_id, post_type, published_at, author_display_name, title, lexeme_count, sentiment, permalink, modified_at FROM ranked WHERE rn = 1 AND op <> 'delete'
