-- Every version of each article's metadata, in force until the next change of the article.
WITH changes AS (
    SELECT property_name, wp_post_id, modified_at, 'upsert' AS op, -1 AS update_id, post_type, published_at, author_display_name, title, lexeme_count, sentiment, permalink
    FROM post_metadata
    UNION ALL
    SELECT DISTINCT property_name, wp_post_id, modified_at, op, update_id, post_type, published_at, author_display_name, title, lexeme_count, sentiment, permalink
    FROM post_updates
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY property_name, wp_post_id, modified_at ORDER BY update_id DESC) AS place
    FROM changes
),
periods AS (
    SELECT *, lead(modified_at) OVER (PARTITION BY property_name, wp_post_id ORDER BY modified_at) AS valid_to
    FROM latest WHERE place = 1
)
SELECT property_name, wp_post_id, modified_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       post_type, published_at, author_display_name, title, lexeme_count, sentiment, permalink
FROM periods WHERE op <> 'delete'
