-- Cleaned permalink and website category of every dictionary row.
WITH meta AS (
    SELECT property_name, wp_post_id, post_type,
           replace(permalink, 'https://https://', 'https://') AS cleaned_url,
           CASE WHEN split_part(coalesce(replace(permalink, 'https://https://', 'https://'), ''), '/', 4) = '' THEN 'homepage'
                ELSE split_part(coalesce(replace(permalink, 'https://https://', 'https://'), ''), '/', 4) END AS website_category,
           published_at, author_display_name, title, lexeme_count, sentiment, permalink
    FROM post_metadata
)
SELECT property_name, wp_post_id, cleaned_url, website_category FROM meta
