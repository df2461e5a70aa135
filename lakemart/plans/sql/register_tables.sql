SELECT 'trusted_credits' AS table_name, count(*) AS row_count FROM trusted_credits
UNION ALL SELECT 'trusted_catalog', count(*) FROM trusted_catalog
UNION ALL SELECT 'dim_genre', count(*) FROM dim_genre
UNION ALL SELECT 'dim_film', count(*) FROM dim_film
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_artist', count(*) FROM dim_artist
UNION ALL SELECT 'fact', count(*) FROM fact
