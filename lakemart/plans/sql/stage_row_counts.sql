SELECT 'raw_credits' AS stage, count(*) AS rows FROM raw_credits
UNION ALL SELECT 'complete_credits', count(*) FROM complete_credits
UNION ALL SELECT 'trusted_credits', count(*) FROM trusted_credits
UNION ALL SELECT 'raw_catalog', count(*) FROM catalog_records
UNION ALL SELECT 'titled_catalog', count(*) FROM titled_catalog
UNION ALL SELECT 'trusted_catalog', count(*) FROM trusted_catalog
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'exploded', count(*) FROM exploded
UNION ALL SELECT 'wide', count(*) FROM wide
UNION ALL SELECT 'dim_film', count(*) FROM dim_film
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_artist', count(*) FROM dim_artist
UNION ALL SELECT 'fact', count(*) FROM fact
UNION ALL SELECT 'subgenre_view', count(*) FROM subgenre_view
