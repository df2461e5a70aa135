SELECT original_title, count(*) AS artists
FROM trusted_credits
WHERE original_title NOT IN (SELECT original_title FROM trusted_catalog WHERE original_title IS NOT NULL)
GROUP BY original_title
