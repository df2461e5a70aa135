SELECT film_ref, film_name, original_title, load_date, fetched_at, 'no_letter' AS reason
FROM catalog_records WHERE original_title IS NULL OR NOT regexp_matches(original_title, '[A-Za-z]')
UNION ALL
SELECT film_ref, film_name, original_title, load_date, fetched_at, 'duplicate_name' AS reason
FROM ranked_catalog WHERE rn > 1
