WITH catalog_titles AS (
    SELECT DISTINCT original_title FROM trusted_catalog WHERE original_title IS NOT NULL
), catalog_forms AS (
    SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(original_title)), '\s+', ' ', 'g')) AS form
    FROM catalog_titles
), flags AS (
    SELECT c.original_title,
           c.original_title IN (SELECT original_title FROM catalog_titles) AS exact_match,
           trim(regexp_replace(lower(nfc_normalize(c.original_title)), '\s+', ' ', 'g'))
               IN (SELECT form FROM catalog_forms) AS normalized_match
    FROM trusted_credits c
)
SELECT exact_match, normalized_match, count(*) AS credits FROM flags GROUP BY exact_match, normalized_match
