WITH RECURSIVE page_results AS (
    SELECT unnest(from_json(body, '{"results": [{"id": "BIGINT", "genre_ids": ["INTEGER"]}]}').results) AS r
    FROM catalog_pages WHERE status_code = 200 AND json_valid(body)
), occurrences AS (
    SELECT film_ref, genre_ids FROM catalog_records WHERE film_ref IS NOT NULL
    UNION ALL
    SELECT r.id, r.genre_ids FROM page_results WHERE r.id IS NOT NULL
), requested AS (
    SELECT source_ref AS film_ref FROM catalog_records WHERE source_ref IS NOT NULL
    UNION SELECT seed_ref FROM catalog_pages WHERE seed_ref IS NOT NULL
)
SELECT film_ref, count(*) AS times_seen
FROM occurrences
GROUP BY film_ref
HAVING bool_or(coalesce(list_contains(genre_ids, 27), false))
   AND film_ref NOT IN (SELECT film_ref FROM requested)
