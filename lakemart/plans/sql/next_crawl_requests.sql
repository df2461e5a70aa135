WITH responses AS (
    SELECT seed_ref, page, body,
           status_code = 200 AND json_valid(body) AND coalesce(json_type(body, '$.results'), '') = 'ARRAY' AS usable
    FROM catalog_pages
), requested AS (
    SELECT seed_ref, page, bool_or(usable) AS captured FROM responses GROUP BY seed_ref, page
), sizes AS (
    SELECT seed_ref, max(TRY_CAST(json_extract_string(body, '$.total_pages') AS INTEGER)) AS total_pages
    FROM responses WHERE usable GROUP BY seed_ref
), expected AS (
    SELECT seed_ref, CAST(unnest(range(1, total_pages + 1)) AS INTEGER) AS page FROM sizes WHERE total_pages >= 1
), seen AS (
    SELECT film_ref, genre_ids FROM catalog_records
    UNION ALL
    SELECT r.id, r.genre_ids FROM (
        SELECT unnest(from_json(body, '{"results": [{"id": "BIGINT", "genre_ids": ["INTEGER"]}]}').results) AS r
        FROM responses WHERE usable)
)
SELECT seed_ref, page, 'retry' AS reason FROM requested WHERE NOT captured
UNION ALL
SELECT seed_ref, page, 'missing' FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM requested r WHERE r.seed_ref = e.seed_ref AND r.page = e.page)
UNION ALL
SELECT DISTINCT film_ref, 1, 'new' FROM seen
WHERE list_contains(genre_ids, 27)
  AND film_ref NOT IN (SELECT source_ref FROM catalog_records WHERE source_ref IS NOT NULL)
  AND film_ref NOT IN (SELECT seed_ref FROM catalog_pages)
