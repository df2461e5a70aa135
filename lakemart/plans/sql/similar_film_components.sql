WITH RECURSIVE edges AS (
    SELECT DISTINCT source_ref AS src, film_ref AS dst FROM catalog_records
    WHERE source_ref IS NOT NULL AND film_ref IS NOT NULL AND source_ref <> film_ref
    UNION
    SELECT DISTINCT film_ref, source_ref FROM catalog_records
    WHERE source_ref IS NOT NULL AND film_ref IS NOT NULL AND source_ref <> film_ref
), nodes AS (
    SELECT source_ref AS id FROM catalog_records WHERE source_ref IS NOT NULL
    UNION SELECT film_ref FROM catalog_records WHERE film_ref IS NOT NULL
), walk(id, comp) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT e.dst, w.comp FROM walk w JOIN edges e ON w.id = e.src
)
SELECT id AS film_ref, min(comp) AS component FROM walk GROUP BY id
