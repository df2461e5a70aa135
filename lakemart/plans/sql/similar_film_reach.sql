WITH RECURSIVE edges AS (
    SELECT DISTINCT source_ref AS src, film_ref AS dst FROM catalog_records
    WHERE source_ref IS NOT NULL AND film_ref IS NOT NULL AND source_ref <> film_ref
), reach(film_ref, hops) AS (
    SELECT CAST(1 AS BIGINT), 0
    UNION
    SELECT e.dst, r.hops + 1 FROM reach r JOIN edges e ON r.film_ref = e.src
    WHERE r.hops < (SELECT count(*) FROM edges)
)
SELECT film_ref, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY film_ref
