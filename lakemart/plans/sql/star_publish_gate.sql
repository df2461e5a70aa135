WITH horror AS (
    SELECT f.film_id, coalesce(list_contains(c.genre_ids, 27), false) AS holds
    FROM dim_film f JOIN trusted_catalog c ON f.film_name IS NOT DISTINCT FROM c.film_name
), casts AS (
    SELECT artist_name, count(DISTINCT film_name) + CAST(bool_or(film_name IS NULL) AS INTEGER) AS films
    FROM wide GROUP BY artist_name
)
SELECT 'horror' AS rule, count(*) AS checked, count(*) FILTER (NOT holds) AS violations FROM horror
UNION ALL
SELECT 'deceased', count(*), count(*) FILTER (death_year IS NULL) FROM dim_artist
UNION ALL
SELECT 'one_film', count(*), count(*) FILTER (films > 1) FROM casts
UNION ALL
SELECT 'keys', count(*), count(*) FILTER (
    film_id IS NULL OR artist_id IS NULL OR date_id IS NULL OR genre_id NOT IN (SELECT genre_id FROM dim_genre))
FROM fact
