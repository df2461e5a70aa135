WITH years AS (
    SELECT w.release_year, count(DISTINCT w.film_name) AS films
    FROM wide w
    WHERE w.film_name IS NOT NULL AND w.release_year IS NOT NULL
      AND w.genre_id IN (SELECT genre_id FROM dim_genre)
    GROUP BY w.release_year
)
SELECT y.release_year, y.films, coalesce(p.films, 0) AS previous_films, y.films - coalesce(p.films, 0) AS change
FROM years y LEFT JOIN years p ON p.release_year = y.release_year - 1
