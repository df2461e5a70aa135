SELECT fact_id, genre_id,
       CASE WHEN film_id IS NULL THEN 'no_film'
            WHEN artist_id IS NULL THEN 'no_artist'
            WHEN date_id IS NULL THEN 'no_date'
            ELSE 'unknown_genre' END AS reason
FROM fact
WHERE film_id IS NULL OR artist_id IS NULL OR date_id IS NULL
   OR genre_id NOT IN (SELECT genre_id FROM dim_genre)
