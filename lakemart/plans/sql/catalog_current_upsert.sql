SELECT film_ref, film_name, original_title, genre_ids, vote_count, popularity, vote_average, release_date,
       original_language, overview, source_ref, load_date, fetched_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY film_ref
        ORDER BY fetched_at DESC NULLS LAST, load_date DESC NULLS LAST, film_name NULLS LAST,
                 original_title NULLS LAST, genre_ids IS NULL,
                 list_transform(genre_ids, lambda e: {'n': e IS NULL, 'v': e}),
                 vote_count NULLS LAST, popularity NULLS LAST, vote_average NULLS LAST, release_date NULLS LAST,
                 original_language NULLS LAST, overview NULLS LAST, source_ref NULLS LAST) AS rn
    FROM catalog_records)
WHERE rn = 1
