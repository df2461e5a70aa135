WITH parsed AS (
    SELECT seed_ref, fetched_at,
           from_json(body, '{"results": [{"id": "BIGINT", "title": "VARCHAR", "original_title": "VARCHAR",
                              "genre_ids": ["INTEGER"], "vote_count": "INTEGER", "popularity": "DOUBLE",
                              "vote_average": "DOUBLE", "release_date": "VARCHAR",
                              "original_language": "VARCHAR", "overview": "VARCHAR"}]}').results AS results
    FROM catalog_pages WHERE status_code = 200 AND json_valid(body)
), elements AS (
    SELECT seed_ref, fetched_at, unnest(results) AS r FROM parsed
)
SELECT r.id AS film_ref, r.title AS film_name, r.original_title, r.genre_ids, r.vote_count, r.popularity,
       r.vote_average, r.release_date, r.original_language, r.overview, seed_ref,
       CAST(year(fetched_at) AS INTEGER) AS year, CAST(month(fetched_at) AS INTEGER) AS month,
       CAST(day(fetched_at) AS INTEGER) AS day
FROM elements
WHERE list_contains(r.genre_ids, 27)
