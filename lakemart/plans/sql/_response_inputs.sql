page_results AS (
    SELECT seed_ref, fetched_at, unnest(from_json(body, '{"results": [{"id": "BIGINT", "title": "VARCHAR",
        "original_title": "VARCHAR", "genre_ids": ["INTEGER"], "vote_count": "INTEGER", "popularity": "DOUBLE",
        "vote_average": "DOUBLE", "release_date": "VARCHAR", "original_language": "VARCHAR", "overview": "VARCHAR"}]}').results) AS r
    FROM catalog_pages WHERE status_code = 200 AND json_valid(body)
),
page_catalog_records AS (
    SELECT r.id AS film_ref, r.title AS film_name, r.original_title, r.genre_ids, r.vote_count, r.popularity,
           r.vote_average, r.release_date, r.original_language, r.overview, seed_ref AS source_ref,
           CAST(fetched_at AS DATE) AS load_date, fetched_at
    FROM page_results WHERE list_contains(r.genre_ids, 27)
)
