WITH api AS (
    SELECT DISTINCT CAST(g.id AS INTEGER) AS genre_id, g.name AS genre
    FROM (SELECT unnest(from_json(body, '{"genres": [{"id": "INTEGER", "name": "VARCHAR"}]}').genres) AS g
          FROM genre_lists WHERE json_valid(body))
    WHERE g IS NOT NULL
), named AS (
    SELECT genre_id, count(DISTINCT genre) AS api_names FROM api WHERE genre_id IS NOT NULL GROUP BY genre_id
)
SELECT coalesce(l.genre_id, a.genre_id) AS genre_id, l.genre_id IS NOT NULL AS in_lookup,
       a.genre_id IS NOT NULL AS in_api, coalesce(a.api_names, 0) AS api_names
FROM dim_genre l FULL JOIN named a ON l.genre_id = a.genre_id
