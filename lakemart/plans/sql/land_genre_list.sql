SELECT DISTINCT CAST(g.id AS INTEGER) AS genre_id, g.name AS genre
FROM (SELECT unnest(from_json(body, '{"genres": [{"id": "INTEGER", "name": "VARCHAR"}]}').genres) AS g
      FROM genre_lists WHERE json_valid(body))
WHERE g IS NOT NULL
