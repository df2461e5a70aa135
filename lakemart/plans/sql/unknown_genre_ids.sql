SELECT genre_id, count(*) AS films
FROM (SELECT DISTINCT rid, CAST(genre_id AS INTEGER) AS genre_id
      FROM (SELECT row_number() OVER () AS rid, unnest(genre_ids) AS genre_id FROM trusted_catalog))
WHERE genre_id IS NOT NULL AND genre_id <> 27 AND genre_id NOT IN (SELECT genre_id FROM dim_genre)
GROUP BY genre_id
