SELECT genre, CAST(floor(rating) AS INTEGER) AS bucket, count(*) AS rows, count(DISTINCT film) AS films
FROM subgenre_view GROUP BY genre, CAST(floor(rating) AS INTEGER)
