SELECT genres, count(*) AS films
FROM (SELECT film, count(DISTINCT genre) AS genres FROM subgenre_view GROUP BY film)
GROUP BY genres
