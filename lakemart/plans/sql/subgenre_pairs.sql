WITH fg AS (SELECT DISTINCT film, genre FROM subgenre_view)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS films
FROM fg a JOIN fg b ON a.film = b.film AND a.genre < b.genre
GROUP BY a.genre, b.genre
