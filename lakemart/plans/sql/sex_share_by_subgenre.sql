SELECT c.genre, c.sex, c.artists, c.artists / t.genre_artists AS share
FROM (SELECT genre, sex, count(DISTINCT artist) AS artists FROM subgenre_view GROUP BY genre, sex) c
JOIN (SELECT genre, count(DISTINCT artist) AS genre_artists FROM subgenre_view GROUP BY genre) t
  ON c.genre = t.genre
