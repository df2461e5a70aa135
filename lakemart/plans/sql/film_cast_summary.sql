SELECT p.film, p.genres, c.artists, c.women, c.men, c.avg_age, p.avg_rating, p.avg_popularity
FROM (SELECT film, count(DISTINCT genre) AS genres, {mean:rating} AS avg_rating,
             {mean:popularity} AS avg_popularity
      FROM subgenre_view GROUP BY film) p
JOIN (SELECT film, count(*) AS artists, count(CASE WHEN sex = 'F' THEN 1 END) AS women,
             count(CASE WHEN sex = 'M' THEN 1 END) AS men, {mean:age_at_death} AS avg_age
      FROM (SELECT film, artist, min(age_at_death) AS age_at_death, min(sex) AS sex
            FROM subgenre_view GROUP BY film, artist)
      GROUP BY film) c
  ON p.film = c.film
