SELECT c.decade, c.genre, c.films, c.films / d.decade_films AS share
FROM (SELECT decade, genre, count(DISTINCT film) AS films FROM subgenre_view GROUP BY decade, genre) c
JOIN (SELECT decade, count(DISTINCT film) AS decade_films FROM subgenre_view GROUP BY decade) d
  ON c.decade = d.decade
