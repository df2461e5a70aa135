SELECT DISTINCT v.film, v.genre
FROM subgenre_view v
JOIN (SELECT film FROM film_means
      ORDER BY rating_key DESC NULLS LAST, popularity_key DESC NULLS LAST, film ASC LIMIT 5) t
  ON v.film = t.film
