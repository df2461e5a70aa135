SELECT film, avg_rating, avg_popularity
FROM film_means
ORDER BY rating_key DESC NULLS LAST, popularity_key DESC NULLS LAST, film ASC
LIMIT 5
