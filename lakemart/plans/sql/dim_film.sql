SELECT film_id, film_name, original_title FROM dim_film
