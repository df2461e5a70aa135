SELECT fact_id, film_id, artist_id, date_id, genre_id, rating, popularity, vote_count FROM fact
