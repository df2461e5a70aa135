SELECT x.fact_id, f.film_name, a.artist_name, x.popularity, x.rating, d.release_year, g.genre
FROM fact x
JOIN dim_film f ON x.film_id = f.film_id
JOIN dim_artist a ON x.artist_id = a.artist_id
JOIN dim_date d ON x.date_id = d.date_id
JOIN dim_genre g ON x.genre_id = g.genre_id
