SELECT artist_id, artist_name, sex, birth_year, death_year FROM dim_artist
