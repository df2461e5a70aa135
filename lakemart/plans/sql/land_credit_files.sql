SELECT title_code, principal_title, original_title, release_year, runtime_minutes, genre_text, rating,
       vote_total, artist_sex, character_name, artist_name, birth_year, death_year, profession,
       known_titles, category, CAST(year(load_date) AS INTEGER) AS year, CAST(month(load_date) AS INTEGER) AS month,
       CAST(day(load_date) AS INTEGER) AS day
FROM credit_lines
