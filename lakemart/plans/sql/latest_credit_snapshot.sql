SELECT title_code, principal_title, original_title, release_year, runtime_minutes, genre_text, rating,
       vote_total, artist_sex, character_name, artist_name, birth_year, death_year, profession,
       known_titles, c.category, c.load_date
FROM credit_lines c
JOIN (SELECT category, max(load_date) AS load_date FROM credit_lines GROUP BY category) m
  ON c.category = m.category AND c.load_date = m.load_date
