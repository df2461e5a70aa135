SELECT category, load_date, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS repeated
FROM (SELECT category, load_date, count(*) AS copies
      FROM credit_lines
      GROUP BY title_code, principal_title, original_title, release_year, runtime_minutes, genre_text, rating,
               vote_total, artist_sex, character_name, artist_name, birth_year, death_year, profession,
               known_titles, category, load_date, landed_at)
GROUP BY category, load_date
