SELECT title_code, principal_title, original_title, release_year, runtime_minutes, genre_text, rating,
       vote_total, artist_sex, character_name, artist_name, birth_year, death_year, profession,
       known_titles, load_date, reason
FROM (
    SELECT *,
        CASE
            WHEN title_code IS NULL OR principal_title IS NULL OR original_title IS NULL
              OR release_year IS NULL OR runtime_minutes IS NULL OR genre_text IS NULL OR rating IS NULL
              OR vote_total IS NULL OR artist_sex IS NULL OR character_name IS NULL OR artist_name IS NULL
              OR birth_year IS NULL OR death_year IS NULL OR profession IS NULL OR known_titles IS NULL
              OR category IS NULL OR load_date IS NULL OR landed_at IS NULL
              OR '\N' IN (title_code, principal_title, original_title, release_year, runtime_minutes,
                          genre_text, rating, vote_total, artist_sex, character_name, artist_name,
                          birth_year, death_year, profession, known_titles, category)
                THEN 'missing'
            WHEN NOT regexp_matches(release_year, '^\s*([+-]?[0-9]+)\s*$')
              OR NOT regexp_matches(birth_year, '^\s*([+-]?[0-9]+)\s*$')
              OR NOT regexp_matches(death_year, '^\s*([+-]?[0-9]+)\s*$')
              OR NOT regexp_matches(rating, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$')
                THEN 'bad_number'
        END AS reason
    FROM credit_lines WHERE category = 'Movies')
WHERE reason IS NOT NULL
