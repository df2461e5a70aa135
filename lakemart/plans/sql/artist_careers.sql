WITH rows AS (
    SELECT artist_name, title_code, category,
           TRY_CAST(regexp_extract(release_year, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS release_year,
           TRY_CAST(regexp_extract(birth_year, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS birth_year,
           TRY_CAST(regexp_extract(death_year, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS death_year
    FROM credit_lines
    WHERE artist_name <> '\N' AND title_code <> '\N'
)
SELECT artist_name, birth_year,
       count(DISTINCT title_code) FILTER (category = 'Movies') AS movies,
       count(DISTINCT title_code) FILTER (category = 'Series') AS series,
       min(release_year) AS first_year, max(release_year) AS last_year,
       count(DISTINCT title_code) FILTER (release_year > death_year) AS posthumous
FROM rows GROUP BY artist_name, birth_year
