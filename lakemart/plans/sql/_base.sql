raw_credits AS (
    SELECT * FROM credit_lines WHERE category = 'Movies'
),
marked_credits AS (
    SELECT nullif(title_code, '\N') AS title_code, nullif(principal_title, '\N') AS principal_title,
           nullif(original_title, '\N') AS original_title, nullif(release_year, '\N') AS release_year,
           nullif(runtime_minutes, '\N') AS runtime_minutes, nullif(genre_text, '\N') AS genre_text,
           nullif(rating, '\N') AS rating, nullif(vote_total, '\N') AS vote_total,
           nullif(artist_sex, '\N') AS artist_sex, nullif(character_name, '\N') AS character_name,
           nullif(artist_name, '\N') AS artist_name, nullif(birth_year, '\N') AS birth_year,
           nullif(death_year, '\N') AS death_year, nullif(profession, '\N') AS profession,
           nullif(known_titles, '\N') AS known_titles, nullif(category, '\N') AS category,
           load_date, landed_at
    FROM raw_credits
),
complete_credits AS (
    SELECT * FROM marked_credits
    WHERE title_code IS NOT NULL AND principal_title IS NOT NULL AND original_title IS NOT NULL
      AND release_year IS NOT NULL AND runtime_minutes IS NOT NULL AND genre_text IS NOT NULL
      AND rating IS NOT NULL AND vote_total IS NOT NULL AND artist_sex IS NOT NULL
      AND character_name IS NOT NULL AND artist_name IS NOT NULL AND birth_year IS NOT NULL
      AND death_year IS NOT NULL AND profession IS NOT NULL AND known_titles IS NOT NULL
      AND category IS NOT NULL AND load_date IS NOT NULL AND landed_at IS NOT NULL
),
surviving_credits AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_name
                                     ORDER BY original_title, release_year, rating, artist_sex,
                                              birth_year, death_year) AS rn
        FROM complete_credits)
    WHERE rn = 1
),
trusted_credits AS (
    SELECT original_title,
           TRY_CAST(regexp_extract(release_year, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS release_year,
           TRY_CAST(regexp_extract(rating, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS rating,
           CASE artist_sex WHEN 'actor' THEN 'M' WHEN 'actress' THEN 'F' ELSE artist_sex END AS sex,
           artist_name,
           TRY_CAST(regexp_extract(birth_year, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS birth_year,
           TRY_CAST(regexp_extract(death_year, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS death_year
    FROM surviving_credits
),
titled_catalog AS (
    SELECT * FROM catalog_records WHERE regexp_matches(original_title, '[A-Za-z]')
),
ranked_catalog AS (
    SELECT *, row_number() OVER (
        PARTITION BY film_name
        ORDER BY original_title NULLS LAST, vote_count NULLS LAST, popularity NULLS LAST,
                 genre_ids IS NULL, list_transform(genre_ids, lambda e: {'n': e IS NULL, 'v': e}),
                 film_ref NULLS LAST, vote_average NULLS LAST, release_date NULLS LAST,
                 original_language NULLS LAST, overview NULLS LAST, source_ref NULLS LAST,
                 load_date NULLS LAST, fetched_at NULLS LAST) AS rn
    FROM titled_catalog
),
trusted_catalog AS (
    SELECT film_name, original_title, genre_ids, vote_count, popularity FROM ranked_catalog WHERE rn = 1
),
joined AS (
    SELECT g.film_name, c.original_title, c.release_year, c.rating, c.sex, c.artist_name, c.birth_year,
           c.death_year, g.genre_ids, g.vote_count, g.popularity
    FROM trusted_credits c JOIN trusted_catalog g ON c.original_title = g.original_title
),
exploded AS (
    SELECT film_name, original_title, release_year, rating, sex, artist_name, birth_year, death_year,
           vote_count, popularity, unnest(genre_ids) AS genre_id
    FROM joined
),
wide AS (
    SELECT film_name, original_title, release_year, rating, sex, artist_name, birth_year, death_year,
           CAST(genre_id AS INTEGER) AS genre_id, vote_count,
           CAST(floor(release_year / 10) AS INTEGER) AS decade_index, popularity
    FROM exploded WHERE genre_id <> 27
),
dim_genre AS (
    SELECT CAST(genre_id AS INTEGER) AS genre_id, genre FROM (VALUES {genre_values}) AS t(genre_id, genre)
),
subgenre_view AS (
    SELECT w.film_name AS film,
           CASE WHEN g.genre = 'Thriller' THEN 'Suspense' ELSE g.genre END AS genre,
           CAST(w.decade_index * 10 AS INTEGER) AS decade, w.rating, w.popularity,
           w.artist_name AS artist, w.sex, CAST(w.death_year - w.birth_year AS INTEGER) AS age_at_death
    FROM wide w JOIN dim_genre g ON w.genre_id = g.genre_id
    WHERE w.film_name IS NOT NULL AND w.release_year IS NOT NULL
),
dim_film AS (
    SELECT row_number() OVER (ORDER BY film_name NULLS LAST) AS film_id, film_name, original_title
    FROM (SELECT film_name, min(original_title) AS original_title FROM wide GROUP BY film_name)
),
dim_date AS (
    SELECT row_number() OVER (ORDER BY release_year NULLS LAST) AS date_id, release_year,
           CAST(floor(release_year / 10) AS INTEGER) AS decade_index
    FROM (SELECT DISTINCT release_year FROM wide)
),
dim_artist AS (
    SELECT row_number() OVER (ORDER BY artist_name NULLS LAST) AS artist_id, artist_name, sex,
           birth_year, death_year
    FROM (SELECT artist_name, min(sex) AS sex, min(birth_year) AS birth_year, min(death_year) AS death_year
          FROM wide GROUP BY artist_name)
),
fact AS (
    SELECT row_number() OVER (ORDER BY f.film_id NULLS LAST, a.artist_id NULLS LAST, d.date_id NULLS LAST,
                                       w.genre_id NULLS LAST, w.rating NULLS LAST, w.popularity NULLS LAST,
                                       w.vote_count NULLS LAST) AS fact_id,
           f.film_id, a.artist_id, d.date_id, w.genre_id, w.rating, w.popularity, w.vote_count
    FROM wide w
    LEFT JOIN dim_film f ON w.film_name = f.film_name
    LEFT JOIN dim_artist a ON w.artist_name = a.artist_name
    LEFT JOIN dim_date d ON w.release_year = d.release_year
),
film_means AS (
    SELECT film, {mean:rating} AS avg_rating, {mean:popularity} AS avg_popularity,
           {key:rating} AS rating_key, {key:popularity} AS popularity_key
    FROM subgenre_view GROUP BY film
)
