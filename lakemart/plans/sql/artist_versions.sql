WITH days AS (
    SELECT artist_name, load_date, artist_sex, birth_year, death_year FROM (
        SELECT artist_name, load_date, artist_sex, birth_year, death_year,
               row_number() OVER (PARTITION BY artist_name, load_date
                                  ORDER BY artist_sex NULLS LAST, birth_year NULLS LAST, death_year NULLS LAST) AS rn
        FROM marked_credits WHERE artist_name IS NOT NULL)
    WHERE rn = 1
), marked AS (
    SELECT *, row_number() OVER w = 1
              OR artist_sex IS DISTINCT FROM lag(artist_sex) OVER w
              OR birth_year IS DISTINCT FROM lag(birth_year) OVER w
              OR death_year IS DISTINCT FROM lag(death_year) OVER w AS starts
    FROM days
    WINDOW w AS (PARTITION BY artist_name ORDER BY load_date)
)
SELECT artist_name, artist_sex, birth_year, death_year, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY artist_name ORDER BY load_date) AS valid_to,
       lead(load_date) OVER (PARTITION BY artist_name ORDER BY load_date) IS NULL AS is_current
FROM marked WHERE starts
