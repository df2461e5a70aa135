WITH codes AS (
    SELECT DISTINCT title_code, original_title,
           TRY_CAST(regexp_extract(release_year, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS year
    FROM marked_credits WHERE title_code IS NOT NULL
), films AS (
    SELECT DISTINCT film_ref, original_title,
           year(TRY_CAST(regexp_extract(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) AS year
    FROM catalog_records
), pairs AS (
    SELECT DISTINCT title_code, film_ref FROM codes JOIN films USING (original_title, year)
)
SELECT title_code, film_ref,
       count(*) OVER (PARTITION BY title_code) = 1 AND count(*) OVER (PARTITION BY film_ref) = 1 AS one_to_one
FROM pairs
