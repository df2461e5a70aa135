WITH cells AS (
    SELECT 'release_year' AS column_name, release_year AS v, '^\s*([+-]?[0-9]+)\s*$' AS p FROM credit_lines
    UNION ALL SELECT 'runtime_minutes', runtime_minutes, '^\s*([+-]?[0-9]+)\s*$' FROM credit_lines
    UNION ALL SELECT 'rating', rating, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$' FROM credit_lines
    UNION ALL SELECT 'vote_total', vote_total, '^\s*([+-]?[0-9]+)\s*$' FROM credit_lines
    UNION ALL SELECT 'birth_year', birth_year, '^\s*([+-]?[0-9]+)\s*$' FROM credit_lines
    UNION ALL SELECT 'death_year', death_year, '^\s*([+-]?[0-9]+)\s*$' FROM credit_lines
), bad AS (
    SELECT column_name, CASE WHEN v IS NOT NULL AND v <> '\N' AND NOT regexp_matches(v, p) THEN v END AS bad
    FROM cells
)
SELECT column_name, count(bad) AS bad_rows, count(DISTINCT bad) AS distinct_values FROM bad GROUP BY column_name
