WITH per_decade AS (
    SELECT decade, count(DISTINCT film) AS films, {mean:rating} AS avg_rating,
           {mean:popularity} AS avg_popularity,
           {key:rating} AS rating_key, {key:popularity} AS popularity_key
    FROM subgenre_view GROUP BY decade
), metrics AS (
    SELECT 'releases' AS metric, decade, CAST(films AS DOUBLE) AS value, CAST(films AS HUGEINT) AS k FROM per_decade
    UNION ALL SELECT 'popularity', decade, avg_popularity, popularity_key FROM per_decade
    UNION ALL SELECT 'rating', decade, avg_rating, rating_key FROM per_decade
)
SELECT metric, decade, value FROM (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY k DESC, decade ASC) AS rn
    FROM metrics WHERE value IS NOT NULL)
WHERE rn = 1
