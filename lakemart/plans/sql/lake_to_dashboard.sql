WITH decades AS (
    SELECT decade, count(DISTINCT film) AS films, {mean:rating} AS avg_rating, {mean:popularity} AS avg_popularity
    FROM subgenre_view GROUP BY decade
), chosen AS (
    SELECT * FROM subgenre_view WHERE decade = (SELECT decade FROM decades ORDER BY films DESC, decade LIMIT 1)
), films AS (
    SELECT film, {mean:rating} AS avg_rating, {mean:popularity} AS avg_popularity,
           {key:rating} AS rating_key, {key:popularity} AS popularity_key, list_sort(list(DISTINCT genre)) AS genres
    FROM chosen GROUP BY film
    ORDER BY rating_key DESC NULLS LAST, popularity_key DESC NULLS LAST, film LIMIT 5
)
SELECT 'decade' AS chart, CAST(decade AS VARCHAR) AS item, films, avg_rating, avg_popularity, NULL::VARCHAR[] AS genres FROM decades
UNION ALL
SELECT 'subgenre', genre, count(DISTINCT film), {mean:rating}, {mean:popularity}, NULL FROM chosen GROUP BY genre
UNION ALL
SELECT 'film', film, 1, avg_rating, avg_popularity, genres FROM films
