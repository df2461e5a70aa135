WITH points AS (
    SELECT genre, film, {mean:rating} AS x, {mean:popularity} AS y FROM subgenre_view GROUP BY genre, film
), moments AS (
    SELECT genre, count(*) AS films, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
           avg(x) AS mx, avg(y) AS my
    FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY genre
)
SELECT g.genre, coalesce(m.films, 0) AS films,
       CASE WHEN m.films >= 2 AND m.vx > 0 THEN m.cxy / m.vx END AS slope,
       CASE WHEN m.films >= 2 AND m.vx > 0 THEN m.my - m.cxy / m.vx * m.mx END AS intercept,
       CASE WHEN m.films >= 2 AND m.vx > 0 AND m.vy > 0 THEN m.cxy * m.cxy / (m.vx * m.vy) END AS r2
FROM (SELECT DISTINCT genre FROM subgenre_view) g LEFT JOIN moments m ON g.genre = m.genre
