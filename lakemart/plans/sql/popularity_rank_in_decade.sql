SELECT decade, film, avg_popularity,
       CAST(rank() OVER (PARTITION BY decade ORDER BY popularity_key DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT decade, film, {mean:popularity} AS avg_popularity, {key:popularity} AS popularity_key FROM subgenre_view GROUP BY decade, film)
