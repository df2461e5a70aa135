SELECT decade, {mean:rating} AS avg_rating, {mean:popularity} AS avg_popularity FROM subgenre_view GROUP BY decade
