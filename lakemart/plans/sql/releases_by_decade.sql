SELECT decade, count(DISTINCT film) AS films FROM subgenre_view GROUP BY decade
