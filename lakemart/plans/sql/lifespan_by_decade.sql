SELECT decade, count(*) AS artists, {mean:age_at_death} AS avg_age
FROM (SELECT decade, artist, min(age_at_death) AS age_at_death FROM subgenre_view GROUP BY decade, artist)
GROUP BY decade
