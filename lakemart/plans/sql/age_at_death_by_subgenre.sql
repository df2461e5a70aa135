SELECT genre, count(*) AS artists, {mean:age_at_death} AS avg_age, min(age_at_death) AS min_age,
       max(age_at_death) AS max_age
FROM (SELECT genre, artist, min(age_at_death) AS age_at_death FROM subgenre_view GROUP BY genre, artist)
GROUP BY genre
