SELECT artist_name, count(*) AS pairs, sum(rows) AS rows
FROM (SELECT artist_name, birth_year, death_year, count(*) AS rows
      FROM complete_credits GROUP BY artist_name, birth_year, death_year)
GROUP BY artist_name HAVING count(*) > 1
