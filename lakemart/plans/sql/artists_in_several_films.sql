SELECT artist, count(*) AS films, list_sort(list(film)) AS titles
FROM (SELECT DISTINCT artist, film FROM subgenre_view)
GROUP BY artist HAVING count(*) > 1
