SELECT original_title, count(*) AS films,
       list_transform(list_sort(list({'n': film_name IS NULL, 'v': film_name})), lambda s: s.v) AS film_names
FROM trusted_catalog WHERE original_title IS NOT NULL
GROUP BY original_title HAVING count(*) >= 2
