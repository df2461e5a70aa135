day AS (
    SELECT max(load_date) AS d FROM credit_lines WHERE category = 'Movies'
),
day_credit_lines AS (
    SELECT * FROM credit_lines WHERE load_date = (SELECT d FROM day)
),
day_catalog_records AS (
    SELECT * FROM catalog_records WHERE load_date = (SELECT d FROM day)
)
