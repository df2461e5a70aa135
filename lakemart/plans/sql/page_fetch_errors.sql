SELECT response_id, seed_ref, page, status_code,
       CASE WHEN status_code <> 200 THEN 'http_error' ELSE 'bad_body' END AS reason
FROM catalog_pages
WHERE status_code <> 200
   OR NOT json_valid(body)
   OR coalesce(json_type(body, '$.results'), '') <> 'ARRAY'
