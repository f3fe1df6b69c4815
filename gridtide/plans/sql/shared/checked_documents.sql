SELECT DISTINCT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'fetch_failed'
            WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN NOT json_exists(try_cast(body AS JSON), '$.series') THEN 'missing_series'
       END AS reason
FROM chunk_documents
