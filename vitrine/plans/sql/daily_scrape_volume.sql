-- landed scrapes per UTC day
WITH r AS (SELECT DISTINCT ON (id) * FROM profile_raw)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS scrapes, count(DISTINCT profile_id) AS profiles,
       count(*) FILTER (WHERE json_extract(data, '$.username') IS NULL
                           OR json_type(json_extract(data, '$.username')) = 'NULL') AS errors,
       max(id) AS max_id
FROM r GROUP BY 1
