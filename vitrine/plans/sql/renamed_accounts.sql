-- scrapes whose returned username differs from the requested handle
WITH r AS (
  SELECT id, profile_id,
         nullif(regexp_extract(json_extract_string(data, '$.inputUrl'),
                               '^(?:[A-Za-z]+:)?(?://[^/?#]*)?/?([^/?#]*)', 1), '') AS requested,
         json_extract_string(data, '$.username') AS returned
  FROM (SELECT DISTINCT ON (id) * FROM profile_raw))
SELECT id AS raw_profile_id, profile_id, requested, returned, lower(requested) = lower(returned) AS case_only
FROM r WHERE requested IS NOT NULL AND returned IS NOT NULL AND requested <> returned
