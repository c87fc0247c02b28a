-- status values outside the four allowed ones, stored and sent in edits
WITH v AS (
  SELECT 'op_profiles' AS source, status AS value FROM op_profiles
  UNION ALL
  SELECT 'api_requests', json_extract_string(body, '$.status') FROM api_requests
  WHERE method = 'PATCH' AND json_extract_string(body, '$.status') IS NOT NULL)
SELECT source, value, count(*) AS rows FROM v
WHERE value IS NULL OR value NOT IN ('active', 'pending_review', 'flagged_for_removal', 'removed')
GROUP BY source, value
