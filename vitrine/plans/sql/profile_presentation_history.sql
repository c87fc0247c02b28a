-- runs of equal values per profile and attribute, as gaps between row numbers
WITH v AS (SELECT profile_id, created_at, id, unnest([
             {'attribute': 'full_name', 'value': full_name}, {'attribute': 'biography', 'value': biography},
             {'attribute': 'external_url', 'value': external_url}], recursive := true)
           FROM op_profile_details),
s AS (SELECT *, row_number() OVER w AS n,
             (row_number() OVER w = 1 OR lag(value) OVER w IS DISTINCT FROM value)::INT AS starts
      FROM v WINDOW w AS (PARTITION BY profile_id, attribute ORDER BY created_at, id)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY profile_id, attribute ORDER BY n) AS period FROM s),
p AS (SELECT profile_id, attribute, period, arg_min(id, n) AS first_detail_id, any_value(value) AS value,
             arg_min(created_at, n) AS valid_from, count(*) AS scrapes
      FROM g GROUP BY ALL)
SELECT profile_id, attribute, first_detail_id, value, valid_from,
       lead(valid_from) OVER (PARTITION BY profile_id, attribute ORDER BY period) AS valid_to, scrapes
FROM p
