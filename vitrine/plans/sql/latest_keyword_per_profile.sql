-- keyword of each profile's newest link (ties to the greatest keyword id)
SELECT l.profile_id, l.keyword_id, l.created_at AS linked_at, k.search_term, k.country
FROM (SELECT *, row_number() OVER (PARTITION BY profile_id
                                   ORDER BY created_at DESC, keyword_id DESC) AS rn
      FROM profile_keyword_links) l
LEFT JOIN keyword_table k ON k.id = l.keyword_id
WHERE l.rn = 1
