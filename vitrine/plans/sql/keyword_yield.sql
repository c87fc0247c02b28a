-- links per keyword, split by the review status of the linked profile
SELECT k.id AS keyword_id, k.search_term, k.country,
       count(l.keyword_id) AS links,
       count(*) FILTER (WHERE p.status = 'active') AS active,
       count(*) FILTER (WHERE p.status IN ('flagged_for_removal', 'removed')) AS rejected,
       min(l.created_at) AS first_link_at, max(l.created_at) AS last_link_at
FROM keyword_table k
LEFT JOIN profile_keyword_links l ON l.keyword_id = k.id
LEFT JOIN op_profiles p ON p.id = l.profile_id
GROUP BY k.id, k.search_term, k.country
