-- profiles awaiting review or flagged for removal, with their latest scrape
SELECT p.id, p.username, p.status, p.notes, d.followers_count, d.created_at AS last_scraped_at,
       'https://www.picshelf.example/' || p.username AS profile_url, k.search_term
FROM op_profiles p
LEFT JOIN (SELECT DISTINCT ON (profile_id) * FROM op_profile_details
           ORDER BY profile_id, created_at DESC, id DESC) d ON d.profile_id = p.id
LEFT JOIN (SELECT DISTINCT ON (profile_id) * FROM profile_keyword_links
           ORDER BY profile_id, created_at DESC, keyword_id DESC) l ON l.profile_id = p.id
LEFT JOIN keyword_table k ON k.id = l.keyword_id
WHERE p.status IN ('pending_review', 'flagged_for_removal')
ORDER BY p.id
