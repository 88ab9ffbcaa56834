-- Every rating with its quarantine reason, null when usable.
SELECT r.user_id, r.venue_id, r.rating, r.rated_at,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN r.rating < 1 OR r.rating > 5 THEN 'out_of_range'
            WHEN v.venue_id IS NULL THEN 'unknown_venue' END AS reason
FROM ratings r LEFT JOIN venues v ON v.venue_id = r.venue_id
