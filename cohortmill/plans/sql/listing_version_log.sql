SELECT * FROM listing
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at), changed_at AS updated_at FROM listing_change
