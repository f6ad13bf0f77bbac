SELECT listing_id, token_id, asin, concat_ws(',',
           if(token_id IS NULL, 'no_token', NULL),
           if(token_id IS NOT NULL AND known IS NULL, 'unknown_token', NULL),
           if(regexp_full_match(asin, '[A-Z0-9]{10}'), NULL, 'bad_asin'),
           if((product_cost IS NULL) <> (shipping_cost IS NULL), 'half_cost', NULL),
           if(product_cost < 0 OR shipping_cost < 0, 'negative_cost', NULL),
           if(is_active IS NULL, 'no_state', NULL),
           if(count(listing_id) OVER (PARTITION BY listing_id) > 1, 'repeated_id', NULL)
       ) AS reasons
FROM listing LEFT JOIN (SELECT DISTINCT token_id, true AS known FROM auth_token) USING (token_id)
QUALIFY reasons <> ''
