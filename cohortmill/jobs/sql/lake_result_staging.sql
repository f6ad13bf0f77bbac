SELECT product_id, asin, coalesce(phrase_ids, []) AS phrase_ids, coalesce(phrases, []) AS phrases,
       first_added_at, last_added_at, product_rows, coalesce(keyword_rows, 0) AS keyword_rows
FROM (
    SELECT product_id, min(asin) AS asin, count(*) AS product_rows
    FROM tracked_product WHERE product_id IS NOT NULL GROUP BY product_id
)
LEFT JOIN (
    SELECT product_id, list_sort(list_distinct(list(phrase_id))) AS phrase_ids,
           min(added_at) AS first_added_at, max(added_at) AS last_added_at, count(*) AS keyword_rows
    FROM tracked_keyword GROUP BY product_id
) USING (product_id)
LEFT JOIN (
    SELECT product_id, list_sort(list_distinct(list(phrase))) AS phrases
    FROM tracked_keyword JOIN search_phrase USING (phrase_id) GROUP BY product_id
) USING (product_id)
