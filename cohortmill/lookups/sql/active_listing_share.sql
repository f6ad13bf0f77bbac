SELECT avg(if(is_active, 1, 0)) AS active_share FROM listing
