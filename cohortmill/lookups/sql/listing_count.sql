SELECT count(*) AS listings FROM listing
