SELECT client_id, daily::BIGINT + weekly + monthly IS DISTINCT FROM 0 AS notification_on
FROM report_settings
