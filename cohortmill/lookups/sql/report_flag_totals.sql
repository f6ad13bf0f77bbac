SELECT *, daily::BIGINT + weekly + monthly AS total FROM report_settings
