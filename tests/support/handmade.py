"""Sample tables small enough to compute every published metric by hand. Credentials are fake."""

FEB, JAN = "2024-02-01", "2024-01-01"

SAMPLE_TABLES = {
    "auth_token": [
        (10, 1, "a", "NA", True),
        (11, 1, "b", "NA", True),
        (12, 1, "c", "EU", True),
        (20, 2, None, "EU", True),
        (30, 3, "d", "FE", False),
        (40, 4, "e", "XX", True),
        (50, None, "f", "NA", True),
        (60, 6, "g", "NA", None),
        (70, 7, "h", None, False),
    ],
    "plan_subscription": [
        *[(client_id, "Gold") for client_id in (1, 2, 6, 7, 8, 9, None)],
        (1, "Addon"),
        (3, "free_trial"),
        (4, "Plan_Free"),
        (5, None),
    ],
    "client_account": [(client_id, client_id != 2) for client_id in range(1, 9)],
    "monthly_sales": [
        *[(client_id, FEB, 5) for client_id in (3, 4, 5, 6, 8, 9, None)],
        (1, FEB, 100),
        (1, FEB, 50),
        (2, FEB, 10),
        (2, FEB, -30),
        (7, FEB, 0),
        (7, JAN, 99),
    ],
    "report_settings": [(1, 1, 0, 0), (2, 1, 1, 1), (3, 0, None, 0), (6, 0, 0, 0)],
    "listing": [
        (1, 10, "A1", 5, 1, True),
        (2, 11, "A1", 5, None, True),
        (3, 12, "A2", 0, 0, True),
        (4, 20, "A3", 2, -3, True),
        (5, 30, "A4", 4, 0, True),
        (6, 60, "A5", 1, 1, True),
        (7, 60, "A6", None, None, True),
        (8, 10, "A7", 9, 9, False),
        (9, 40, "A8", 9, 9, True),
        (10, 70, "A9", 9, 9, True),
        (11, None, "A0", 9, 9, True),
    ],
    "tracked_product": [(100, 1), (101, 1), (200, 2), (400, 4), (900, None)],
    "tracked_keyword": [
        (100, 7),
        (100, 8),
        (101, 8),
        (101, 9),
        (400, 7),
        (400, None),
        (900, 5),
        (999, 6),
    ],
}
