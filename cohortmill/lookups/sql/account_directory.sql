SELECT client_id AS account_id, profits_started AS uses_profits, signed_up_at AS member_since
FROM client_account
