SELECT client_id, signed_up_at FROM client_account WHERE profits_started IS TRUE
