SELECT client_id, signed_up_at,
       timezone('America/Los_Angeles', timezone('UTC', signed_up_at)) AS local_at
FROM client_account
