SELECT * EXCLUDE (received_at) FROM {{shared/endings}}
