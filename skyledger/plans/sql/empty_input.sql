SELECT run_id, cities_requested, fetched_rows, outcome, exit_code FROM {{run_counts}} WHERE transformed_rows = 0
