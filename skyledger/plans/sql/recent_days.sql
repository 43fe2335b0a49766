SELECT * FROM hourly_observations WHERE date >= DATE '2024-01-30' - 7
