SELECT * FROM hourly_observations
