SELECT * FROM hourly_observations
UNION ALL
SELECT * FROM {{transform_observations}}
