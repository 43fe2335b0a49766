SELECT * FROM {{transform_observations}}
