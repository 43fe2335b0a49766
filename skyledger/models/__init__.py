"""Models trained on deduplicated observations (one row per city-hour). Fitting and scoring both run on Spark."""
