SELECT 'daily_summary' AS report, count(*) AS row_count, NULL::bigint AS rows_covered FROM {{daily_summary}}
UNION ALL SELECT 'hottest_hours', count(*), NULL FROM {{hottest_hours}}
UNION ALL SELECT 'heat_distribution', count(*), coalesce(sum(hour_count), 0)::bigint FROM {{heat_distribution}}
UNION ALL SELECT 'hourly_profile', count(*), NULL FROM {{hourly_profile}}
UNION ALL SELECT 'rainfall_ranking', count(*), coalesce(sum(total_hours), 0)::bigint FROM {{rainfall_ranking}}
UNION ALL SELECT 'condition_frequency', count(*), coalesce(sum(hours), 0)::bigint FROM {{condition_frequency}}
UNION ALL SELECT 'duplicate_keys', count(*), coalesce(sum(row_count), 0)::bigint FROM {{duplicate_keys}}
