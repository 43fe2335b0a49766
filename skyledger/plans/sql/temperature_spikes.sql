WITH series AS {{shared/hours}}
SELECT h.city, h.timestamp, h.temperature_c, b.temperature_c AS before_c, a.temperature_c AS after_c,
    round(CASE WHEN h.temperature_c > before_c AND h.temperature_c > after_c
               THEN h.temperature_c - greatest(before_c, after_c)
               WHEN h.temperature_c < before_c AND h.temperature_c < after_c
               THEN h.temperature_c - least(before_c, after_c) END, 6) AS spike_c
FROM series h
JOIN series b ON b.city = h.city AND b.timestamp = h.timestamp - INTERVAL 1 HOUR
JOIN series a ON a.city = h.city AND a.timestamp = h.timestamp + INTERVAL 1 HOUR
WHERE abs(spike_c) > 10
