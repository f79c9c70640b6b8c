SELECT TIMESTAMP '2024-01-15 12:00:00' AS schedule_time, *
FROM events
WHERE ts >= schedule_time - INTERVAL 6 HOUR AND ts < schedule_time
