-- The distinct app events with their time in microseconds.
SELECT DISTINCT *, epoch_us(event_timestamp) AS us, make_timestamp(epoch_us(event_timestamp)) AS ts
FROM app_events
