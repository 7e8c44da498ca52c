-- uses: booked
SELECT transaction_id, t.metric_name, make_timestamp(epoch_us(recorded_at)) AS recorded_at, value AS metric_value,
       value - previous_value AS metric_change
FROM (FROM booked, (SELECT DISTINCT metric_name FROM market_data)) t
ASOF JOIN (FROM market_data QUALIFY record_id = max(record_id) OVER (PARTITION BY metric_name, recorded_at)) m
    ON m.metric_name = t.metric_name AND transaction_date >= m.recorded_at
