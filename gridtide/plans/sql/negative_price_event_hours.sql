-- uses: hourly_negative_price_features, price_events
SELECT h.*, e.event_id,
       (epoch_ms(h.observation_timestamp) - epoch_ms(e.began)) // 3600000 + 1 AS event_hour_index
FROM hourly_negative_price_features h
ASOF JOIN price_events e ON h.region = e.region AND h.observation_timestamp >= e.began
