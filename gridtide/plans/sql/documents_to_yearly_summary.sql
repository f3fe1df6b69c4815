-- uses: stream_chunk_ingest
WITH measurements AS (SELECT *, NULL AS observation_timestamp FROM stream_chunk_ingest)
SELECT region, year, number_of_negative_price_events, negative_price_hours,
       median_event_duration_hours, yearly_min_day_ahead_price, avg_event_forecasted_residual_load
FROM ${yearly_negative_price_event_summary}
