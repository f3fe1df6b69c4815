-- uses: checked_documents
SELECT fetch_id, source_system, source_series_id, series_name, region, resolution, unit,
       chunk_timestamp_ms, epoch_ms(chunk_timestamp_ms) AS chunk_timestamp,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       format('https://feeds.example/{0}/{1}/{2}/{1}_{2}_{3}_{4}.json', source_system,
              source_series_id, region, resolution, chunk_timestamp_ms) AS source_url,
       body AS raw_payload
FROM checked_documents JOIN series_catalog USING (source_series_id)
WHERE reason IS NULL OR reason = 'missing_series'
