-- Check-in events that arrived more than one day after they happened.
SELECT DISTINCT checkin_id, business_id, checkin_ts, ingest_ts,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(checkin_ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM checkins WHERE epoch_us(ingest_ts) - epoch_us(checkin_ts) > 86400000000
