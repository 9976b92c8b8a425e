-- Finalised .csv objects under data/ in the landing bucket, one row per message.
SELECT event_id, ANY_VALUE(name) AS name, ANY_VALUE(generation) AS generation,
       ANY_VALUE(event_ts) AS event_ts
FROM arrival_events
WHERE event_type = 'OBJECT_FINALIZE'
  AND bucket = 'landing-a1'
  AND starts_with(name, 'data/')
  AND suffix(name, '.csv')
GROUP BY event_id
