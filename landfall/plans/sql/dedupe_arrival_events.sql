-- One row per message with its deliveries and publication delay in seconds.
SELECT event_id,
       ANY_VALUE(event_type) AS event_type,
       ANY_VALUE(bucket) AS bucket,
       ANY_VALUE(name) AS name,
       ANY_VALUE(generation) AS generation,
       ANY_VALUE(object_ts) AS object_ts,
       ANY_VALUE(event_ts) AS event_ts,
       CAST(COUNT(*) AS BIGINT) AS deliveries,
       ANY_VALUE(epoch_us(event_ts) - epoch_us(object_ts)) / 1000000.0 AS delay_seconds
FROM arrival_events
GROUP BY event_id
