WITH documents AS (
    SELECT feed_seq, service_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload::JSON END AS doc
    FROM ticket_feed
), fields AS (
    SELECT *,
           [if(regexp_full_match(v::VARCHAR, '-?\d+|"\d+"'), try_cast(v ->> '$' AS BIGINT), NULL)
            FOR v IN [doc -> 'worker_id', doc -> 'service_group', doc -> 'service_type', doc -> 'status']
           ] AS numbers,
           [coalesce(try_cast(trunc(try_cast(v AS DOUBLE)) AS INTEGER), 0)
            FOR v IN [doc ->> 'swap_done', doc ->> 'pickup_done']
           ] AS flags,
           [if(regexp_full_match(v, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(-03:00)?)?'),
               try_cast(replace(v, '-03:00', '') AS TIMESTAMP), NULL)
            FOR v IN [doc ->> 'opened_at', doc ->> 'dispatched_at', doc ->> 'arrived_at', doc ->> 'completed_at']
           ] AS times
    FROM documents
), verdicts AS (
    SELECT feed_seq,
           CASE WHEN service_id IS NULL THEN 'no_id' WHEN doc IS NULL THEN 'bad_json'
                WHEN times[1] IS NULL THEN 'bad_date' END AS reject_reason,
           service_id
    FROM fields
)
SELECT v.*, numbers[1] AS worker_id, doc ->> 'branch' AS branch, doc ->> 'vehicle' AS vehicle,
       try_cast(numbers[2] AS INTEGER) AS service_group,
       try_cast(numbers[3] AS INTEGER) AS service_type,
       try_cast(numbers[4] AS INTEGER) AS status,
       flags[1] AS swap_done, flags[2] AS pickup_done, times[1] AS opened_at,
       coalesce(times[2], times[1]::DATE) AS dispatched_at,
       coalesce(times[3], times[1]::DATE) AS arrived_at,
       if((doc ->> 'completed_at') IS NULL, NULL, coalesce(times[4], times[1]::DATE)) AS completed_at
FROM verdicts v
LEFT JOIN fields f ON f.feed_seq = if(reject_reason IS NULL, v.feed_seq, NULL)
