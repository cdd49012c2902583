SELECT poll_id, release_date, id AS last_success_id, make_timestamp(epoch_us(crime_last_updated))::DATE AS last_loaded,
    last_loaded IS DISTINCT FROM release_date AS needs_load
FROM release_polls LEFT JOIN checklog ON id = (SELECT max(id) FILTER (status = 'success') FROM checklog)
