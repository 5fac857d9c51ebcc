WITH {{event_log}}
SELECT * REPLACE (concurrency::BIGINT AS concurrency) FROM crowding_log
