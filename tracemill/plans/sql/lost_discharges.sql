WITH dx AS (
    SELECT stay_id, count(*) AS diagnosis_rows,
           count(*) FILTER (WHERE seq_num = 1) AS primary_rows,
           count(*) FILTER (WHERE seq_num = 1 OR seq_num IS NULL) AS kept
    FROM diagnosis GROUP BY stay_id
)
SELECT e.stay_id, dx.diagnosis_rows::BIGINT AS diagnosis_rows, dx.primary_rows::BIGINT AS primary_rows,
       dx.kept::BIGINT AS discharge_events
FROM edstays e JOIN dx ON e.stay_id = dx.stay_id
WHERE dx.kept <> 1
