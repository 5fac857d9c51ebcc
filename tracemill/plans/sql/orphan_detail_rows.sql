WITH d AS (
    SELECT 'triage' AS table_name, stay_id FROM triage
    UNION ALL SELECT 'diagnosis', stay_id FROM diagnosis
    UNION ALL SELECT 'vitalsign', stay_id FROM vitalsign
    UNION ALL SELECT 'medrecon', stay_id FROM medrecon
    UNION ALL SELECT 'pyxis', stay_id FROM pyxis
)
SELECT table_name, stay_id, count(*)::BIGINT AS rows
FROM d WHERE stay_id NOT IN (SELECT stay_id FROM edstays)
GROUP BY table_name, stay_id
