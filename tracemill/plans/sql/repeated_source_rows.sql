WITH g AS (
    SELECT 'edstays' AS table_name, count(*) AS n FROM edstays
    GROUP BY subject_id, hadm_id, stay_id, intime, outtime, gender, race, arrival_transport, disposition
    UNION ALL
    SELECT 'triage' AS table_name, count(*) AS n FROM triage
    GROUP BY subject_id, stay_id, temperature, heartrate, resprate, o2sat, sbp, dbp, pain, acuity, chiefcomplaint
    UNION ALL
    SELECT 'diagnosis' AS table_name, count(*) AS n FROM diagnosis
    GROUP BY subject_id, stay_id, seq_num, icd_code, icd_version, icd_title
    UNION ALL
    SELECT 'vitalsign' AS table_name, count(*) AS n FROM vitalsign
    GROUP BY subject_id, stay_id, charttime, temperature, heartrate, resprate, o2sat, sbp, dbp, rhythm, pain
    UNION ALL
    SELECT 'medrecon' AS table_name, count(*) AS n FROM medrecon
    GROUP BY subject_id, stay_id, charttime, name, gsn, ndc, etc_rn, etccode, etcdescription
    UNION ALL
    SELECT 'pyxis' AS table_name, count(*) AS n FROM pyxis
    GROUP BY subject_id, stay_id, charttime, med_rn, name, gsn_rn, gsn
)
SELECT table_name, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups
FROM g GROUP BY table_name
