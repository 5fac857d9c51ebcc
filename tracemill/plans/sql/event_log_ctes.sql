-- Common table expressions that rebuild the ED event log in plain SQL:
-- stays with parsed times, the six activities, the raw log and the clean log.
stays AS (
    SELECT *,
        CASE WHEN regexp_full_match(intime, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
             THEN TRY_CAST(intime AS TIMESTAMP) END AS in_ts,
        CASE WHEN regexp_full_match(outtime, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
             THEN TRY_CAST(outtime AS TIMESTAMP) END AS out_ts
    FROM edstays
),
stays_v AS (
    SELECT *, coalesce(in_ts < out_ts, false) AS stay_valid FROM stays
),
enter_ev AS (
    SELECT stay_id, subject_id, hadm_id, in_ts AS timestamps, 'Enter the ED' AS activity,
           gender, race, arrival_transport, stay_valid, in_ts AS arrival
    FROM stays_v
),
discharge_ev AS (
    SELECT s.stay_id, s.subject_id, s.hadm_id, s.out_ts AS timestamps, 'Discharge from the ED' AS activity,
           s.disposition, d.seq_num, d.icd_code, d.icd_version, d.icd_title, s.stay_valid, s.in_ts AS arrival
    FROM stays_v s LEFT JOIN diagnosis d ON s.stay_id = d.stay_id
    WHERE d.seq_num = 1 OR d.seq_num IS NULL
),
triage_ev AS (
    SELECT s.stay_id, s.subject_id, s.hadm_id, s.in_ts + INTERVAL 1 SECOND AS timestamps,
           'Triage in the ED' AS activity, t.temperature, t.heartrate, t.resprate, t.o2sat, t.sbp, t.dbp,
           t.pain, t.acuity, t.chiefcomplaint, s.stay_valid, s.in_ts AS arrival
    FROM triage t JOIN stays_v s ON s.stay_id = t.stay_id
),
vital_ev AS (
    SELECT * FROM (
        SELECT s.stay_id, s.subject_id, s.hadm_id,
               CASE WHEN regexp_full_match(v.charttime, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                    THEN TRY_CAST(v.charttime AS TIMESTAMP) END AS timestamps,
               'Vital sign check' AS activity, v.temperature, v.heartrate, v.resprate, v.o2sat, v.sbp, v.dbp,
               v.pain, v.rhythm, s.stay_valid, s.in_ts AS arrival, s.out_ts
        FROM vitalsign v JOIN stays_v s ON s.stay_id = v.stay_id
    ) WHERE NOT coalesce(timestamps >= out_ts, false)
),
medrecon_ev AS (
    SELECT * FROM (
        SELECT s.stay_id, s.subject_id, s.hadm_id,
               CASE WHEN regexp_full_match(m.charttime, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                    THEN TRY_CAST(m.charttime AS TIMESTAMP) END AS timestamps,
               'Medicine reconciliation' AS activity, m.name, m.gsn, m.ndc, m.etc_rn,
               CAST(CAST(m.etccode AS BIGINT) AS VARCHAR) AS etccode, m.etcdescription,
               s.stay_valid, s.in_ts AS arrival, s.out_ts
        FROM medrecon m JOIN stays_v s ON s.stay_id = m.stay_id
    ) WHERE NOT coalesce(timestamps >= out_ts, false)
),
pyxis_ev AS (
    SELECT * FROM (
        SELECT s.stay_id, s.subject_id, s.hadm_id,
               CASE WHEN regexp_full_match(p.charttime, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                    THEN TRY_CAST(p.charttime AS TIMESTAMP) END AS timestamps,
               'Medicine dispensations' AS activity, p.name, CAST(CAST(p.gsn AS BIGINT) AS VARCHAR) AS gsn,
               p.med_rn, p.gsn_rn, s.stay_valid, s.in_ts AS arrival, s.out_ts
        FROM pyxis p JOIN stays_v s ON s.stay_id = p.stay_id
    ) WHERE NOT coalesce(timestamps >= out_ts, false)
),
raw_log_h AS (
    SELECT stay_id, subject_id, hadm_id, timestamps, activity, gender, race, arrival_transport,
           NULL::VARCHAR AS disposition, NULL::INTEGER AS seq_num, NULL::VARCHAR AS icd_code,
           NULL::INTEGER AS icd_version, NULL::VARCHAR AS icd_title,
           NULL::DOUBLE AS temperature, NULL::DOUBLE AS heartrate, NULL::DOUBLE AS resprate,
           NULL::DOUBLE AS o2sat, NULL::DOUBLE AS sbp, NULL::DOUBLE AS dbp, NULL::VARCHAR AS pain,
           NULL::DOUBLE AS acuity, NULL::VARCHAR AS chiefcomplaint, NULL::VARCHAR AS rhythm,
           NULL::VARCHAR AS name, NULL::VARCHAR AS gsn, NULL::VARCHAR AS ndc, NULL::INTEGER AS etc_rn,
           NULL::VARCHAR AS etccode, NULL::VARCHAR AS etcdescription, NULL::INTEGER AS med_rn,
           NULL::INTEGER AS gsn_rn, stay_valid, arrival
    FROM enter_ev
    UNION ALL BY NAME
    SELECT stay_id, subject_id, hadm_id, timestamps, activity, disposition, seq_num, icd_code, icd_version,
           icd_title, stay_valid, arrival FROM discharge_ev
    UNION ALL BY NAME
    SELECT stay_id, subject_id, hadm_id, timestamps, activity, temperature, heartrate, resprate, o2sat, sbp,
           dbp, pain, acuity, chiefcomplaint, stay_valid, arrival FROM triage_ev
    UNION ALL BY NAME
    SELECT stay_id, subject_id, hadm_id, timestamps, activity, temperature, heartrate, resprate, o2sat, sbp,
           dbp, pain, rhythm, stay_valid, arrival FROM vital_ev
    UNION ALL BY NAME
    SELECT stay_id, subject_id, hadm_id, timestamps, activity, name, gsn, ndc, etc_rn, etccode,
           etcdescription, stay_valid, arrival FROM medrecon_ev
    UNION ALL BY NAME
    SELECT stay_id, subject_id, hadm_id, timestamps, activity, name, gsn, med_rn, gsn_rn, stay_valid, arrival
    FROM pyxis_ev
),
raw_log AS (
    SELECT stay_id, subject_id, hadm_id, timestamps, activity, gender, race, arrival_transport, disposition,
           seq_num, icd_code, icd_version, icd_title, temperature, heartrate, resprate, o2sat, sbp, dbp, pain,
           acuity, chiefcomplaint, rhythm, name, gsn, ndc, etc_rn, etccode, etcdescription, med_rn, gsn_rn
    FROM raw_log_h
),
clean_log_h AS (
    SELECT * FROM raw_log_h WHERE stay_valid
),
clean_log AS (
    SELECT stay_id, subject_id, hadm_id, timestamps, activity, gender, race, arrival_transport, disposition,
           seq_num, icd_code, icd_version, icd_title, temperature, heartrate, resprate, o2sat, sbp, dbp, pain,
           acuity, chiefcomplaint, rhythm, name, gsn, ndc, etc_rn, etccode, etcdescription, med_rn, gsn_rn
    FROM clean_log_h
),
ranked AS (
    SELECT *,
        CASE activity WHEN 'Enter the ED' THEN 0 WHEN 'Triage in the ED' THEN 1 WHEN 'Vital sign check' THEN 2
             WHEN 'Medicine reconciliation' THEN 3 WHEN 'Medicine dispensations' THEN 4
             WHEN 'Discharge from the ED' THEN 5 ELSE 6 END AS rnk
    FROM clean_log
),
succ AS (
    SELECT *,
        lead(activity) OVER w AS next_activity,
        lead(timestamps) OVER w AS next_ts,
        lead(activity, 2) OVER w AS next2_activity
    FROM ranked
    WINDOW w AS (PARTITION BY stay_id ORDER BY timestamps ASC NULLS LAST, rnk)
),
traces_t AS (
    SELECT stay_id,
        list(activity ORDER BY timestamps ASC NULLS LAST, rnk) AS trace,
        count(*) AS n_events
    FROM ranked GROUP BY stay_id
),
case_attr AS (
    SELECT stay_id, any_value(subject_id) AS subject_id, any_value(hadm_id) AS hadm_id,
        first(acuity ORDER BY timestamps ASC NULLS LAST, rnk) FILTER (WHERE activity = 'Triage in the ED') AS acuity_case,
        first(disposition ORDER BY timestamps ASC NULLS LAST, rnk)
            FILTER (WHERE activity = 'Discharge from the ED') AS disposition_case,
        count(*) AS n_events,
        min(timestamps) FILTER (WHERE activity = 'Enter the ED') AS enter_ts,
        max(timestamps) FILTER (WHERE activity = 'Discharge from the ED') AS exit_ts
    FROM ranked GROUP BY stay_id
),
cohort AS (
    SELECT *,
        CASE WHEN los_min <= 500 THEN 'Normal' ELSE 'Prolonged' END AS los_group,
        CASE WHEN acuity_case IN (1.0, 2.0) THEN 'High' ELSE 'Low' END AS acuity_group
    FROM (
        SELECT *, date_diff('microsecond', enter_ts, exit_ts) / 60000000.0 AS los_min
        FROM case_attr WHERE acuity_case IN (1.0, 2.0, 3.0, 4.0, 5.0)
    )
),
cohort_z AS (
    SELECT *,
        CASE WHEN acuity_group = 'High' AND los_group = 'Normal' THEN 'Q1'
             WHEN acuity_group = 'Low' AND los_group = 'Normal' THEN 'Q2'
             WHEN acuity_group = 'Low' AND los_group = 'Prolonged' THEN 'Q3'
             WHEN acuity_group = 'High' AND los_group = 'Prolonged' THEN 'Q4' END AS zone
    FROM cohort
),
cohort_log AS (
    SELECT l.*, c.acuity_case, c.los_min, c.los_group, c.acuity_group, c.disposition_case, c.zone
    FROM clean_log l JOIN cohort_z c ON l.stay_id = c.stay_id
),
occ_points AS (
    SELECT enter_ts AS ts, stay_id, 1 AS delta FROM cohort_z WHERE enter_ts IS NOT NULL AND exit_ts IS NOT NULL
    UNION ALL
    SELECT exit_ts, stay_id, -1 FROM cohort_z WHERE enter_ts IS NOT NULL AND exit_ts IS NOT NULL
),
timeline AS (
    SELECT ts, stay_id, delta,
        sum(delta) OVER (ORDER BY ts, stay_id, delta DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
    FROM occ_points
),
peaks AS (
    SELECT c.stay_id, c.enter_ts, c.exit_ts,
        (SELECT max(t.level) FROM timeline t WHERE t.ts >= c.enter_ts AND t.ts <= c.exit_ts) AS peak
    FROM cohort_z c
),
crowd AS (
    SELECT p.*, th.threshold, coalesce(p.peak >= th.threshold, false) AS crowded
    FROM peaks p, (SELECT floor(quantile_cont(peak, 0.75))::BIGINT AS threshold FROM peaks WHERE peak IS NOT NULL) th
),
crowding_log AS (
    SELECT l.*, c.peak AS concurrency, c.crowded AS crowded_flag
    FROM cohort_log l LEFT JOIN crowd c ON l.stay_id = c.stay_id
),
cohort_succ AS (
    SELECT *,
        lead(activity) OVER w AS next_activity,
        lead(timestamps) OVER w AS next_ts,
        lead(activity, 2) OVER w AS next2_activity
    FROM (
        SELECT *,
            CASE activity WHEN 'Enter the ED' THEN 0 WHEN 'Triage in the ED' THEN 1 WHEN 'Vital sign check' THEN 2
                 WHEN 'Medicine reconciliation' THEN 3 WHEN 'Medicine dispensations' THEN 4
                 WHEN 'Discharge from the ED' THEN 5 ELSE 6 END AS rnk
        FROM crowding_log
    )
    WINDOW w AS (PARTITION BY stay_id ORDER BY timestamps ASC NULLS LAST, rnk)
)
