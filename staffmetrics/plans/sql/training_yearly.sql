-- Completed training per employee and year: hours, records with a session and a certification flag.
-- Completed means a realised or completed status, or no status with positive hours.
WITH training AS (
    -- Training records with a clean id, dated by session end, else start, else 1 January of their year;
    -- hours are read as plain decimals and text labels are trimmed.
    WITH typed AS (
        SELECT row_id, regexp_replace(employee_code, '^\s+|\s+$', '', 'g') AS employee_id,
               coalesce(
                   CAST(try_strptime(regexp_extract(trim(session_end_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
                   CAST(try_strptime(regexp_extract(trim(session_end_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE),
                   CAST(try_strptime(regexp_extract(trim(session_start_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
                   CAST(try_strptime(regexp_extract(trim(session_start_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE),
                   make_date(year, 1, 1)
               ) AS event_date,
               CASE WHEN regexp_matches(total_training_hours, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                    THEN CAST(trim(total_training_hours) AS DOUBLE) END AS training_hours,
               nullif(nullif(nullif(regexp_replace(status, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS status,
               nullif(nullif(nullif(regexp_replace(session_id, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS session_id,
               nullif(nullif(nullif(regexp_replace(certifications, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS certifications
        FROM training_records
    )
    SELECT row_id, employee_id, event_date, CAST(year(event_date) AS INTEGER) AS event_year, training_hours,
           status, session_id, certifications
    FROM typed
    WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND event_date IS NOT NULL
),
kept AS (
    SELECT employee_id, event_year, coalesce(training_hours, 0.0) AS hours, session_id,
           CASE WHEN starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(certifications, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'yes') THEN 1 ELSE 0 END AS certified
    FROM training
    WHERE trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(status, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')) IN ('realise', 'completed', 'completee')
       OR ((status IS NULL OR status = '') AND coalesce(training_hours, 0.0) > 0)
)
SELECT employee_id, event_year AS year, sum(hours) AS training_hours, count(session_id) AS training_count,
       CAST(max(certified) AS INTEGER) AS certification_flag
FROM kept GROUP BY employee_id, event_year
