-- Training hours per employee and month of the session end (else start, else 1 January of the year).
WITH typed AS (
    SELECT regexp_replace(employee_code, '^\s+|\s+$', '', 'g') AS employee_id,
           coalesce(
               CAST(try_strptime(regexp_extract(trim(session_end_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(session_end_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE),
               CAST(try_strptime(regexp_extract(trim(session_start_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(session_start_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE),
               make_date(year, 1, 1)
           ) AS event_date,
           CASE WHEN regexp_matches(total_training_hours, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN CAST(trim(total_training_hours) AS DOUBLE) ELSE 0 END AS hours
    FROM training_records
)
SELECT employee_id, CAST(date_trunc('month', event_date) AS DATE) AS period, sum(hours) AS training_hours
FROM typed
WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND event_date IS NOT NULL
GROUP BY employee_id, period
