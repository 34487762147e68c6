-- Mean immediate-survey score and surveys with a session per employee and year; the year is the
-- session end's, else the session start's, else the response date's.
WITH typed AS (
    SELECT regexp_replace(employee_ref, '^\s+|\s+$', '', 'g') AS employee_id,
           year(coalesce(
               CAST(try_strptime(regexp_extract(trim(session_end_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(session_end_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE),
               CAST(try_strptime(regexp_extract(trim(session_start_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(session_start_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE),
               CAST(try_strptime(regexp_extract(trim(response_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(response_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE)
           )) AS year,
           nullif(nullif(nullif(regexp_replace(session_id, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS session_id,
           overall_score
    FROM quick_surveys
)
SELECT employee_id, CAST(year AS INTEGER) AS year, avg(overall_score) AS quick_review_score,
       count(session_id) AS quick_review_count
FROM typed
WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND year IS NOT NULL AND overall_score IS NOT NULL
GROUP BY employee_id, year
