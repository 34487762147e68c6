-- Absence days per employee, month, source entity and reason: unusable or negative days count 0,
-- the reason group falls back to the detail then Unknown, lines without an entity are left out.
WITH lines AS (
    SELECT regexp_replace(employee_code, '^\s+|\s+$', '', 'g') AS employee_id,
           coalesce(
               CAST(try_strptime(regexp_extract(trim(absence_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(absence_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE)
           ) AS absence_date,
           CASE WHEN regexp_matches(absence_days, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN greatest(CAST(trim(absence_days) AS DOUBLE), 0) ELSE 0 END AS days,
           nullif(nullif(nullif(regexp_replace(reason_group, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS rg,
           nullif(nullif(nullif(regexp_replace(reason_detail, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS rd,
           nullif(nullif(nullif(regexp_replace(company, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS company
    FROM absence_lines
),
usable AS (
    SELECT employee_id, CAST(date_trunc('month', absence_date) AS DATE) AS period, year(absence_date) AS year,
           coalesce(rg, rd, 'Unknown') AS reason_group, coalesce(rd, 'Unknown') AS reason_detail, company, days
    FROM lines
    WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND absence_date IS NOT NULL AND company IS NOT NULL
)
SELECT employee_id, period, CAST(year AS INTEGER) AS year, company AS absence_entity_raw,
       reason_group, reason_detail, sum(days) AS absence_days
FROM usable
GROUP BY ALL
