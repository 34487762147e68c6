-- Delayed-survey impact per employee and year: answers score 1 (full yes), 0.5 (partly) or 0 (no); a
-- survey's score is the mean of its scored answers; cancelled, unsent and pending surveys are left out.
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
           trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(status, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')) AS status_norm,
           CASE WHEN trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_1, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')) = 'oui' OR starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_1, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'oui tout a fait') THEN 1.0
                WHEN starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_1, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'oui en partie') THEN 0.5
                WHEN starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_1, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'non') THEN 0.0 END AS s1,
           CASE WHEN trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_2, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')) = 'oui' OR starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_2, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'oui tout a fait') THEN 1.0
                WHEN starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_2, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'oui en partie') THEN 0.5
                WHEN starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_2, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'non') THEN 0.0 END AS s2,
           CASE WHEN trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_3, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')) = 'oui' OR starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_3, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'oui tout a fait') THEN 1.0
                WHEN starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_3, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'oui en partie') THEN 0.5
                WHEN starts_with(trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(answer_3, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')), 'non') THEN 0.0 END AS s3
    FROM cold_surveys
),
scored AS (
    SELECT employee_id, year, status_norm,
           (coalesce(s1, 0) + coalesce(s2, 0) + coalesce(s3, 0))
               / nullif((s1 IS NOT NULL)::INT + (s2 IS NOT NULL)::INT + (s3 IS NOT NULL)::INT, 0) AS score
    FROM typed
)
SELECT employee_id, CAST(year AS INTEGER) AS year, avg(score) AS cold_impact_score, count(*) AS cold_review_count
FROM scored
WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND year IS NOT NULL AND score IS NOT NULL
  AND status_norm NOT IN ('annulee', 'non envoyee', 'en attente')
GROUP BY employee_id, year
