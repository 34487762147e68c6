-- Mean review score per role from the review's own country and job: the mean per employee first, then
-- the mean of those; the label is the first line's by employee id, then line order.
WITH reviews AS (
    -- Review lines typed: clean id, whole year from text, score and job copied, and the review country from
    -- the country code, else from the legal employer's folded name.
    WITH typed AS (
        SELECT row_id,
               regexp_replace(employee_ref, '^\s+|\s+$', '', 'g') AS employee_id,
               CASE WHEN regexp_matches(review_year, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                    THEN CAST(trim(review_year) AS DOUBLE) END AS year_value,
               performance_score, job_title,
               upper(trim(country_code)) AS code,
               trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(legal_employer, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')) AS employer
        FROM appraisals
    )
    SELECT row_id,
           CASE WHEN employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') THEN employee_id END AS employee_id,
           CASE WHEN year_value = floor(year_value) THEN CAST(year_value AS INTEGER) END AS year,
           performance_score, job_title,
           CASE WHEN code = 'FR' THEN 'France'
                WHEN code IN ('LU', 'LUX', 'INT') THEN 'Luxembourg'
                WHEN contains(employer, 'luxembourg') THEN 'Luxembourg'
                WHEN contains(employer, 'france') THEN 'France' END AS review_country
    FROM typed
),
rows AS (
    SELECT row_id, employee_id, year, performance_score, job_title, review_country AS country,
           trim(regexp_replace(lower(regexp_replace(strip_accents(coalesce(job_title, '')), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', ' ', 'g')) AS job_norm
    FROM reviews
    WHERE employee_id IS NOT NULL AND year IS NOT NULL AND performance_score IS NOT NULL
      AND review_country IS NOT NULL
),
per_employee AS (
    SELECT country, year, job_norm, employee_id, avg(performance_score) AS score
    FROM rows WHERE job_norm <> ''
    GROUP BY country, year, job_norm, employee_id
),
labels AS (
    SELECT country, year, job_norm, first(job_title ORDER BY employee_id, row_id) AS job_review
    FROM rows WHERE job_norm <> ''
    GROUP BY country, year, job_norm
)
SELECT p.country, p.year, p.job_norm, avg(p.score) AS average_role_performance,
       count(*) AS performance_employees, count(*) AS performance_records, any_value(l.job_review) AS job_review
FROM per_employee p JOIN labels l USING (country, year, job_norm)
GROUP BY p.country, p.year, p.job_norm
