-- Employee-month features for the risk score: forward leave label, absence days and training hours
-- over this and the 11 earlier calendar months (from the panel's first month), and the review score of
-- the year, else the employee's mean, else the median of all employee-year scores.
WITH em AS (
    -- First delivered line of each employee-month with whole months since hire and since the post began.
    WITH typed AS (
        SELECT row_id,
               regexp_replace(employee_id, '^\s+|\s+$', '', 'g') AS employee_id,
               CAST(date_trunc('month', period) AS DATE) AS period,
               country, country_code, entity, job, age_range, gender, contract_type,
               coalesce(
                   CAST(try_strptime(regexp_extract(trim(hire_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
                   CAST(try_strptime(regexp_extract(trim(hire_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%m/%d/%Y') AS DATE)
               ) AS hire_date,
               coalesce(
                   CAST(try_strptime(regexp_extract(trim(post_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
                   CAST(try_strptime(regexp_extract(trim(post_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%m/%d/%Y') AS DATE)
               ) AS post_date
        FROM staff_months
    ),
    canonical AS (
        SELECT * FROM typed
        WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND period IS NOT NULL
    )
    , first_line AS (
        SELECT * FROM canonical
        QUALIFY row_number() OVER (PARTITION BY employee_id, period ORDER BY row_id) = 1
    )
    SELECT employee_id, period, country_code, country, age_range, gender, contract_type, hire_date, post_date, job, entity,
           CASE WHEN 12 * (year(period) - year(hire_date)) + month(period) - month(hire_date) < 0 THEN 0
                ELSE 12 * (year(period) - year(hire_date)) + month(period) - month(hire_date) END AS tenure_months,
           CASE WHEN 12 * (year(period) - year(post_date)) + month(period) - month(post_date) < 0 THEN 0
                ELSE 12 * (year(period) - year(post_date)) + month(period) - month(post_date) END AS months_in_current_post
    FROM first_line
),
labels AS (
    -- Did the employee vanish from the next six observed panel months?  Months absent for everyone are
    -- skipped; the last six observed months are censored once there are at least six.
    WITH typed AS (
        SELECT row_id,
               regexp_replace(employee_id, '^\s+|\s+$', '', 'g') AS employee_id,
               CAST(date_trunc('month', period) AS DATE) AS period,
               country, country_code, entity, job, age_range, gender, contract_type,
               coalesce(
                   CAST(try_strptime(regexp_extract(trim(hire_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
                   CAST(try_strptime(regexp_extract(trim(hire_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%m/%d/%Y') AS DATE)
               ) AS hire_date,
               coalesce(
                   CAST(try_strptime(regexp_extract(trim(post_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
                   CAST(try_strptime(regexp_extract(trim(post_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%m/%d/%Y') AS DATE)
               ) AS post_date
        FROM staff_months
    ),
    canonical AS (
        SELECT * FROM typed
        WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND period IS NOT NULL
    )
    , panel AS (
        SELECT DISTINCT employee_id, period FROM canonical
    ),
    months AS (
        SELECT period, row_number() OVER (ORDER BY period) AS r, count(*) OVER () AS n
        FROM (SELECT DISTINCT period FROM panel)
    ),
    ranked AS (
        SELECT p.employee_id, p.period, m.r, m.n,
               lead(m.r) OVER (PARTITION BY p.employee_id ORDER BY m.r) AS next_r
        FROM panel p JOIN months m USING (period)
    )
    SELECT employee_id, period,
           CAST(CASE WHEN n >= 6 AND r > n - 6 THEN NULL
                     WHEN next_r IS NULL OR next_r - r > 6 THEN 1 ELSE 0 END AS INTEGER) AS left_next_6m
    FROM ranked
),
absence_m AS (
    -- Absence days per employee and month; unreadable day counts count 0, negative corrections are kept.
    WITH lines AS (
        SELECT regexp_replace(employee_code, '^\s+|\s+$', '', 'g') AS employee_id,
               coalesce(
                   CAST(try_strptime(regexp_extract(trim(absence_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
                   CAST(try_strptime(regexp_extract(trim(absence_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE)
               ) AS absence_date,
               CASE WHEN regexp_matches(absence_days, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                    THEN CAST(trim(absence_days) AS DOUBLE) ELSE 0 END AS days
        FROM absence_lines
    )
    SELECT employee_id, CAST(date_trunc('month', absence_date) AS DATE) AS period, sum(days) AS absence_days
    FROM lines
    WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND absence_date IS NOT NULL
    GROUP BY employee_id, period
),
training_m AS (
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
),
perf_y AS (
    -- Mean review score per employee and year over review lines with an id, a whole year and a score.
    WITH reviews AS (
        SELECT regexp_replace(employee_ref, '^\s+|\s+$', '', 'g') AS employee_id,
               CASE WHEN regexp_matches(review_year, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                    THEN CAST(trim(review_year) AS DOUBLE) END AS year_value,
               performance_score
        FROM appraisals
    )
    SELECT employee_id, CAST(year_value AS INTEGER) AS year, avg(performance_score) AS performance_score
    FROM reviews
    WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT')
      AND year_value = floor(year_value)
      AND performance_score IS NOT NULL
    GROUP BY employee_id, year_value
),
bounds AS (
    SELECT min(period) AS lo, max(period) AS hi FROM em
),
events AS (
    SELECT employee_id, period, absence_days AS a, 0.0 AS t FROM absence_m
    UNION ALL
    SELECT employee_id, period, 0.0 AS a, training_hours AS t FROM training_m
),
window_sums AS (
    SELECT e.employee_id, e.period, sum(v.a) AS a12, sum(v.t) AS t12
    FROM em e
    JOIN events v ON v.employee_id = e.employee_id AND v.period <= e.period
                 AND v.period > e.period - INTERVAL 12 MONTH
    JOIN bounds b ON v.period >= b.lo AND v.period <= b.hi
    GROUP BY e.employee_id, e.period
),
employee_mean AS (
    SELECT employee_id, avg(performance_score) AS mean_score FROM perf_y GROUP BY employee_id
),
score_median AS (
    SELECT quantile_cont(performance_score, 0.5) AS median_score FROM perf_y
),
features AS (
    SELECT e.employee_id, e.period, e.country_code, e.country, e.age_range, e.gender, e.contract_type,
           e.hire_date, e.post_date, e.job, e.entity,
           coalesce(e.tenure_months, 0) AS tenure_months,
           coalesce(e.months_in_current_post, 0) AS months_in_current_post,
           l.left_next_6m,
           coalesce(tr.a12, 0.0) AS absence_days_12m,
           coalesce(tr.t12, 0.0) AS training_hours_12m,
           CAST(year(e.period) AS INTEGER) AS year,
           coalesce(py.performance_score, em2.mean_score, md.median_score) AS performance_score
    FROM em e
    LEFT JOIN labels l ON l.employee_id = e.employee_id AND l.period = e.period
    LEFT JOIN window_sums tr ON tr.employee_id = e.employee_id AND tr.period = e.period
    LEFT JOIN perf_y py ON py.employee_id = e.employee_id AND py.year = year(e.period)
    LEFT JOIN employee_mean em2 ON em2.employee_id = e.employee_id
    CROSS JOIN score_median md
)
SELECT employee_id, period, tenure_months, months_in_current_post, left_next_6m, absence_days_12m,
       training_hours_12m, year, performance_score
FROM features
