"""Reference SQL (DuckDB dialect) for the staff reports, over the raw ``hr_staff`` and ``salary_grid``."""

GENDER_SUMMARY_SQL = """
SELECT sex, count(sex)::BIGINT AS number, avg(age) AS mean_age,
       avg(days_employed) AS mean_duration, avg(pay_rate) AS mean_pay
FROM hr_staff GROUP BY sex"""

RACE_HEADCOUNT_SQL = """
SELECT racedesc, count(racedesc)::BIGINT AS number FROM hr_staff GROUP BY racedesc"""

MANAGER_PERFORMANCE_SQL = """
SELECT manager_name, performance_score, number,
       row_number() OVER (PARTITION BY manager_name
                          ORDER BY number DESC, performance_score ASC NULLS LAST)::INT AS rank
FROM (SELECT manager_name, performance_score, count(performance_score)::BIGINT AS number
      FROM hr_staff GROUP BY manager_name, performance_score)"""

MANAGER_PERFORMANCE_SHARE_SQL = """
WITH counts AS (
  SELECT manager_name, performance_score, count(*) AS number
  FROM hr_staff WHERE performance_score IS NOT NULL GROUP BY manager_name, performance_score
),
totals AS (SELECT manager_name, sum(number) AS total FROM counts GROUP BY manager_name),
scores AS (SELECT DISTINCT performance_score FROM counts)
SELECT t.manager_name, s.performance_score, 100.0 * coalesce(c.number, 0) / t.total AS pct
FROM totals t JOIN scores s ON TRUE
LEFT JOIN counts c ON c.manager_name IS NOT DISTINCT FROM t.manager_name
                  AND c.performance_score = s.performance_score"""

MARITAL_SUMMARY_SQL = """
SELECT maritaldesc, number, mean_duration, mean_pay,
       row_number() OVER (ORDER BY mean_duration DESC NULLS LAST, maritaldesc ASC NULLS LAST)::INT AS rank
FROM (SELECT maritaldesc, count(*)::BIGINT AS number, avg(days_employed) AS mean_duration,
             avg(pay_rate) AS mean_pay
      FROM hr_staff GROUP BY maritaldesc)"""

AGE_BAND_SUMMARY_SQL = """
WITH banded AS (
  SELECT CASE WHEN age < 25 THEN 1 WHEN age < 30 THEN 2 WHEN age < 35 THEN 3 WHEN age < 40 THEN 4
              WHEN age < 45 THEN 5 WHEN age < 50 THEN 6 WHEN age < 55 THEN 7 WHEN age < 60 THEN 8
              WHEN age < 65 THEN 9 WHEN age IS NOT NULL THEN 10 END AS band_order,
         days_employed, pay_rate
  FROM hr_staff
)
SELECT CASE band_order WHEN 1 THEN 'less than 25' WHEN 2 THEN '25 - 30' WHEN 3 THEN '30 - 35'
            WHEN 4 THEN '35 - 40' WHEN 5 THEN '40 - 45' WHEN 6 THEN '45 - 50' WHEN 7 THEN '50 - 55'
            WHEN 8 THEN '55 - 60' WHEN 9 THEN '60 - 65' WHEN 10 THEN 'more than 65' END AS category,
       band_order::INT AS band_order, count(*)::BIGINT AS number,
       avg(days_employed) AS mean_duration, avg(pay_rate) AS mean_pay
FROM banded GROUP BY band_order"""

TOP_HIRING_SOURCES_SQL = """
SELECT row_number() OVER (ORDER BY number DESC, employee_source ASC NULLS LAST)::INT AS rank,
       employee_source, number
FROM (SELECT employee_source, count(*)::BIGINT AS number FROM hr_staff GROUP BY employee_source)
ORDER BY rank LIMIT 5"""

TOP_TERMINATION_REASONS_SQL = """
SELECT row_number() OVER (ORDER BY number DESC, reason_for_term ASC NULLS LAST)::INT AS rank,
       reason_for_term, number
FROM (SELECT reason_for_term, count(*)::BIGINT AS number FROM hr_staff GROUP BY reason_for_term)
ORDER BY rank LIMIT 5"""

LEAVER_PROFILE_SQL = """
SELECT emp_id, reason_for_term, department, position, manager_name, performance_score, age, sex,
       maritaldesc
FROM hr_staff WHERE reason_for_term IN ('unhappy', 'more money')"""

LEAVERS_BY_MANAGER_SQL = """
SELECT manager_name, number,
       row_number() OVER (ORDER BY number DESC, manager_name ASC NULLS LAST)::INT AS rank
FROM (SELECT manager_name, count(*)::BIGINT AS number FROM hr_staff
      WHERE reason_for_term = 'unhappy' GROUP BY manager_name)"""

LEAVER_QUALITY_SQL = """
SELECT emp_id, daily_error_rate, complaints_90d FROM hr_staff
WHERE daily_error_rate IS NOT NULL AND reason_for_term = 'unhappy'"""

SALARY_GAP_SQL = """
SELECT emp_id, position, gap_pct,
       row_number() OVER (ORDER BY gap_pct ASC NULLS LAST, emp_id)::INT AS rank
FROM (SELECT h.emp_id, h.position,
             CASE WHEN g.hourly_mid <> 0 THEN 100.0 * (h.pay_rate - g.hourly_mid) / g.hourly_mid END AS gap_pct
      FROM hr_staff h JOIN salary_grid g ON h.position = g.position
      WHERE h.reason_for_term = 'more money')"""
