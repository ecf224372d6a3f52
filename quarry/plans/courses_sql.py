"""Reference SQL (DuckDB dialect) for the course reports, over the raw course tables."""

_FACT = """
fact AS (
  SELECT ph.progress_id, pr.student_id, pr.course_id, c.course_title, c.course_field,
         ph.module_number, l.module_title, ph.lesson_number, l.lesson_title, l.is_video, l.is_homework,
         ph.status, ph.start_date, ph.finish_date
  FROM (SELECT DISTINCT * FROM progress_phases) ph
  JOIN progresses pr ON ph.progress_id = pr.id
  LEFT JOIN (SELECT DISTINCT course_id, module_number, lesson_number, module_title, lesson_title,
                    is_video, is_homework FROM course_contents) l
         ON l.course_id = pr.course_id AND l.module_number = ph.module_number
        AND l.lesson_number = ph.lesson_number
  LEFT JOIN (SELECT course_id, min(course_title) AS course_title, min(course_field) AS course_field
             FROM course_contents GROUP BY course_id) c ON c.course_id = pr.course_id
),
hw AS (SELECT * FROM fact WHERE is_homework),
titles AS (SELECT course_id, min(course_title) AS course_title FROM fact GROUP BY course_id)"""

_AGES = r"""
parsed AS (
  SELECT id,
         CASE WHEN regexp_full_match(trim(birthday), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(trim(birthday), '%Y-%m-%d')
              WHEN regexp_full_match(trim(birthday), '\d{2}\.\d{2}\.\d{4}')
                THEN try_strptime(trim(birthday), '%d.%m.%Y') END AS d
  FROM students
),
ages AS (
  SELECT id, 2019 - year(d) AS age FROM parsed
  WHERE d IS NOT NULL AND year(d) >= 1900 AND 2019 - year(d) > 0
),
bounds AS (SELECT avg(age) AS mu, stddev_samp(age) AS sd FROM ages),
trimmed AS (
  SELECT a.* FROM ages a JOIN bounds b ON TRUE
  WHERE a.age BETWEEN b.mu - 3 * b.sd AND b.mu + 3 * b.sd
)"""

_BOUNDS = """
ends AS (
  SELECT course_id, module_number, min(lesson_number) AS lo, max(lesson_number) AS hi
  FROM hw GROUP BY course_id, module_number
),
bounds_rows AS (
  SELECT course_id, module_number, 'first' AS pos, lo AS lesson_number FROM ends
  UNION ALL
  SELECT course_id, module_number, 'last' AS pos, hi AS lesson_number FROM ends
),
lesson_names AS (
  SELECT DISTINCT course_id, module_number, lesson_number, module_title, lesson_title FROM hw
),
boundaries AS (
  SELECT b.course_id, b.module_number, b.pos, n.module_title, b.lesson_number, n.lesson_title
  FROM bounds_rows b JOIN lesson_names n USING (course_id, module_number, lesson_number)
)"""

_TIMES = (
    _BOUNDS
    + """,
brows AS (
  SELECT h.* FROM hw h
  WHERE h.finish_date IS NOT NULL AND EXISTS (
    SELECT 1 FROM boundaries b WHERE b.course_id = h.course_id AND b.module_number = h.module_number
      AND b.lesson_number = h.lesson_number)
),
times AS (
  SELECT course_id, module_number, student_id,
         arg_min(start_date, (lesson_number, start_date)) AS start_date,
         arg_max(finish_date, (lesson_number, finish_date)) AS finish_date
  FROM brows GROUP BY course_id, module_number, student_id
),
module_times AS (
  SELECT *, floor(date_diff('microsecond', start_date, finish_date) / 86400000000.0)::BIGINT AS days
  FROM times
)"""
)

_STATUS = (
    _BOUNDS
    + """,
status_counts AS (
  SELECT b.course_id, b.module_number, b.pos, b.lesson_number,
         count(DISTINCT CASE WHEN h.status = 'done' THEN h.student_id END)::BIGINT AS done,
         count(DISTINCT CASE WHEN h.status = 'fail' THEN h.student_id END)::BIGINT AS fail,
         count(DISTINCT CASE WHEN h.status = 'start' THEN h.student_id END)::BIGINT AS start,
         count(DISTINCT CASE WHEN h.status = 'wait' THEN h.student_id END)::BIGINT AS wait
  FROM boundaries b LEFT JOIN hw h ON h.course_id = b.course_id AND h.module_number = b.module_number
                                  AND h.lesson_number = b.lesson_number
  GROUP BY b.course_id, b.module_number, b.pos, b.lesson_number
)"""
)

_BREAKS = (
    _TIMES
    + """,
gaps AS (
  SELECT course_id, student_id,
         floor(date_diff('microsecond',
                         lag(finish_date) OVER (PARTITION BY course_id, student_id ORDER BY module_number),
                         start_date) / 86400000000.0)::BIGINT AS brk
  FROM module_times
),
breaks AS (
  SELECT course_id, student_id, quantile_cont(brk, 0.5)::DOUBLE AS median_break, count(*)::BIGINT AS breaks
  FROM gaps WHERE brk IS NOT NULL AND brk >= 0 GROUP BY course_id, student_id
),
fails AS (
  SELECT course_id, student_id, count(*) FILTER (WHERE status = 'fail')::BIGINT AS fail_count
  FROM fact GROUP BY course_id, student_id
)"""
)

_SPINE = """
spine AS (
  SELECT unnest(generate_series(DATE '2016-03-01', DATE '2019-07-01', INTERVAL 1 MONTH))::DATE AS month
),
grid AS (SELECT t.course_id, t.course_title, s.month FROM (SELECT course_id, min(course_title) AS course_title
         FROM hw GROUP BY course_id) t JOIN spine s ON TRUE)"""

COURSE_PROGRESS_FACT_SQL = "WITH" + _FACT + "\nSELECT * FROM fact"

COURSE_STRUCTURE_SQL = (
    "WITH"
    + _FACT
    + """,
known AS (SELECT DISTINCT course_id, course_title, module_number, module_title, lesson_title
          FROM fact WHERE lesson_title IS NOT NULL),
per_module AS (
  SELECT course_id, course_title, module_number, module_title, count(DISTINCT lesson_title)::BIGINT AS lesson_count
  FROM known GROUP BY ALL
),
per_title AS (SELECT course_id, module_title, count(DISTINCT lesson_title) AS n FROM known GROUP BY ALL),
per_course AS (
  SELECT course_id, count(*)::BIGINT AS module_count, quantile_cont(n, 0.5)::DOUBLE AS lesson_median
  FROM per_title GROUP BY course_id
)
SELECT m.course_id, m.course_title, m.module_number, m.module_title, m.lesson_count, c.module_count, c.lesson_median
FROM per_module m JOIN per_course c USING (course_id)"""
)

STUDENT_AGE_STATS_SQL = (
    "WITH"
    + _AGES
    + """
SELECT 'all' AS stage, count(*)::BIGINT AS students, min(age)::INT AS min_age, max(age)::INT AS max_age,
       avg(age) AS mean_age, quantile_cont(age, 0.5)::DOUBLE AS median_age FROM ages
UNION ALL
SELECT 'trimmed', count(*)::BIGINT, min(age)::INT, max(age)::INT, avg(age), quantile_cont(age, 0.5)::DOUBLE
FROM trimmed"""
)

COURSE_DEMOGRAPHICS_SQL = (
    "WITH"
    + _FACT
    + ","
    + _AGES
    + """,
members AS (SELECT DISTINCT course_id, student_id FROM fact),
aged AS (
  SELECT m.course_id, coalesce(t.age::DOUBLE, (SELECT quantile_cont(age, 0.5) FROM trimmed)) AS age
  FROM members m LEFT JOIN trimmed t ON t.id = m.student_id
)
SELECT a.course_id, ti.course_title, count(*)::BIGINT AS student_count, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS mean_age, quantile_cont(age, 0.5)::DOUBLE AS median_age
FROM aged a JOIN titles ti USING (course_id) GROUP BY a.course_id, ti.course_title"""
)

COURSE_POPULARITY_SQL = (
    "WITH"
    + _FACT
    + """,
counts AS (SELECT course_id, count(DISTINCT student_id)::BIGINT AS student_count FROM fact GROUP BY course_id),
names AS (SELECT course_id, min(course_title) AS course_title, min(course_field) AS course_field
          FROM fact GROUP BY course_id)
SELECT c.course_id, n.course_title, n.course_field, c.student_count,
       row_number() OVER (ORDER BY c.student_count DESC, c.course_id)::INT AS rank,
       (SELECT quantile_cont(student_count, 0.5) FROM counts)::DOUBLE AS median_count
FROM counts c JOIN names n USING (course_id)"""
)

FIRST_HOMEWORK_SQL = (
    "WITH"
    + _FACT
    + """
SELECT course_id, min(course_title) AS course_title,
       arg_min(module_number, (module_number, lesson_number)) AS module_number,
       arg_min(module_title, (module_number, lesson_number)) AS module_title,
       arg_min(lesson_number, (module_number, lesson_number)) AS lesson_number,
       arg_min(lesson_title, (module_number, lesson_number)) AS lesson_title
FROM hw GROUP BY course_id"""
)

MODULE_BOUNDARIES_SQL = "WITH" + _FACT + "," + _BOUNDS + "\nSELECT * FROM boundaries"

MONTHLY_NEW_STUDENTS_SQL = (
    "WITH"
    + _FACT
    + ","
    + _SPINE
    + """,
first AS (
  SELECT course_id, arg_min(module_number, (module_number, lesson_number)) AS m,
         arg_min(lesson_number, (module_number, lesson_number)) AS l
  FROM hw GROUP BY course_id
),
counts AS (
  SELECT h.course_id, date_trunc('month', h.start_date)::DATE AS month, count(DISTINCT h.student_id) AS n
  FROM hw h JOIN first f ON h.course_id = f.course_id AND h.module_number = f.m AND h.lesson_number = f.l
  GROUP BY ALL
)
SELECT g.course_id, g.course_title, g.month, strftime(g.month, '%Y-%b') AS month_label,
       coalesce(c.n, 0)::BIGINT AS new_students
FROM grid g LEFT JOIN counts c ON c.course_id = g.course_id AND c.month = g.month"""
)

MONTHLY_WORKLOAD_SQL = (
    "WITH"
    + _FACT
    + ","
    + _SPINE
    + """,
spans AS (
  SELECT course_id, date_trunc('month', start_date)::DATE AS a,
         date_trunc('month', coalesce(finish_date, TIMESTAMP '2019-07-31'))::DATE AS b
  FROM hw
)
SELECT g.course_id, g.course_title, g.month, strftime(g.month, '%Y-%b') AS month_label,
       count(s.course_id)::BIGINT AS hw_count
FROM grid g LEFT JOIN spans s ON s.course_id = g.course_id AND g.month BETWEEN s.a AND s.b
GROUP BY g.course_id, g.course_title, g.month"""
)

STUDENT_MODULE_TIME_SQL = (
    "WITH" + _FACT + "," + _TIMES + "\nSELECT course_id, module_number, student_id, start_date, finish_date, days FROM module_times"
)

MODULE_DURATION_STATS_SQL = (
    "WITH"
    + _FACT
    + ","
    + _TIMES
    + """
SELECT t.course_id, ti.course_title, t.module_number, b.module_title, count(*)::BIGINT AS students,
       min(days)::BIGINT AS min_days, max(days)::BIGINT AS max_days, avg(days) AS mean_days,
       quantile_cont(days, 0.5)::DOUBLE AS median_days
FROM module_times t
LEFT JOIN boundaries b ON b.course_id = t.course_id AND b.module_number = t.module_number AND b.pos = 'first'
LEFT JOIN titles ti ON ti.course_id = t.course_id
WHERE days > 0
GROUP BY t.course_id, ti.course_title, t.module_number, b.module_title"""
)

NEGATIVE_DURATION_SHARE_SQL = (
    "WITH"
    + _FACT
    + ","
    + _TIMES
    + """
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE days < 0)::BIGINT AS negative_rows,
       100.0 * count(*) FILTER (WHERE days < 0) / nullif(count(*), 0) AS negative_pct
FROM module_times"""
)

HOMEWORK_SEASONALITY_SQL = (
    "WITH"
    + _FACT
    + """
SELECT h.course_id, ti.course_title, month(h.finish_date)::INT AS month,
       quantile_cont(floor(date_diff('microsecond', h.start_date, h.finish_date) / 86400000000.0), 0.5)::DOUBLE
         AS median_days,
       count(*)::BIGINT AS rows
FROM hw h JOIN titles ti USING (course_id)
WHERE h.finish_date IS NOT NULL
GROUP BY h.course_id, ti.course_title, month(h.finish_date)"""
)

MODULE_STATUS_COUNTS_SQL = "WITH" + _FACT + "," + _STATUS + "\nSELECT * FROM status_counts"

MODULE_CONVERSION_SQL = (
    "WITH"
    + _FACT
    + ","
    + _STATUS
    + """,
ordered AS (
  SELECT *, lag(done) OVER w AS prev_done, row_number() OVER w AS rn
  FROM status_counts
  WINDOW w AS (PARTITION BY course_id ORDER BY module_number, lesson_number, CASE WHEN pos = 'first' THEN 0 ELSE 1 END)
),
conv AS (
  SELECT course_id, module_number,
         CASE WHEN rn = 1 THEN 100.0
              WHEN prev_done = 0 THEN NULL
              ELSE round_even((done + fail + start + wait)::DOUBLE / prev_done, 2) * 100 END AS conversion
  FROM ordered WHERE pos = 'first'
)
SELECT c.course_id, c.module_number, b.module_title, c.conversion,
       quantile_cont(c.conversion, 0.5) OVER (PARTITION BY c.course_id) AS course_median
FROM conv c JOIN boundaries b ON b.course_id = c.course_id AND b.module_number = c.module_number AND b.pos = 'first'"""
)

STUDENT_FAIL_COUNTS_SQL = (
    "WITH"
    + _FACT
    + """
SELECT course_id, student_id, count(*) FILTER (WHERE status = 'fail')::BIGINT AS fail_count
FROM fact GROUP BY course_id, student_id"""
)

STUDENT_BREAK_TIME_SQL = "WITH" + _FACT + "," + _BREAKS + "\nSELECT * FROM breaks"

AT_RISK_STUDENTS_SQL = (
    "WITH"
    + _FACT
    + ","
    + _BREAKS
    + """,
joined AS (SELECT b.course_id, b.student_id, b.median_break, f.fail_count
           FROM breaks b JOIN fails f USING (course_id, student_id)),
limits AS (SELECT course_id, avg(median_break) + stddev_samp(median_break) AS threshold
           FROM joined GROUP BY course_id)
SELECT j.course_id, j.student_id, j.median_break, j.fail_count,
       row_number() OVER (PARTITION BY j.course_id
                          ORDER BY j.median_break DESC, j.fail_count DESC, j.student_id)::INT AS rank
FROM joined j JOIN limits l USING (course_id)
WHERE j.median_break > l.threshold"""
)
