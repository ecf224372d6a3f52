"""Online-course analytics: structure, enrolment, workload, module times, funnel and risk.

Everything starts from one fact table, lesson activity joined to enrolments,
lessons and courses (``progress_fact``). Homework rows (``is_homework``)
drive the module reports: each module's first and last homework lesson are
its boundaries, the time from the first start to the last finish is the
student's module time, and the pause between modules is the break.

Scale notes: the course catalogue is a small fixed table and is broadcast
behind a row-count check; activity is shuffled by enrolment once for the
fact table. Month calendars are built from difference counts and a running
sum per course, so a long open lesson never multiplies rows by its months.
Per-course rankings of students use range-partitioned ranks, so a course with
a quarter of all students does not become one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import age_years, elapsed_days, month_label, month_start, percent_ratio
from quarry.operators.cleaning import sigma_filter
from quarry.operators.relational import global_rank, join_dimension
from quarry.session import write_version
from quarry.sources.tables import load_table

SPINE_START = "2016-03-01"
SPINE_END = "2019-07-01"
CUTOFF_DATE = "2019-07-31"
AGE_AS_OF_YEAR = 2019
STATUSES = ["done", "fail", "start", "wait"]


# ---------------------------------------------------------------- fact table


def progress_fact(phases: DataFrame, progresses: DataFrame, contents: DataFrame) -> DataFrame:
    """Distinct phases with their enrolment, lesson and course columns."""
    lessons = contents.select(
        "course_id", "module_number", "lesson_number", "module_title", "lesson_title", "is_video", "is_homework"
    ).dropDuplicates(["course_id", "module_number", "lesson_number"])
    courses = contents.groupBy("course_id").agg(
        F.min("course_title").alias("course_title"), F.min("course_field").alias("course_field")
    )
    enrolments = progresses.select(F.col("id").alias("progress_id"), "student_id", "course_id")
    activity = phases.repartition("progress_id").distinct().join(enrolments, "progress_id", "inner")
    with_lesson = join_dimension(activity, lessons, ["course_id", "module_number", "lesson_number"], "left")
    full = join_dimension(with_lesson, courses, "course_id", "left")
    return full.select(
        "progress_id",
        "student_id",
        "course_id",
        "course_title",
        "course_field",
        "module_number",
        "module_title",
        "lesson_number",
        "lesson_title",
        "is_video",
        "is_homework",
        "status",
        "start_date",
        "finish_date",
    )


def homework(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("is_homework"))


def course_titles(fact: DataFrame) -> DataFrame:
    return fact.groupBy("course_id").agg(F.min("course_title").alias("course_title"))


# ---------------------------------------------------------------- structure and demographics


def course_structure(fact: DataFrame) -> DataFrame:
    known = fact.filter(F.col("lesson_title").isNotNull()).select(
        "course_id", "course_title", "module_number", "module_title", "lesson_title"
    ).distinct()
    per_module = known.groupBy("course_id", "course_title", "module_number", "module_title").agg(
        F.count_distinct("lesson_title").alias("lesson_count")
    )
    per_title = known.groupBy("course_id", "module_title").agg(F.count_distinct("lesson_title").alias("n"))
    per_course = per_title.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("module_count"), F.median("n").cast("double").alias("lesson_median")
    )
    return per_module.join(per_course, "course_id").select(
        "course_id", "course_title", "module_number", "module_title", "lesson_count", "module_count", "lesson_median"
    )


def student_ages(students: DataFrame, as_of_year: int = AGE_AS_OF_YEAR) -> DataFrame:
    """Positive ages by student id."""
    return students.select("id", age_years("birthday", as_of_year).alias("age")).filter(F.col("age") > 0)


def _age_stats(ages: DataFrame, stage: str) -> DataFrame:
    return ages.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("students"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
        F.avg("age").alias("mean_age"),
        F.median("age").cast("double").alias("median_age"),
    )


def student_age_stats(students: DataFrame) -> DataFrame:
    ages = student_ages(students)
    return _age_stats(ages, "all").unionByName(_age_stats(sigma_filter(ages, "age", 3.0), "trimmed"))


def course_students(fact: DataFrame) -> DataFrame:
    return fact.select("course_id", "student_id").distinct()


def course_demographics(fact: DataFrame, students: DataFrame) -> DataFrame:
    trimmed = sigma_filter(student_ages(students), "age", 3.0)
    fill = trimmed.select(F.median("age")).scalar()
    members = course_students(fact).join(
        trimmed.select(F.col("id").alias("student_id"), "age"), "student_id", "left"
    )
    aged = members.withColumn("age", F.coalesce(F.col("age").cast("double"), fill))
    stats = aged.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("student_count"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").alias("mean_age"),
        F.median("age").alias("median_age"),
    )
    return stats.join(course_titles(fact), "course_id").select(
        "course_id", "course_title", "student_count", "min_age", "max_age", "mean_age", "median_age"
    )


def course_popularity(fact: DataFrame) -> DataFrame:
    counts = course_students(fact).groupBy("course_id").agg(F.count(F.lit(1)).alias("student_count"))
    names = fact.groupBy("course_id").agg(
        F.min("course_title").alias("course_title"), F.min("course_field").alias("course_field")
    )
    median = counts.select(F.median("student_count")).scalar()
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("student_count").desc(), F.col("course_id")))
    )
    return ranked.join(names, "course_id").select(
        "course_id", "course_title", "course_field", "student_count", "rank", median.cast("double").alias("median_count")
    )


# ---------------------------------------------------------------- homework boundaries


def first_homework(hw: DataFrame) -> DataFrame:
    lesson = F.struct("module_number", "lesson_number", "module_title", "lesson_title")
    first = hw.groupBy("course_id").agg(
        F.min("course_title").alias("course_title"), F.min(lesson).alias("_l")
    )
    return first.select("course_id", "course_title", "_l.module_number", "_l.module_title", "_l.lesson_number", "_l.lesson_title")


def module_boundaries(hw: DataFrame) -> DataFrame:
    """First and last homework lesson per module, one row each (a lone lesson gives both)."""
    lesson = F.struct("lesson_number", "module_title", "lesson_title")
    ends = hw.groupBy("course_id", "module_number").agg(F.min(lesson).alias("first"), F.max(lesson).alias("last"))
    both = ends.select(
        "course_id",
        "module_number",
        F.inline(
            F.array(
                F.struct(F.lit("first").alias("pos"), F.col("first").alias("l")),
                F.struct(F.lit("last").alias("pos"), F.col("last").alias("l")),
            )
        ),
    )
    return both.select(
        "course_id", "module_number", "pos", "l.module_title", "l.lesson_number", "l.lesson_title"
    )


def _calendar(spark: SparkSession, courses: DataFrame) -> DataFrame:
    months = F.sequence(F.lit(SPINE_START).cast("date"), F.lit(SPINE_END).cast("date"), F.expr("INTERVAL 1 MONTH"))
    return courses.select("course_id", "course_title", F.explode(months).alias("month"))


def monthly_new_students(hw: DataFrame) -> DataFrame:
    first = first_homework(hw).select("course_id", "module_number", "lesson_number")
    starters = hw.join(F.broadcast(first), ["course_id", "module_number", "lesson_number"], "left_semi")
    counts = starters.groupBy("course_id", month_start("start_date").alias("month")).agg(
        F.count_distinct("student_id").alias("new_students")
    )
    grid = _calendar(hw.sparkSession, course_titles(hw))
    return grid.join(counts, ["course_id", "month"], "left").select(
        "course_id",
        "course_title",
        "month",
        month_label("month").alias("month_label"),
        F.coalesce(F.col("new_students"), F.lit(0)).cast("bigint").alias("new_students"),
    )


def monthly_workload(hw: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Homework rows open in each month, from difference counts and a running sum.

    A row adds 1 from its start month and removes it after its finish month
    (missing finishes are the cut-off); the running sum over a course's months
    is the number of rows covering each month.
    """
    spans = hw.select(
        "course_id",
        month_start("start_date").alias("a"),
        month_start(F.coalesce(F.col("finish_date"), F.lit(cutoff).cast("timestamp_ntz"))).alias("b"),
    ).filter(F.col("a") <= F.col("b"))
    deltas = spans.select(
        "course_id",
        F.inline(
            F.array(
                F.struct(F.col("a").alias("month"), F.lit(1).alias("d")),
                F.struct(F.add_months("b", 1).alias("month"), F.lit(-1).alias("d")),
            )
        ),
    ).groupBy("course_id", "month").agg(F.sum("d").alias("d"))
    grid = _calendar(hw.sparkSession, course_titles(hw)).withColumn("d", F.lit(0).cast("bigint"))
    events = deltas.select("course_id", F.lit(None).cast("string").alias("course_title"), "month", "d")
    merged = grid.unionByName(events).groupBy("course_id", "month").agg(
        F.max("course_title").alias("course_title"), F.sum("d").alias("d"), F.count("course_title").alias("on_grid")
    )
    running = F.sum("d").over(
        Window.partitionBy("course_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        merged.withColumn("hw_count", running.cast("bigint"))
        .filter(F.col("on_grid") > 0)
        .select("course_id", "course_title", "month", month_label("month").alias("month_label"), "hw_count")
    )


def student_module_time(hw: DataFrame) -> DataFrame:
    lessons = module_boundaries(hw).select("course_id", "module_number", "lesson_number").distinct()
    rows = hw.filter(F.col("finish_date").isNotNull()).join(
        lessons, ["course_id", "module_number", "lesson_number"], "left_semi"
    )
    times = rows.groupBy("course_id", "module_number", "student_id").agg(
        F.min_by("start_date", F.struct("lesson_number", "start_date")).alias("start_date"),
        F.max_by("finish_date", F.struct("lesson_number", "finish_date")).alias("finish_date"),
    )
    return times.withColumn("days", elapsed_days("start_date", "finish_date"))


def _module_titles(hw: DataFrame) -> DataFrame:
    return module_boundaries(hw).filter(F.col("pos") == "first").select("course_id", "module_number", "module_title")


def module_duration_stats(hw: DataFrame) -> DataFrame:
    positive = student_module_time(hw).filter(F.col("days") > 0)
    stats = positive.groupBy("course_id", "module_number").agg(
        F.count(F.lit(1)).alias("students"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.avg("days").alias("mean_days"),
        F.median("days").cast("double").alias("median_days"),
    )
    return (
        stats.join(_module_titles(hw), ["course_id", "module_number"], "left")
        .join(course_titles(hw), "course_id", "left")
        .select(
            "course_id", "course_title", "module_number", "module_title", "students",
            "min_days", "max_days", "mean_days", "median_days",
        )
    )


def negative_duration_share(hw: DataFrame) -> DataFrame:
    times = student_module_time(hw)
    return times.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("days") < 0).alias("negative_rows"),
    ).select(
        "rows",
        "negative_rows",
        F.try_divide(100.0 * F.col("negative_rows"), F.col("rows")).alias("negative_pct"),
    )


def homework_seasonality(hw: DataFrame) -> DataFrame:
    done = hw.filter(F.col("finish_date").isNotNull()).select(
        "course_id", F.month("finish_date").alias("month"), elapsed_days("start_date", "finish_date").alias("days")
    )
    stats = done.groupBy("course_id", "month").agg(
        F.median("days").cast("double").alias("median_days"), F.count(F.lit(1)).alias("rows")
    )
    return stats.join(course_titles(hw), "course_id").select(
        "course_id", "course_title", F.col("month").cast("int").alias("month"), "median_days", "rows"
    )


def module_status_counts(hw: DataFrame) -> DataFrame:
    bounds = module_boundaries(hw).select("course_id", "module_number", "pos", "lesson_number")
    lessons = bounds.select("course_id", "module_number", "lesson_number").distinct()
    on_bounds = hw.join(lessons, ["course_id", "module_number", "lesson_number"], "left_semi")
    counts = on_bounds.groupBy("course_id", "module_number", "lesson_number").agg(
        *[
            F.count_distinct(F.when(F.col("status") == s, F.col("student_id"))).alias(s)
            for s in STATUSES
        ]
    )
    joined = bounds.join(counts, ["course_id", "module_number", "lesson_number"], "left")
    return joined.select(
        "course_id", "module_number", "pos", "lesson_number",
        *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in STATUSES],
    )


def conversion_from_counts(counts: DataFrame) -> DataFrame:
    """Reached a module's first homework over done on the row just before it, in percent.

    Rows of a course are ordered by (module, lesson, first before last); the
    course's first row is 100 and a zero denominator gives NULL.
    """
    order = Window.partitionBy("course_id").orderBy(
        "module_number", "lesson_number", F.when(F.col("pos") == "first", 0).otherwise(1)
    )
    marked = counts.withColumn("prev_done", F.lag("done").over(order)).withColumn(
        "is_first_row", F.row_number().over(order) == 1
    )
    firsts = marked.filter(F.col("pos") == "first")
    reached = F.col("done") + F.col("fail") + F.col("start") + F.col("wait")
    conversion = (
        F.when(F.col("is_first_row"), F.lit(100.0))
        .when(F.col("prev_done") == 0, F.lit(None).cast("double"))
        .otherwise(percent_ratio(reached, F.col("prev_done")))
    )
    return firsts.select("course_id", "module_number", conversion.alias("conversion"))


def module_conversion(hw: DataFrame) -> DataFrame:
    conv = conversion_from_counts(module_status_counts(hw))
    medians = conv.groupBy("course_id").agg(F.median("conversion").alias("course_median"))
    return (
        conv.join(_module_titles(hw), ["course_id", "module_number"], "left")
        .join(medians, "course_id")
        .select("course_id", "module_number", "module_title", "conversion", "course_median")
    )


# ---------------------------------------------------------------- students at risk


def student_fail_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("course_id", "student_id").agg(
        F.count_if(F.col("status") == "fail").alias("fail_count")
    )


def student_break_time(hw: DataFrame) -> DataFrame:
    times = student_module_time(hw)
    w = Window.partitionBy("course_id", "student_id").orderBy("module_number")
    gaps = times.withColumn("brk", elapsed_days(F.lag("finish_date").over(w), F.col("start_date")))
    kept = gaps.filter(F.col("brk").isNotNull() & (F.col("brk") >= 0))
    return kept.groupBy("course_id", "student_id").agg(
        F.median("brk").cast("double").alias("median_break"), F.count(F.lit(1)).alias("breaks")
    )


def at_risk_students(fact: DataFrame) -> DataFrame:
    """Students whose median break is above their course's mean + 1 sample deviation."""
    breaks = student_break_time(homework(fact))
    joined = breaks.join(student_fail_counts(fact), ["course_id", "student_id"], "inner")
    stats = joined.groupBy("course_id").agg(
        (F.avg("median_break") + F.stddev_samp("median_break")).alias("_threshold")
    )
    flagged = joined.join(stats, "course_id").filter(F.col("median_break") > F.col("_threshold"))
    ranked = global_rank(
        flagged.select("course_id", "student_id", "median_break", "fail_count"),
        [F.col("median_break").desc(), F.col("fail_count").desc(), F.col("student_id")],
        keys=["course_id"],
    )
    return ranked.select("course_id", "student_id", "median_break", "fail_count", F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------- producers' report


def course_report(fact: DataFrame, students: DataFrame) -> DataFrame:
    """One row per course: audience, size, busiest months, slowest and weakest module, students at risk.

    ``fact`` is read many times, so it should be a stored table. The earliest
    month and the lowest module number win ties; a course without any is null there.
    """
    hw = homework(fact)

    def first(rows: DataFrame, order: Column, value: str, name: str) -> DataFrame:
        least = F.min(F.struct(order.alias("o"), F.col(value).alias("v")))
        return rows.groupBy("course_id").agg(least.alias("l")).select("course_id", F.col("l.v").alias(name))

    parts = [
        course_structure(fact).groupBy("course_id").agg(F.max("module_count").alias("module_count")),
        course_demographics(fact, students).select("course_id", "median_age"),
        first(monthly_new_students(hw).filter("new_students > 0"), -F.col("new_students"), "month", "peak_new_month"),
        first(monthly_workload(hw).filter("hw_count > 0"), -F.col("hw_count"), "month", "peak_work_month"),
        first(module_duration_stats(hw), -F.col("median_days"), "module_number", "slowest_module"),
        first(module_conversion(hw).filter("conversion is not null"), F.col("conversion"), "module_number", "weakest_module"),
        at_risk_students(fact).groupBy("course_id").agg(F.count(F.lit(1)).alias("at_risk_count")),
    ]
    report = course_popularity(fact).select("course_id", "course_title", "course_field", "student_count")
    for part in parts:
        report = report.join(part, "course_id", "left")
    return report.fillna(0, ["at_risk_count"])


# ---------------------------------------------------------------- jobs


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress_fact(
        load_table(spark, data_dir, "progress_phases"),
        load_table(spark, data_dir, "progresses"),
        load_table(spark, data_dir, "course_contents"),
    )


def _hw(spark: SparkSession, data_dir: str) -> DataFrame:
    return homework(_fact(spark, data_dir))


def course_progress_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_version(_fact(spark, data_dir), "course_progress_fact")


def _stored_hw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homework of a stored fact table, for reports that read it more than once."""
    return homework(course_progress_fact_job(spark, data_dir))


def course_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = course_progress_fact_job(spark, data_dir)
    return write_version(course_report(fact, load_table(spark, data_dir, "students")), "course_report")


def course_structure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_structure(_fact(spark, data_dir))


def student_age_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_age_stats(load_table(spark, data_dir, "students"))


def course_demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_demographics(_fact(spark, data_dir), load_table(spark, data_dir, "students"))


def course_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_popularity(_fact(spark, data_dir))


def first_homework_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_homework(_hw(spark, data_dir))


def monthly_new_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_new_students(_hw(spark, data_dir))


def module_boundaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return module_boundaries(_hw(spark, data_dir))


def monthly_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_workload(_hw(spark, data_dir))


def student_module_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_module_time(_stored_hw(spark, data_dir))


def module_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return module_duration_stats(_stored_hw(spark, data_dir))


def negative_duration_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_duration_share(_hw(spark, data_dir))


def homework_seasonality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return homework_seasonality(_hw(spark, data_dir))


def module_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return module_status_counts(_stored_hw(spark, data_dir))


def module_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return module_conversion(_stored_hw(spark, data_dir))


def student_fail_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_fail_counts(_fact(spark, data_dir))


def student_break_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_break_time(_stored_hw(spark, data_dir))


def at_risk_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_risk_students(course_progress_fact_job(spark, data_dir))
