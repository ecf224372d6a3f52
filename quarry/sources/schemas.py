"""Declared schemas of the input tables.

Declaring the schema saves Spark an inference pass and makes a changed
upstream type fail loudly at the scan instead of deep inside a job.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("aisle_id", IntegerType()),
    ("department_id", IntegerType()),
    ("aisle", StringType()),
    ("department", StringType()),
)

TRANSACTIONS = _schema(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("order_number", IntegerType()),
    ("order_dow", IntegerType()),
    ("order_hour_of_day", IntegerType()),
    ("days_since_prior_order", DoubleType()),
    ("product_id", LongType()),
    ("add_to_cart_order", IntegerType()),
    ("reordered", IntegerType()),
)

COURSE_CONTENTS = _schema(
    ("course_id", StringType()),
    ("course_title", StringType()),
    ("course_field", StringType()),
    ("module_number", IntegerType()),
    ("module_title", StringType()),
    ("lesson_number", IntegerType()),
    ("lesson_title", StringType()),
    ("lesson_token", StringType()),
    ("is_video", BooleanType()),
    ("is_homework", BooleanType()),
)

STUDENTS = _schema(("id", StringType()), ("city", StringType()), ("birthday", StringType()))

PROGRESSES = _schema(("id", StringType()), ("student_id", StringType()), ("course_id", StringType()))

PROGRESS_PHASES = _schema(
    ("progress_id", StringType()),
    ("module_number", IntegerType()),
    ("lesson_number", IntegerType()),
    ("status", StringType()),
    ("start_date", TimestampNTZType()),
    ("finish_date", TimestampNTZType()),
)

HR_STAFF = _schema(
    ("emp_id", LongType()),
    ("sex", StringType()),
    ("age", IntegerType()),
    ("racedesc", StringType()),
    ("maritaldesc", StringType()),
    ("department", StringType()),
    ("position", StringType()),
    ("manager_name", StringType()),
    ("performance_score", StringType()),
    ("employee_source", StringType()),
    ("employment_status", StringType()),
    ("reason_for_term", StringType()),
    ("days_employed", IntegerType()),
    ("pay_rate", DoubleType()),
    ("daily_error_rate", IntegerType()),
    ("complaints_90d", IntegerType()),
)

SALARY_GRID = _schema(
    ("position", StringType()),
    ("hourly_min", DoubleType()),
    ("hourly_mid", DoubleType()),
    ("hourly_max", DoubleType()),
)


def _count_struct(*extra: tuple) -> StructType:
    return _schema(("count", LongType()), *extra)


POST = _schema(
    ("id", LongType()),
    ("date", LongType()),
    ("text", StringType()),
    ("views", _count_struct()),
    ("likes", _count_struct(("user_likes", IntegerType()))),
    ("comments", _count_struct()),
    ("reposts", _count_struct()),
)

FEED_PAGES = _schema(
    ("page_no", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("request_offset", LongType()),
    ("response", _schema(("count", LongType()), ("items", ArrayType(POST, True)))),
)

TELECOM_USERS = _schema(
    ("customerID", StringType()),
    ("gender", StringType()),
    ("SeniorCitizen", IntegerType()),
    ("Partner", StringType()),
    ("Dependents", StringType()),
    ("tenure", IntegerType()),
    ("PhoneService", StringType()),
    ("MultipleLines", StringType()),
    ("InternetService", StringType()),
    ("OnlineSecurity", StringType()),
    ("OnlineBackup", StringType()),
    ("DeviceProtection", StringType()),
    ("TechSupport", StringType()),
    ("StreamingTV", StringType()),
    ("StreamingMovies", StringType()),
    ("Contract", StringType()),
    ("PaperlessBilling", StringType()),
    ("PaymentMethod", StringType()),
    ("MonthlyCharges", DoubleType()),
    ("TotalCharges", StringType()),
    ("Churn", StringType()),
)

TABLE_SCHEMAS = {
    "products": PRODUCTS,
    "product_updates": PRODUCTS,
    "transactions": TRANSACTIONS,
    "transaction_updates": TRANSACTIONS,
    "course_contents": COURSE_CONTENTS,
    "students": STUDENTS,
    "progresses": PROGRESSES,
    "progress_phases": PROGRESS_PHASES,
    "hr_staff": HR_STAFF,
    "salary_grid": SALARY_GRID,
    "feed_pages": FEED_PAGES,
    "telecom_users": TELECOM_USERS,
}
