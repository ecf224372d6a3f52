"""Reference SQL (DuckDB dialect) for the churn profiling and split queries, over raw ``telecom_users``."""

from quarry.sources.schemas import TABLE_SCHEMAS

_PREP = """
prep AS (
  SELECT DISTINCT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
         MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport,
         StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges,
         coalesce(TRY_CAST(trim(TotalCharges) AS DOUBLE), tenure * MonthlyCharges) AS TotalCharges,
         Churn, TRY_CAST(trim(TotalCharges) AS DOUBLE) IS NULL AS charges_repaired
  FROM telecom_users
)"""

_STRING_COLUMNS = [
    "customerID", "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod", "Churn",
]
_ALL_COLUMNS = _STRING_COLUMNS[:1] + ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"] + _STRING_COLUMNS[1:]


def _stack(cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, Churn FROM prep" for c in cols
    )


CHURN_DATA_PREP_SQL = "WITH" + _PREP + "\nSELECT * FROM prep"

CHURN_DESCRIBE_NUMERIC_SQL = (
    "WITH"
    + _PREP
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM prep"""
        for c in ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
    )
)

CHURN_DESCRIBE_CATEGORICAL_SQL = (
    "WITH"
    + _PREP
    + ",\nstacked AS ("
    + _stack(_STRING_COLUMNS)
    + """),
counts AS (SELECT column_name, value, count(*) AS n FROM stacked WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS unique,
       arg_min(value, (-n, value)) AS top, max(n)::BIGINT AS freq
FROM counts GROUP BY column_name"""
)

CHURN_COLUMN_ROLES_SQL = (
    "WITH"
    + _PREP
    + ",\nstacked AS ("
    + _stack(_ALL_COLUMNS)
    + """),
counts AS (SELECT column_name, count(DISTINCT value)::BIGINT AS distinct_values FROM stacked GROUP BY ALL)
SELECT column_name,
       CASE WHEN column_name = 'customerID' THEN 'id' WHEN column_name = 'Churn' THEN 'target'
            WHEN column_name IN ('tenure', 'MonthlyCharges', 'TotalCharges') THEN 'numeric'
            WHEN distinct_values = 2 THEN 'binary' ELSE 'categorical' END AS role,
       distinct_values
FROM counts"""
)

_RATES = (
    _PREP
    + ",\nstacked AS ("
    + _stack(_ALL_COLUMNS)
    + """),
rates AS (
  SELECT column_name AS feature, value AS level, count(*)::BIGINT AS customers,
         100.0 * count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_pct
  FROM stacked
  WHERE value IS NOT NULL
    AND column_name NOT IN ('customerID', 'Churn', 'tenure', 'MonthlyCharges', 'TotalCharges')
  GROUP BY ALL
)"""
)

CHURN_RATE_BY_LEVEL_SQL = "WITH" + _RATES + "\nSELECT * FROM rates"

CHURN_RATE_SPREAD_SQL = (
    "WITH"
    + _RATES
    + """,
spread AS (SELECT feature, max(churn_pct) - min(churn_pct) AS spread FROM rates GROUP BY feature)
SELECT feature, spread, row_number() OVER (ORDER BY spread DESC, feature)::INT AS rank,
       (SELECT quantile_cont(spread, 0.5) FROM spread) AS median_spread
FROM spread"""
)


def _corr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
    fa = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {a} END"
    fb = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {b} END"
    return (
        f"CASE WHEN stddev_samp({fa}) > 0 AND stddev_samp({fb}) > 0 "
        f"THEN covar_samp({fa}, {fb}) / (stddev_samp({fa}) * stddev_samp({fb})) END"
    )


_NUM = ["tenure", "MonthlyCharges", "TotalCharges"]

CHURN_CORR_MATRIX_SQL = (
    "WITH"
    + _PREP
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr(a, b)} AS corr FROM prep" for a in _NUM for b in _NUM
    )
)

NUMERIC_HISTOGRAM_BY_CHURN_SQL = (
    "WITH"
    + _PREP
    + ",\n"
    + ",\n".join(
        f"""e_{c} AS (SELECT min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi FROM prep),
b_{c} AS (
  SELECT '{c}' AS column_name, Churn AS churn,
         CASE WHEN hi = lo THEN 1 ELSE least(greatest(floor(({c} - lo) / ((hi - lo) / 20.0))::INT + 1, 1), 20) END AS bin
  FROM prep JOIN e_{c} ON TRUE WHERE {c} IS NOT NULL
),
g_{c} AS (
  SELECT '{c}' AS column_name, ch.churn, s.bin, lo + (s.bin - 1) * (hi - lo) / 20.0 AS lower,
         lo + s.bin * (hi - lo) / 20.0 AS upper
  FROM (VALUES ('Yes'), ('No')) ch(churn) JOIN (SELECT unnest(range(1, 21)) AS bin) s ON TRUE JOIN e_{c} ON TRUE
)"""
        for c in _NUM
    )
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT g.column_name, g.churn, g.bin::INT AS bin, g.lower, g.upper, count(b.bin)::BIGINT AS count
FROM g_{c} g LEFT JOIN b_{c} b ON b.churn = g.churn AND b.bin = g.bin
GROUP BY g.column_name, g.churn, g.bin, g.lower, g.upper"""
        for c in _NUM
    )
)

PHONE_LINES_CROSSTAB_SQL = (
    "WITH"
    + _PREP
    + """,
ps AS (SELECT DISTINCT PhoneService FROM prep WHERE PhoneService IS NOT NULL),
ml AS (SELECT DISTINCT MultipleLines FROM prep WHERE MultipleLines IS NOT NULL)
SELECT ps.PhoneService, ml.MultipleLines, count(p.customerID)::BIGINT AS count
FROM ps JOIN ml ON TRUE
LEFT JOIN prep p ON p.PhoneService = ps.PhoneService AND p.MultipleLines = ml.MultipleLines
GROUP BY ps.PhoneService, ml.MultipleLines"""
)

_PAIRS = [("PhoneService", "MultipleLines", "No phone service")] + [
    ("InternetService", c, "No internet service")
    for c in ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
]

REDUNDANT_FEATURE_CHECK_SQL = (
    "WITH"
    + _PREP
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       count(*) FILTER (WHERE coalesce({a} = 'No', false) <> coalesce({b} = '{lv}', false)) = 0 AS equivalent,
       count(*) FILTER (WHERE coalesce({a} = 'No', false) <> coalesce({b} = '{lv}', false))::BIGINT AS disagreements
FROM prep"""
        for a, b, lv in _PAIRS
    )
)

PHONE_COUNT_RECONCILIATION_SQL = (
    "WITH"
    + _PREP
    + """
SELECT phone_yes, lines_yes_or_no, phone_yes = lines_yes_or_no AS reconciles FROM (
  SELECT count(*) FILTER (WHERE PhoneService = 'Yes')::BIGINT AS phone_yes,
         count(*) FILTER (WHERE MultipleLines IN ('Yes', 'No'))::BIGINT AS lines_yes_or_no
  FROM prep)"""
)

_POSITIONS = (
    _PREP
    + """,
feat AS (
  SELECT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM prep
  WHERE TotalCharges <> 0 AND MonthlyCharges IS NOT NULL AND TotalCharges IS NOT NULL
),
pos AS (
  SELECT customerID, label,
         row_number() OVER (PARTITION BY label ORDER BY md5(customerID), customerID) AS p,
         floor(0.3 * count(*) OVER (PARTITION BY label) + 0.5) AS test_n
  FROM feat
)"""
)

STRATIFIED_SPLIT_SQL = (
    "WITH"
    + _POSITIONS
    + "\nSELECT customerID, label::INT AS label, CASE WHEN p <= test_n THEN 'test' ELSE 'train' END AS split FROM pos"
)

STRATIFIED_FOLDS_SQL = (
    "WITH"
    + _POSITIONS
    + "\nSELECT customerID, label::INT AS label, ((p - test_n - 1) % 5)::INT AS fold FROM pos WHERE p > test_n"
)


def _null_profile_sql() -> str:
    parts = []
    for table, schema in TABLE_SCHEMAS.items():
        for f in schema.fields:
            col = f'"{f.name}"'
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                f"count(*)::BIGINT AS row_count, (count(*) - count({col}))::BIGINT AS null_count, "
                f"round_even(100.0 * (count(*) - count({col})) / count(*), 0)::INT AS null_pct FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# Row count and null counts of every column of every input table.
TABLE_NULL_PROFILE_SQL = _null_profile_sql()
