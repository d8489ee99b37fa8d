"""DuckDB statements that state, independently of Spark, what the jobs return.

Each constant is a complete query over the raw tables registered as views
named ``raw_subscriptions``, ``raw_customers`` and ``landing_files``, with the
default parameters (modulus 500, threshold 4, three support calls, band of
12 months, 48 hours). The test suite runs them in DuckDB and compares the
rows with the Spark jobs. They use a plain ``row_number()`` over the whole
table, which is fine for checking and is exactly what the Spark jobs avoid.
"""

from __future__ import annotations

# The trimmed space characters as DuckDB code points: U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F and U+3000.
SPACE_CHARS = " || ".join(
    f"chr({cp})" for cp in (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000)
)


def _trim(expr: str) -> str:
    return f"trim({expr}, {SPACE_CHARS})"


def _r(expr: str) -> str:
    """Round half away from zero to 2 places via the value times 100."""
    return f"(round(({expr}) * 100) / 100)"


def _rate(part: str, whole: str) -> str:
    return _r(f"{part} * 100.0::DOUBLE / {whole}")


def _money(expr: str) -> str:
    return f"CAST(round({expr} * 100) / 100 AS DECIMAL(10,2))"


def _mean_money(expr: str) -> str:
    return f"(round(CAST(sum({expr}) * 100 AS DOUBLE) / count({expr})) / 100)"


STG_SUBSCRIPTIONS_CTE = f"""
stg_subscriptions AS (
  SELECT
    CAST(n AS BIGINT) AS subscription_id,
    CAST((n - 1) % 500 + 1 AS BIGINT) AS customer_id,
    {_trim("state")} AS state_code,
    CAST(account_length AS INTEGER) AS account_length_months,
    CAST(area_code AS INTEGER) AS area_code,
    intl_plan AS has_international_plan,
    vmail_plan AS has_vmail_plan,
    CAST(vmail_message AS INTEGER) AS vmail_messages_count,
    CAST(custserv_calls AS INTEGER) AS customer_service_calls,
    coalesce(lower({_trim("churn")}) LIKE 'true%', false) AS is_churned
  FROM (
    SELECT *, row_number() OVER (ORDER BY source_file, delivery_id, source_line) AS n
    FROM raw_subscriptions
  )
)"""

STG_CUSTOMERS_CTE = f"""
stg_customers AS (
  SELECT
    CAST(n AS BIGINT) AS customer_id,
    lower({_trim("email")}) AS email,
    replace({_trim("address")}, chr(10), ', ') AS address,
    lower({_trim("avatar")}) AS avatar,
    {_money("avg_session_length")} AS avg_session_length_min,
    {_money("time_on_app")} AS time_on_app_min,
    {_money("time_on_website")} AS time_on_website_min,
    {_money("length_of_membership")} AS length_of_membership_years,
    {_money("yearly_amount_spent")} AS yearly_amount_spent_usd
  FROM (
    SELECT *, row_number() OVER (ORDER BY source_file, delivery_id, source_line) AS n
    FROM raw_customers
  )
)"""

GOLD_CTES = f"""{STG_SUBSCRIPTIONS_CTE},
{STG_CUSTOMERS_CTE},
dim_customers AS (
  SELECT customer_id, email, address, length_of_membership_years, yearly_amount_spent_usd
  FROM stg_customers
),
fact_subscriptions AS (
  SELECT subscription_id, customer_id, state_code, account_length_months,
         has_international_plan, has_vmail_plan, customer_service_calls, is_churned
  FROM stg_subscriptions
),
enriched AS (
  SELECT f.*, d.email, d.address, d.length_of_membership_years, d.yearly_amount_spent_usd
  FROM fact_subscriptions f JOIN dim_customers d ON f.customer_id = d.customer_id
)"""

STATE_MART_CTE = f"""
state_mart AS (
  SELECT
    state_code,
    CAST(count(*) AS BIGINT) AS total_subscriptions,
    CAST(count_if(is_churned) AS BIGINT) AS churned_subscriptions,
    {_rate("count_if(is_churned)", "count(*)")} AS churn_rate_pct,
    {_r("avg(customer_service_calls)")} AS avg_support_calls,
    CAST(sum(yearly_amount_spent_usd) AS DECIMAL(20,2)) AS total_revenue_usd
  FROM enriched
  GROUP BY state_code
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


def _churn_by(keys: str, source: str, where: str = "", group: str = "") -> str:
    clause = f"WHERE {where}" if where else ""
    return f"""
SELECT {keys},
  CAST(count(*) AS BIGINT) AS total_subscriptions,
  CAST(count_if(is_churned) AS BIGINT) AS churned_subscriptions,
  {_rate("count_if(is_churned)", "count(*)")} AS churn_rate_pct
FROM {source} {clause}
GROUP BY {group or keys}"""


SUBSCRIPTION_KEYS_SQL = """
SELECT source_file, delivery_id, source_line,
  CAST(n AS BIGINT) AS subscription_id,
  CAST((n - 1) % 500 + 1 AS BIGINT) AS customer_id
FROM (
  SELECT *, row_number() OVER (ORDER BY source_file, delivery_id, source_line) AS n
  FROM raw_subscriptions
)"""

CUSTOMER_KEYS_SQL = """
SELECT source_file, delivery_id, source_line, CAST(n AS BIGINT) AS customer_id
FROM (
  SELECT *, row_number() OVER (ORDER BY source_file, delivery_id, source_line) AS n
  FROM raw_customers
)"""

BUILD_STG_SUBSCRIPTIONS_SQL = _with(STG_SUBSCRIPTIONS_CTE) + "\nSELECT * FROM stg_subscriptions"

BUILD_STG_CUSTOMERS_SQL = _with(STG_CUSTOMERS_CTE) + "\nSELECT * FROM stg_customers"

BUILD_DIM_CUSTOMERS_SQL = _with(GOLD_CTES) + "\nSELECT * FROM dim_customers"

BUILD_FACT_SUBSCRIPTIONS_SQL = _with(GOLD_CTES) + "\nSELECT * FROM fact_subscriptions"

ENRICHED_SUBSCRIPTIONS_SQL = _with(GOLD_CTES) + "\nSELECT * FROM enriched"

MATCHED_SUBSCRIPTIONS_SQL = _with(GOLD_CTES) + """
SELECT * FROM fact_subscriptions f
WHERE EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)"""

ORPHAN_SUBSCRIPTIONS_SQL = _with(GOLD_CTES) + """
SELECT * FROM fact_subscriptions f
WHERE f.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)"""

CHURN_BY_STATE_SQL = _with(GOLD_CTES, STATE_MART_CTE) + """
SELECT * FROM state_mart
ORDER BY churn_rate_pct DESC NULLS LAST, state_code ASC NULLS LAST"""

SUPPORT_CALLS_IMPACT_SQL = _with(GOLD_CTES) + f"""
SELECT
  customer_service_calls AS number_of_support_calls,
  CAST(count(*) AS BIGINT) AS total_customers,
  CAST(count_if(is_churned) AS BIGINT) AS churned_customers,
  {_rate("count_if(is_churned)", "count(*)")} AS churn_rate_pct
FROM fact_subscriptions
GROUP BY customer_service_calls
ORDER BY number_of_support_calls ASC NULLS LAST"""

CHURN_BY_STATE_MEAN_SPEND_SQL = _with(GOLD_CTES) + f"""
SELECT
  state_code,
  CAST(count(*) AS BIGINT) AS total_subscription,
  CAST(count_if(is_churned) AS BIGINT) AS churned_subscriptions,
  {_rate("count_if(is_churned)", "count(*)")} AS churn_rate_pct,
  {_r("avg(customer_service_calls)")} AS avg_support_calls,
  {_mean_money("yearly_amount_spent_usd")} AS total_revenue_usd
FROM enriched
GROUP BY state_code
ORDER BY churn_rate_pct DESC NULLS LAST, state_code ASC NULLS LAST"""

SUPPORT_CALLS_IMPACT_MATCHED_SQL = _with(GOLD_CTES) + f"""
SELECT
  customer_service_calls AS number_of_support_calls,
  CAST(count(*) AS BIGINT) AS total_customers,
  CAST(count_if(is_churned) AS BIGINT) AS churned_customers,
  {_rate("count_if(is_churned)", "count(*)")} AS churn_rate_pct
FROM fact_subscriptions f
WHERE EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)
GROUP BY customer_service_calls
ORDER BY number_of_support_calls DESC NULLS LAST"""

DASHBOARD_KPIS_SQL = _with(GOLD_CTES, STATE_MART_CTE) + f"""
SELECT
  CAST(coalesce(sum(total_subscriptions), 0) AS BIGINT) AS total_subscriptions,
  CAST(coalesce(sum(churned_subscriptions), 0) AS BIGINT) AS churned_subscriptions,
  CASE WHEN coalesce(sum(total_subscriptions), 0) > 0
       THEN {_r("CAST(sum(churned_subscriptions) AS DOUBLE) / CAST(sum(total_subscriptions) AS DOUBLE) * 100.0::DOUBLE")}
       ELSE 0.0::DOUBLE END AS overall_churn_rate_pct,
  CAST(coalesce(sum(total_revenue_usd), 0) AS DECIMAL(30,2)) AS total_revenue_usd
FROM state_mart"""

TOP_CHURN_STATES_SQL = _with(GOLD_CTES, STATE_MART_CTE) + """
SELECT * FROM state_mart
ORDER BY churn_rate_pct DESC NULLS LAST, state_code ASC NULLS LAST
LIMIT 10"""

CHURN_BY_CALL_THRESHOLD_SQL = _with(GOLD_CTES) + _churn_by(
    "customer_service_calls >= 4 AS reaches_threshold",
    "fact_subscriptions",
    "customer_service_calls IS NOT NULL",
    group="reaches_threshold",
)

RETENTION_CANDIDATES_SQL = _with(GOLD_CTES) + """
SELECT subscription_id, customer_id, state_code, customer_service_calls, email, yearly_amount_spent_usd
FROM enriched
WHERE customer_service_calls IS NOT NULL AND customer_service_calls >= 3 AND NOT is_churned"""

WAREHOUSE_QUALITY_REPORT_SQL = _with(GOLD_CTES) + """,
checks AS (
  SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS check_name,
    (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL
                           GROUP BY customer_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'dim_customers', 'customer_id', 'not_null',
    (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
  UNION ALL
  SELECT 'fact_subscriptions', 'subscription_id', 'unique',
    (SELECT count(*) FROM (SELECT subscription_id FROM fact_subscriptions WHERE subscription_id IS NOT NULL
                           GROUP BY subscription_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'fact_subscriptions', 'subscription_id', 'not_null',
    (SELECT count(*) FROM fact_subscriptions WHERE subscription_id IS NULL)
  UNION ALL
  SELECT 'fact_subscriptions', 'customer_id', 'not_null',
    (SELECT count(*) FROM fact_subscriptions WHERE customer_id IS NULL)
  UNION ALL
  SELECT 'fact_subscriptions', 'customer_id', 'relationships',
    (SELECT count(*) FROM fact_subscriptions f WHERE f.customer_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id))
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM checks"""

KEY_UNIQUENESS_VIOLATIONS_SQL = _with(GOLD_CTES) + """
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name,
  CAST(customer_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_subscriptions', 'subscription_id', CAST(subscription_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM fact_subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1"""

CHURN_LABEL_VALUES_SQL = f"""
SELECT churn AS raw_label, CAST(count(*) AS BIGINT) AS rows,
  coalesce(lower({_trim("churn")}) LIKE 'true%', false) AS is_churned
FROM raw_subscriptions GROUP BY churn"""

STATE_CODE_VARIANTS_SQL = f"""
WITH counted AS (
  SELECT state AS raw_state, {_trim("state")} AS state_code, CAST(count(*) AS BIGINT) AS rows
  FROM raw_subscriptions GROUP BY state
)
SELECT raw_state, state_code, rows,
  CAST(count(*) OVER (PARTITION BY state_code) AS BIGINT) AS variants
FROM counted"""

CHURN_BY_AREA_CODE_SQL = _with(STG_SUBSCRIPTIONS_CTE) + _churn_by("area_code", "stg_subscriptions")

CHURN_BY_INTERNATIONAL_PLAN_SQL = _with(GOLD_CTES) + _churn_by("has_international_plan", "fact_subscriptions")

CHURN_BY_VMAIL_PLAN_SQL = _with(GOLD_CTES) + _churn_by("has_vmail_plan", "fact_subscriptions")

CHURN_BY_PLAN_MIX_SQL = _with(GOLD_CTES) + _churn_by("has_international_plan, has_vmail_plan", "fact_subscriptions")

CHURN_BY_ACCOUNT_LENGTH_BAND_SQL = _with(GOLD_CTES) + _churn_by(
    "CAST(floor(account_length_months / 12) * 12 AS INTEGER) AS band_start",
    "fact_subscriptions",
    group="band_start",
)

CHURN_BY_STATE_AND_CALLS_SQL = _with(GOLD_CTES) + _churn_by("state_code, customer_service_calls", "fact_subscriptions")

CHURN_BY_CALL_THRESHOLD_SWEEP_SQL = _with(GOLD_CTES) + f""",
known AS (SELECT customer_service_calls AS calls, is_churned FROM fact_subscriptions
          WHERE customer_service_calls IS NOT NULL),
thresholds AS (SELECT CAST(t AS INTEGER) AS t
               FROM range(0, (SELECT coalesce(max(calls), -1) FROM known) + 1) r(t)),
split AS (
  SELECT t.t,
    (SELECT count(*) FROM known WHERE calls >= t.t) AS ge,
    (SELECT coalesce(count_if(is_churned), 0) FROM known WHERE calls >= t.t) AS ge_c,
    (SELECT count(*) FROM known WHERE calls < t.t) AS lt,
    (SELECT coalesce(count_if(is_churned), 0) FROM known WHERE calls < t.t) AS lt_c
  FROM thresholds t
)
SELECT t AS threshold,
  CAST(ge AS BIGINT) AS at_or_above, CAST(ge_c AS BIGINT) AS churned_at_or_above,
  CASE WHEN ge > 0 THEN {_rate("ge_c", "ge")} END AS rate_at_or_above_pct,
  CAST(lt AS BIGINT) AS below, CAST(lt_c AS BIGINT) AS churned_below,
  CASE WHEN lt > 0 THEN {_rate("lt_c", "lt")} END AS rate_below_pct
FROM split"""

CHURNED_REVENUE_BY_STATE_SQL = _with(GOLD_CTES) + f"""
SELECT state_code,
  CAST(count_if(is_churned) AS BIGINT) AS churned_subscriptions,
  CAST(coalesce(sum(CASE WHEN is_churned THEN yearly_amount_spent_usd END), 0) AS DECIMAL(20,2)) AS churned_revenue_usd,
  CAST(sum(yearly_amount_spent_usd) AS DECIMAL(20,2)) AS total_revenue_usd,
  CASE WHEN sum(yearly_amount_spent_usd) IS NOT NULL AND sum(yearly_amount_spent_usd) <> 0 THEN
    {_r("CAST(coalesce(sum(CASE WHEN is_churned THEN yearly_amount_spent_usd END), 0) AS DOUBLE) * 100.0::DOUBLE / CAST(sum(yearly_amount_spent_usd) AS DOUBLE)")}
  END AS revenue_churn_pct
FROM enriched GROUP BY state_code"""

DISTINCT_CUSTOMER_REVENUE_BY_STATE_SQL = _with(GOLD_CTES) + """,
per_customer AS (
  SELECT DISTINCT state_code, customer_id, yearly_amount_spent_usd FROM enriched
),
distinct_spend AS (
  SELECT state_code, CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(yearly_amount_spent_usd) AS DECIMAL(20,2)) AS distinct_customer_revenue_usd
  FROM per_customer GROUP BY state_code
),
row_spend AS (
  SELECT state_code, CAST(sum(yearly_amount_spent_usd) AS DECIMAL(20,2)) AS total_revenue_usd
  FROM enriched GROUP BY state_code
)
SELECT d.state_code, d.customers, d.distinct_customer_revenue_usd, r.total_revenue_usd
FROM distinct_spend d JOIN row_spend r ON d.state_code IS NOT DISTINCT FROM r.state_code"""

CUSTOMER_SUBSCRIPTION_SUMMARY_SQL = _with(GOLD_CTES) + """
SELECT customer_id, any_value(email) AS email, any_value(yearly_amount_spent_usd) AS yearly_amount_spent_usd,
  CAST(count(*) AS BIGINT) AS subscriptions,
  CAST(count_if(is_churned) AS BIGINT) AS churned_subscriptions,
  CAST(any_value(yearly_amount_spent_usd) * count(*) AS DECIMAL(20,2)) AS counted_spend_usd
FROM enriched GROUP BY customer_id"""

CUSTOMERS_WITHOUT_SUBSCRIPTIONS_SQL = _with(GOLD_CTES) + """
SELECT customer_id, email, yearly_amount_spent_usd FROM dim_customers d
WHERE NOT EXISTS (SELECT 1 FROM fact_subscriptions f WHERE f.customer_id = d.customer_id)"""

CHURN_BY_AVATAR_SQL = _with(STG_SUBSCRIPTIONS_CTE, STG_CUSTOMERS_CTE) + f"""
SELECT c.avatar,
  CAST(count(DISTINCT s.customer_id) AS BIGINT) AS customers,
  CAST(count(*) AS BIGINT) AS total_subscriptions,
  CAST(count_if(s.is_churned) AS BIGINT) AS churned_subscriptions,
  {_rate("count_if(s.is_churned)", "count(*)")} AS churn_rate_pct
FROM stg_subscriptions s JOIN stg_customers c ON s.customer_id = c.customer_id
GROUP BY c.avatar"""

RETENTION_CANDIDATES_BY_STATE_SQL = _with(GOLD_CTES) + """
SELECT state_code, CAST(count(*) AS BIGINT) AS candidates,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(sum(yearly_amount_spent_usd) AS DECIMAL(20,2)) AS candidate_spend_usd
FROM enriched
WHERE customer_service_calls IS NOT NULL AND customer_service_calls >= 3 AND NOT is_churned
GROUP BY state_code"""

DUPLICATE_CUSTOMER_EMAILS_SQL = _with(STG_CUSTOMERS_CTE) + """
SELECT email, CAST(count(*) AS BIGINT) AS rows,
  min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id
FROM stg_customers WHERE email IS NOT NULL
GROUP BY email HAVING count(*) >= 2"""

ENGAGEMENT_BY_MEMBERSHIP_BAND_SQL = _with(STG_CUSTOMERS_CTE) + f"""
SELECT CAST(floor(length_of_membership_years) AS INTEGER) AS membership_years,
  CAST(count(*) AS BIGINT) AS customers,
  {_mean_money("time_on_app_min")} AS avg_time_on_app_min,
  {_mean_money("time_on_website_min")} AS avg_time_on_website_min,
  {_mean_money("yearly_amount_spent_usd")} AS avg_yearly_amount_spent_usd
FROM stg_customers GROUP BY membership_years"""

MART_RECONCILIATION_SQL = _with(GOLD_CTES, STATE_MART_CTE) + """,
figures AS (
  SELECT
    (SELECT count(*) FROM fact_subscriptions) AS fact_rows,
    (SELECT count(*) FROM fact_subscriptions f WHERE f.customer_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)) AS orphan_rows,
    (SELECT coalesce(sum(total_subscriptions), 0) FROM state_mart) AS state_mart_total,
    (SELECT count(*) FROM fact_subscriptions) AS support_mart_total
)
SELECT CAST(fact_rows AS BIGINT) AS fact_rows, CAST(orphan_rows AS BIGINT) AS orphan_rows,
  CAST(state_mart_total AS BIGINT) AS state_mart_total, CAST(support_mart_total AS BIGINT) AS support_mart_total,
  support_mart_total = fact_rows AND state_mart_total = fact_rows - orphan_rows AS consistent
FROM figures"""

_PER_DELIVERY = """
per_delivery AS (
  SELECT 'subscriptions' AS dataset, delivery_id, count(*) AS loaded_rows,
         count(DISTINCT source_line) AS distinct_lines
  FROM raw_subscriptions GROUP BY delivery_id
  UNION ALL
  SELECT 'customers', delivery_id, count(*), count(DISTINCT source_line)
  FROM raw_customers GROUP BY delivery_id
)"""

LOAD_RECONCILIATION_SQL = _with(_PER_DELIVERY) + """
SELECT l.delivery_id, l.file_path, l.dataset, l.delivered_at, l.declared_rows,
  CAST(coalesce(p.loaded_rows, 0) AS BIGINT) AS loaded_rows,
  CAST(coalesce(p.distinct_lines, 0) AS BIGINT) AS distinct_lines,
  CASE WHEN coalesce(p.loaded_rows, 0) = 0 THEN 'missing'
       WHEN l.declared_rows IS NULL THEN 'unverified'
       WHEN coalesce(p.loaded_rows, 0) = l.declared_rows THEN 'match'
       ELSE 'mismatch' END AS status
FROM landing_files l LEFT JOIN per_delivery p ON p.delivery_id = l.delivery_id AND p.dataset = l.dataset"""

_SUB_COLS = ("state, account_length, area_code, phone, intl_plan, vmail_plan, vmail_message, day_mins, "
             "day_calls, eve_mins, night_mins, intl_mins, intl_calls, custserv_calls, churn")
_CUST_COLS = ("email, address, avatar, avg_session_length, time_on_app, time_on_website, "
              "length_of_membership, yearly_amount_spent")

REDELIVERED_FILES_SQL = _with(_PER_DELIVERY) + f""",
files AS (
  SELECT l.dataset, l.file_path, count(*) AS deliveries,
    count(p.delivery_id) AS loaded_deliveries,
    min(l.delivered_at) AS first_delivered_at, max(l.delivered_at) AS last_delivered_at
  FROM landing_files l LEFT JOIN per_delivery p ON p.delivery_id = l.delivery_id AND p.dataset = l.dataset
  GROUP BY l.dataset, l.file_path HAVING count(*) >= 2
),
versions AS (
  SELECT 'subscriptions' AS dataset, source_file, source_line, count(*) AS n FROM (
    SELECT DISTINCT source_file, source_line, {_SUB_COLS} FROM raw_subscriptions) GROUP BY ALL
  UNION ALL
  SELECT 'customers', source_file, source_line, count(*) FROM (
    SELECT DISTINCT source_file, source_line, {_CUST_COLS} FROM raw_customers) GROUP BY ALL
),
changed AS (
  SELECT dataset, source_file, count(*) AS changed_lines FROM versions WHERE n >= 2 GROUP BY dataset, source_file
)
SELECT f.dataset, f.file_path, CAST(f.deliveries AS BIGINT) AS deliveries,
  CAST(f.loaded_deliveries AS BIGINT) AS loaded_deliveries, f.first_delivered_at, f.last_delivered_at,
  CAST(coalesce(c.changed_lines, 0) AS BIGINT) AS changed_lines
FROM files f LEFT JOIN changed c ON c.dataset = f.dataset AND c.source_file = f.file_path"""

LATE_DELIVERIES_SQL = """
WITH dated AS (
  SELECT *, CAST(regexp_extract(file_path, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS path_date
  FROM landing_files
),
timed AS (
  SELECT *, CAST(floor((epoch_us(delivered_at) - epoch_us(CAST(path_date AS TIMESTAMP))) / 3600000000) AS BIGINT)
    AS hours_late
  FROM dated
)
SELECT delivery_id, dataset, file_path, path_date, delivered_at, hours_late FROM timed WHERE hours_late > 48"""

DAILY_LOAD_VOLUME_SQL = _with(_PER_DELIVERY) + """
SELECT l.dataset, CAST(timezone('UTC', l.delivered_at) AS DATE) AS delivery_date,
  CAST(count(*) AS BIGINT) AS deliveries,
  CAST(count(*) - count(p.delivery_id) AS BIGINT) AS empty_deliveries,
  CAST(coalesce(sum(p.loaded_rows), 0) AS BIGINT) AS loaded_rows
FROM landing_files l LEFT JOIN per_delivery p ON p.delivery_id = l.delivery_id AND p.dataset = l.dataset
GROUP BY l.dataset, delivery_date"""

DUPLICATE_RAW_ROWS_SQL = f"""
SELECT 'subscriptions' AS dataset, delivery_id, source_line, source_file, CAST(count(*) AS BIGINT) AS copies
FROM raw_subscriptions GROUP BY {_SUB_COLS}, source_file, source_line, delivery_id HAVING count(*) >= 2
UNION ALL
SELECT 'customers', delivery_id, source_line, source_file, CAST(count(*) AS BIGINT)
FROM raw_customers GROUP BY {_CUST_COLS}, source_file, source_line, delivery_id HAVING count(*) >= 2"""


def _profile(table: str, columns: str, text: set[str]) -> str:
    parts = []
    for c in [x.strip() for x in columns.split(",")]:
        if c in text:
            blank = f"count_if({c} IS NOT NULL AND length({_trim(c)}) = 0)"
            padded = f"count_if({c} IS NOT NULL AND {_trim(c)} <> {c})"
        else:
            blank = padded = "NULL"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST({blank} AS BIGINT) AS blank, "
            f"CAST({padded} AS BIGINT) AS padded, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


RAW_SUBSCRIPTION_PROFILE_SQL = _profile(
    "raw_subscriptions", _SUB_COLS, {"state", "phone", "intl_plan", "vmail_plan", "churn"}
)

RAW_CUSTOMER_PROFILE_SQL = _profile("raw_customers", _CUST_COLS, {"email", "address", "avatar"})


def _relation_counts(support_source: str) -> str:
    return _with(GOLD_CTES) + f"""
SELECT 'bronze' AS layer, 'raw_customers' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM raw_customers
UNION ALL SELECT 'bronze', 'raw_subscriptions', count(*) FROM raw_subscriptions
UNION ALL SELECT 'silver', 'stg_customers', count(*) FROM stg_customers
UNION ALL SELECT 'silver', 'stg_subscriptions', count(*) FROM stg_subscriptions
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'fact_subscriptions', count(*) FROM fact_subscriptions
UNION ALL SELECT 'gold', 'mart_churn_by_state', count(DISTINCT coalesce(state_code, chr(0) || 'null'))
  FROM enriched
UNION ALL SELECT 'gold', 'mart_support_calls_impact', count(*)
  FROM (SELECT DISTINCT customer_service_calls FROM {support_source})"""


BUILD_WAREHOUSE_SQL = _relation_counts("fact_subscriptions")

BUILD_WAREHOUSE_SCRIPTED_SQL = _relation_counts(
    "fact_subscriptions f WHERE EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)"
)


CHURN_BY_PLAN_AND_CALL_THRESHOLD_SQL = _with(GOLD_CTES) + _churn_by(
    f"CASE lower({_trim('has_international_plan')}) WHEN 'yes' THEN true WHEN 'no' THEN false END"
    " AS international_plan, customer_service_calls >= 4 AS reaches_threshold",
    "fact_subscriptions",
    "customer_service_calls IS NOT NULL",
    group="international_plan, reaches_threshold",
)

CHURN_BY_STATE_TENURE_TREND_SQL = f"""
WITH {STG_SUBSCRIPTIONS_CTE},
banded AS (
  SELECT state_code, is_churned, CAST(floor(account_length_months / 12.0) * 12 AS INTEGER) AS band_start
  FROM stg_subscriptions
),
bands AS (
  SELECT state_code, band_start, count(*) AS total, count_if(is_churned) AS churned FROM banded GROUP BY ALL
)
SELECT b.state_code, b.band_start, b.total, CAST(b.churned AS BIGINT), {_rate("b.churned", "b.total")},
  (SELECT {_rate("sum(s.churned)", "sum(s.total)")} FROM bands s WHERE s.state_code IS NOT DISTINCT FROM b.state_code),
  CASE WHEN b.band_start IS NOT NULL THEN
    (SELECT {_rate("coalesce(sum(s.churned) FILTER (s.band_start <= b.band_start), 0)", "nullif(sum(s.churned), 0)")}
     FROM bands s WHERE s.state_code IS NOT DISTINCT FROM b.state_code AND s.band_start IS NOT NULL) END
FROM bands b"""

DELIVERY_LATENCY_BY_DATASET_SQL = """
WITH late AS (
  SELECT dataset, CAST(regexp_extract(file_path, 'dt=([0-9-]{10})', 1) AS DATE) AS path_date, delivered_at FROM landing_files
),
hours AS (
  SELECT dataset, CAST(date_trunc('week', path_date) AS DATE) AS week_start,
    CAST(floor((epoch_us(delivered_at) - epoch_us(CAST(path_date AS TIMESTAMP))) / 3600000000.0) AS BIGINT) AS h
  FROM late
)
SELECT dataset, week_start, count(*), min(h), quantile_disc(h, 0.5), quantile_disc(h, 0.9), max(h), count_if(h > 48)::BIGINT
FROM hours GROUP BY dataset, week_start"""

_RAW_VALUES = (
    "state, account_length, area_code, phone, intl_plan, vmail_plan, vmail_message, day_mins, day_calls, "
    "eve_mins, night_mins, intl_mins, intl_calls, custserv_calls, churn"
)

SUBSCRIPTION_HISTORY_SQL = f"""
WITH delivered AS (
  SELECT DISTINCT source_file, source_line, delivery_id, l.delivered_at, {_RAW_VALUES}
  FROM raw_subscriptions LEFT JOIN landing_files l USING (delivery_id)
),
compared AS (
  SELECT *, row({_RAW_VALUES}) IS DISTINCT FROM lag(row({_RAW_VALUES})) OVER record AS starts FROM delivered
  WINDOW record AS (PARTITION BY source_file, source_line ORDER BY delivered_at NULLS FIRST, delivery_id)
)
SELECT source_file, source_line, CAST(row_number() OVER record AS INTEGER), delivery_id, delivered_at,
  lead(delivered_at) OVER record, lead(1) OVER record IS NULL, {_RAW_VALUES}
FROM compared WHERE starts
WINDOW record AS (PARTITION BY source_file, source_line ORDER BY delivered_at NULLS FIRST, delivery_id)"""
