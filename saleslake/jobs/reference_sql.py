"""Reference SQL, in DuckDB's dialect, for the queries whose result SQL can state.

Each constant is one self-contained statement over the lake's input tables
registered as views under their own names (``sales_feed``,
``object_arrivals``, ``job_runs``, ``app_logs``).  The statements restate
the parsing and cleaning rules with DuckDB's JSON functions, independently
of the Spark jobs, and the tests compare both engines' results.  Timestamps
are converted to UTC wall time first so the statements do not depend on the
DuckDB session's time zone.
"""

from __future__ import annotations

# Lines of batch files, each tagged with its batch and parsed under the
# fourteen-field schema; non-objects parse to all-null fields.
PARSED_LINES_CTE = r"""
feed AS (
  SELECT source_file, line_no, line,
         regexp_extract(source_file, '(^|/)(sales_[0-9]{8}_[0-9]{6})\.json$', 2) AS as_file,
         regexp_extract(source_file, '(^|/)(sales_[0-9]{8}_[0-9]{6})/[^/]*\.json$', 2) AS as_part
  FROM sales_feed
  WHERE line <> ''
),
tagged AS (
  SELECT source_file, line_no, line,
         CASE WHEN as_file <> '' THEN as_file WHEN as_part <> '' THEN as_part END AS batch,
         as_file = '' AND as_part <> '' AS is_part
  FROM feed
),
batch_lines AS (
  SELECT * FROM tagged
  WHERE batch IS NOT NULL AND try_strptime(substr(batch, 7), '%Y%m%d_%H%M%S') IS NOT NULL
),
objects AS (
  SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j0 FROM batch_lines
),
objects2 AS (
  SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j,
         coalesce(json_type(j0) = 'OBJECT', false) AS readable
  FROM objects
),
parsed AS (
  SELECT batch, source_file, line_no, readable, is_part,
    json_extract_string(j, '$.transaction_id') AS transaction_id,
    json_extract_string(j, '$.date') AS date,
    json_extract_string(j, '$.store_id') AS store_id,
    json_extract_string(j, '$.store_name') AS store_name,
    json_extract_string(j, '$.city') AS city,
    json_extract_string(j, '$.product_id') AS product_id,
    json_extract_string(j, '$.product_name') AS product_name,
    json_extract_string(j, '$.category') AS category,
    json_extract_string(j, '$.customer_id') AS customer_id,
    json_extract_string(j, '$.customer_name') AS customer_name,
    CASE WHEN json_type(j, '$.quantity_sold') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.quantity_sold') AS INTEGER) END AS quantity_sold,
    CASE WHEN json_type(j, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(json_extract_string(j, '$.unit_price') AS DOUBLE)
         WHEN json_type(j, '$.unit_price') = 'VARCHAR'
              AND json_extract_string(j, '$.unit_price') IN ('NaN', 'Infinity', '-Infinity')
           THEN CAST(json_extract_string(j, '$.unit_price') AS DOUBLE) END AS unit_price,
    CASE WHEN json_type(j, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE)
         WHEN json_type(j, '$.total_amount') = 'VARCHAR'
              AND json_extract_string(j, '$.total_amount') IN ('NaN', 'Infinity', '-Infinity')
           THEN CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) END AS total_amount,
    json_extract_string(j, '$.payment_method') AS payment_method
  FROM objects2
)"""

RECORD_COLUMNS_SQL = (
    "transaction_id, date, store_id, store_name, city, product_id, product_name, category, "
    "customer_id, customer_name, quantity_sold, unit_price, total_amount, payment_method"
)

# Distinct rows per batch, then the rules; totals are rounded half-up on the
# shortest decimal form of the product, dates read strictly as yyyy-MM-dd.
CLEAN_ROWS_CTE = (
    PARSED_LINES_CTE
    + f""",
deduped AS (
  SELECT DISTINCT batch, {RECORD_COLUMNS_SQL} FROM parsed
),
judged AS (
  SELECT *,
    CASE WHEN transaction_id IS NULL OR store_id IS NULL OR product_id IS NULL OR customer_id IS NULL
           THEN 'null_key'
         WHEN quantity_sold IS NULL OR quantity_sold <= 0 THEN 'bad_quantity'
         WHEN unit_price IS NULL OR (unit_price <= 0 AND NOT isnan(unit_price)) THEN 'bad_price'
    END AS reason
  FROM deduped
),
kept AS (
  SELECT * EXCLUDE (reason),
    CASE WHEN isfinite(quantity_sold * unit_price)
         THEN CAST(round(CAST(CAST(quantity_sold * unit_price AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)
         ELSE quantity_sold * unit_price END AS fresh_total
  FROM judged WHERE reason IS NULL
),
clean AS (
  SELECT batch, transaction_id,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    store_id, store_name, city, product_id, product_name, category, customer_id, customer_name,
    quantity_sold, unit_price, fresh_total AS total_amount, payment_method
  FROM kept
)"""
)

MONEY_SQL = "coalesce(sum(CASE WHEN isfinite(total_amount) THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0)::DECIMAL(18, 2)"

PARSE_RAW_LINES_SQL = "WITH " + PARSED_LINES_CTE + f"\nSELECT batch, source_file, line_no, {RECORD_COLUMNS_SQL} FROM parsed"

DEDUP_EXACT_ROWS_SQL = "WITH " + CLEAN_ROWS_CTE + f"\nSELECT batch, {RECORD_COLUMNS_SQL} FROM deduped"

CLEAN_SALES_ROWS_SQL = "WITH " + CLEAN_ROWS_CTE + "\nSELECT * FROM clean"

REJECTED_ROWS_SQL = "WITH " + CLEAN_ROWS_CTE + f"\nSELECT batch, reason, {RECORD_COLUMNS_SQL} FROM judged WHERE reason IS NOT NULL"

TOTAL_MISMATCH_REPORT_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT batch, count(*) AS n_rows,
  count(*) FILTER (WHERE total_amount IS NULL) AS n_missing_total,
  count(*) FILTER (WHERE total_amount IS NOT NULL
                   AND NOT (total_amount = fresh_total OR (isnan(total_amount) AND isnan(fresh_total)))) AS n_mismatched
FROM kept GROUP BY batch"""

UNPARSED_SALE_DATES_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT date AS raw_date, count(*) AS n_rows FROM kept
WHERE NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
GROUP BY date"""

LIST_RAW_BATCHES_SQL = r"""
WITH files AS (SELECT DISTINCT source_file FROM sales_feed),
tagged AS (
  SELECT source_file,
         regexp_extract(source_file, '(^|/)(sales_[0-9]{8}_[0-9]{6})\.json$', 2) AS as_file,
         regexp_extract(source_file, '(^|/)(sales_[0-9]{8}_[0-9]{6})/[^/]*\.json$', 2) AS as_part
  FROM files
),
named AS (
  SELECT CASE WHEN as_file <> '' THEN as_file WHEN as_part <> '' THEN as_part END AS batch,
         as_file = '' AND as_part <> '' AS is_part
  FROM tagged
)
SELECT batch, try_strptime(substr(batch, 7), '%Y%m%d_%H%M%S') AS batch_ts,
       count(*) AS n_files, bool_or(is_part) AS is_directory
FROM named
WHERE batch IS NOT NULL AND try_strptime(substr(batch, 7), '%Y%m%d_%H%M%S') IS NOT NULL
GROUP BY batch"""

PICK_LATEST_BATCH_SQL = (
    "SELECT * FROM (" + LIST_RAW_BATCHES_SQL + "\n) ORDER BY batch_ts DESC, batch DESC LIMIT 1"
)

BATCH_QUALITY_REPORT_SQL = "WITH " + CLEAN_ROWS_CTE + f""",
groups AS (
  SELECT batch, {RECORD_COLUMNS_SQL}, count(*) AS copies, count(*) FILTER (WHERE NOT readable) AS unreadable
  FROM parsed GROUP BY ALL
),
classified AS (
  SELECT g.*, j.reason FROM groups g
  JOIN judged j ON g.batch = j.batch
   AND g.transaction_id IS NOT DISTINCT FROM j.transaction_id AND g.date IS NOT DISTINCT FROM j.date
   AND g.store_id IS NOT DISTINCT FROM j.store_id AND g.store_name IS NOT DISTINCT FROM j.store_name
   AND g.city IS NOT DISTINCT FROM j.city AND g.product_id IS NOT DISTINCT FROM j.product_id
   AND g.product_name IS NOT DISTINCT FROM j.product_name AND g.category IS NOT DISTINCT FROM j.category
   AND g.customer_id IS NOT DISTINCT FROM j.customer_id AND g.customer_name IS NOT DISTINCT FROM j.customer_name
   AND g.quantity_sold IS NOT DISTINCT FROM j.quantity_sold AND g.unit_price IS NOT DISTINCT FROM j.unit_price
   AND g.total_amount IS NOT DISTINCT FROM j.total_amount AND g.payment_method IS NOT DISTINCT FROM j.payment_method
),
per_batch AS (
  SELECT batch,
    sum(copies) AS n_lines, sum(unreadable) AS n_unreadable, sum(copies - 1) AS n_duplicates,
    count(*) FILTER (WHERE reason = 'null_key') AS n_null_key,
    count(*) FILTER (WHERE reason = 'bad_quantity') AS n_bad_quantity,
    count(*) FILTER (WHERE reason = 'bad_price') AS n_bad_price,
    count(*) FILTER (WHERE reason IS NULL) AS n_clean,
    count(*) FILTER (WHERE reason IS NULL AND NOT coalesce(regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)) AS n_null_date,
    count(*) FILTER (WHERE reason IS NULL AND customer_name IS NULL) AS n_null_customer_name
  FROM classified GROUP BY batch
)
SELECT b.batch,
  coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_unreadable, 0)::BIGINT AS n_unreadable,
  coalesce(n_duplicates, 0)::BIGINT AS n_duplicates, coalesce(n_null_key, 0) AS n_null_key,
  coalesce(n_bad_quantity, 0) AS n_bad_quantity, coalesce(n_bad_price, 0) AS n_bad_price,
  coalesce(n_clean, 0) AS n_clean, coalesce(n_null_date, 0) AS n_null_date,
  coalesce(n_null_customer_name, 0) AS n_null_customer_name
FROM (SELECT DISTINCT batch FROM batch_lines) b LEFT JOIN per_batch p USING (batch)"""

LATE_AND_FUTURE_SALES_SQL = "WITH " + CLEAN_ROWS_CTE + """,
dated AS (
  SELECT *, CAST(strptime(substr(batch, 7), '%Y%m%d_%H%M%S') AS DATE) AS d FROM clean
)
SELECT batch, count(*) AS n_clean, count(*) FILTER (WHERE date IS NULL) AS n_null_date,
  count(*) FILTER (WHERE date > d) AS n_future,
  count(*) FILTER (WHERE date < d - INTERVAL 365 DAY) AS n_stale,
  min(date) AS min_date, max(date) AS max_date
FROM dated GROUP BY batch"""

MALFORMED_LINE_QUARANTINE_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT o.batch, o.source_file, o.line_no, o.line FROM objects2 o WHERE NOT o.readable"""

_CLEAN = "WITH " + CLEAN_ROWS_CTE

DAILY_SALES_SUMMARY_SQL = _CLEAN + f"""
SELECT date AS sale_date, count(*) AS n_sales, sum(quantity_sold)::BIGINT AS units,
  {MONEY_SQL} AS revenue, count(DISTINCT customer_id) AS n_customers
FROM clean WHERE date IS NOT NULL GROUP BY date"""

MONTHLY_STORE_REVENUE_SQL = _CLEAN + f"""
SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_sales,
  sum(quantity_sold)::BIGINT AS units, {MONEY_SQL} AS revenue
FROM clean WHERE date IS NOT NULL GROUP BY ALL"""

CATEGORY_MIX_BY_STORE_SQL = _CLEAN + f""",
pairs AS (SELECT store_id, category, {MONEY_SQL} AS revenue FROM clean GROUP BY ALL)
SELECT store_id, category, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY store_id) <> 0
       THEN CAST(revenue / sum(revenue) OVER (PARTITION BY store_id) AS DOUBLE) END AS share
FROM pairs"""

PAYMENT_METHOD_SHARE_SQL = _CLEAN + """,
pairs AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, payment_method, count(*) AS n_sales
  FROM clean WHERE date IS NOT NULL GROUP BY ALL
)
SELECT month, payment_method, n_sales,
  n_sales / sum(n_sales) OVER (PARTITION BY month) AS share
FROM pairs"""

TOP_PRODUCTS_BY_CATEGORY_SQL = _CLEAN + f""",
per_product AS (
  SELECT category, product_id, {MONEY_SQL} AS revenue, sum(quantity_sold)::BIGINT AS units
  FROM clean GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC) AS rank
  FROM per_product
)
SELECT category, rank::INTEGER AS rank, product_id, revenue, units FROM ranked WHERE rank <= 10"""

TOP_CUSTOMERS_SQL = _CLEAN + f""",
per_customer AS (
  SELECT customer_id, {MONEY_SQL} AS revenue, count(*) AS n_sales FROM clean GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS rank FROM per_customer
)
SELECT rank::INTEGER AS rank, customer_id, revenue, n_sales FROM ranked WHERE rank <= 100"""

CUSTOMER_RFM_SQL = _CLEAN + f"""
SELECT customer_id, max(date) AS last_date,
  CAST(DATE '2025-11-01' - max(date) AS INTEGER) AS recency_days,
  count(*) AS n_sales, {MONEY_SQL} AS revenue
FROM clean GROUP BY customer_id"""

STORE_MONTHLY_RANK_SQL = _CLEAN + f""",
monthly AS (
  SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, {MONEY_SQL} AS revenue
  FROM clean WHERE date IS NOT NULL GROUP BY ALL
)
SELECT month, store_id, revenue, rank() OVER (PARTITION BY month ORDER BY revenue DESC)::INTEGER AS rank
FROM monthly"""

STORE_RUNNING_REVENUE_SQL = _CLEAN + f""",
daily AS (
  SELECT store_id, date AS sale_date, {MONEY_SQL} AS revenue FROM clean WHERE date IS NOT NULL GROUP BY ALL
)
SELECT store_id, sale_date, revenue,
  CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY sale_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18, 2)) AS cumulative_revenue
FROM daily"""

MONTH_OVER_MONTH_GROWTH_SQL = _CLEAN + f""",
monthly AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, {MONEY_SQL} AS revenue
  FROM clean WHERE date IS NOT NULL GROUP BY ALL
)
SELECT m.month, m.revenue, p.revenue AS previous_revenue,
  CASE WHEN p.revenue <> 0 THEN CAST((m.revenue - p.revenue) / p.revenue AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)"""

PRICE_BAND_HISTOGRAM_SQL = _CLEAN + """
SELECT category,
  CASE WHEN isnan(unit_price) THEN 'nan' WHEN unit_price < 10 THEN 'under_10'
       WHEN unit_price < 50 THEN '10_to_50' WHEN unit_price < 200 THEN '50_to_200'
       ELSE '200_plus' END AS band,
  count(*) AS n_rows, sum(quantity_sold)::BIGINT AS units
FROM clean GROUP BY ALL"""

STORE_REVENUE_OUTLIERS_SQL = _CLEAN + f""",
daily AS (
  SELECT store_id, date AS sale_date, {MONEY_SQL} AS revenue FROM clean WHERE date IS NOT NULL GROUP BY ALL
),
stats AS (
  SELECT *, CAST(revenue * 100 AS HUGEINT) AS cents,
         count(*) OVER (PARTITION BY store_id)::HUGEINT AS n,
         sum(CAST(revenue * 100 AS HUGEINT)) OVER (PARTITION BY store_id) AS s,
         sum(CAST(revenue * 100 AS HUGEINT) * CAST(revenue * 100 AS HUGEINT)) OVER (PARTITION BY store_id) AS q
  FROM daily
),
moments AS (
  SELECT *, CAST(s AS DOUBLE) / (CAST(n AS DOUBLE) * 100.0) AS mean,
         sqrt(CAST(n * q - s * s AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE) * 10000.0)) AS sd
  FROM stats
)
SELECT store_id, sale_date, revenue, mean, sd, (CAST(revenue AS DOUBLE) - mean) / sd AS z
FROM moments WHERE n * q - s * s > 0 AND (n * cents - s) * (n * cents - s) > 9 * (n * q - s * s)"""

DIM_ATTRIBUTE_CONFLICTS_SQL = _CLEAN + """,
entries AS (
  SELECT 'store' AS dimension, store_id AS key_value, [store_name, city] AS attrs FROM clean
  UNION ALL SELECT 'product', product_id, [product_name, category] FROM clean
  UNION ALL SELECT 'customer', customer_id, [customer_name] FROM clean
)
SELECT dimension, key_value, count(DISTINCT attrs) AS n_variants, count(*) AS n_rows
FROM entries GROUP BY ALL HAVING count(DISTINCT attrs) > 1"""

TRANSACTION_ID_COLLISIONS_SQL = _CLEAN + """,
sales AS (
  SELECT transaction_id, store_id, product_id, customer_id, date, quantity_sold, unit_price, count(*) AS n
  FROM clean GROUP BY ALL
)
SELECT transaction_id, sum(n)::BIGINT AS n_rows, count(*) AS n_variants
FROM sales GROUP BY transaction_id HAVING count(*) >= 2"""

# Log and run tables with timestamps as UTC wall time.
LOGS_CTE = """
logs AS (
  SELECT event_id, log_group, log_stream, run_id, timezone('UTC', ts) AS ts,
         timezone('UTC', received_at) AS received_at, message
  FROM app_logs
),
events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS k FROM logs) WHERE k = 1
),
errors AS (
  SELECT *, message LIKE '%ERROR%' OR message LIKE '%Error%' OR message LIKE '%Exception%'
            OR message LIKE '%Failed%' OR message LIKE '%RuntimeError%' AS is_error
  FROM events
)"""

ERROR_LOG_LINES_SQL = "WITH " + LOGS_CTE + """
SELECT event_id, log_group, log_stream, run_id, ts, message FROM errors WHERE is_error"""

ERROR_ALARM_WINDOWS_SQL = "WITH " + LOGS_CTE + """
SELECT time_bucket(INTERVAL 60 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 60 SECOND, ts) + INTERVAL 60 SECOND AS window_end,
       count(*) AS error_count
FROM errors WHERE is_error GROUP BY 1, 2 HAVING count(*) >= 1"""

ERROR_COUNTS_BY_GROUP_HOUR_SQL = "WITH " + LOGS_CTE + """
SELECT log_group, date_trunc('hour', ts) AS hour, count(*) AS n_events,
       count(*) FILTER (WHERE is_error) AS n_errors
FROM errors GROUP BY ALL"""

ERROR_TERM_BREAKDOWN_SQL = "WITH " + LOGS_CTE + """,
terms(term) AS (VALUES ('ERROR'), ('Error'), ('Exception'), ('Failed'), ('RuntimeError'))
SELECT t.term, count(e.event_id) AS n_events
FROM terms t LEFT JOIN events e ON contains(e.message, t.term)
GROUP BY t.term"""

LOG_DELIVERY_DEDUP_SQL = "WITH " + LOGS_CTE + """
SELECT log_group, CAST(ts AS DATE) AS day, count(*) AS n_delivered, count(DISTINCT event_id) AS n_events,
       count(*) - count(DISTINCT event_id) AS n_duplicates
FROM logs GROUP BY ALL"""

LATE_LOG_EVENTS_SQL = "WITH " + LOGS_CTE + """,
late AS (
  SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM errors
)
SELECT log_group, count(*) AS n_late, count(*) FILTER (WHERE is_error) AS n_late_errors,
       max(delay) AS max_delay_seconds
FROM late WHERE delay > 600 GROUP BY log_group"""

RUNS_CTE = """
runs AS (
  SELECT run_id, execution_name, stage, attempt, timezone('UTC', started_at) AS started_at,
         timezone('UTC', ended_at) AS ended_at, status, error_message
  FROM job_runs
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY execution_name ORDER BY started_at DESC, run_id DESC) AS k
    FROM runs) WHERE k = 1
),
per_exec AS (
  SELECT execution_name,
    CASE WHEN bool_or(stage = 'publish' AND status = 'SUCCEEDED') THEN 'SUCCEEDED'
         WHEN bool_or(status = 'RUNNING') THEN 'RUNNING' ELSE 'FAILED' END AS outcome,
    min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS n_runs
  FROM runs GROUP BY execution_name
)"""

RUN_STATUS_NOTICE_SQL = "WITH " + RUNS_CTE + """
SELECT p.execution_name, p.outcome,
  CASE WHEN p.outcome = 'FAILED' THEN l.stage END AS failed_stage,
  CASE WHEN p.outcome = 'FAILED' THEN l.error_message END AS error_message,
  p.started_at, CASE WHEN p.outcome <> 'RUNNING' THEN p.ended_at END AS ended_at, p.n_runs
FROM per_exec p JOIN latest l USING (execution_name)"""

RESTART_PLAN_SQL = "WITH " + RUNS_CTE + """,
stages(stage, pos) AS (VALUES ('refine', 1), ('model', 2), ('publish', 3)),
undone AS (
  SELECT p.execution_name, s.stage, s.pos FROM per_exec p CROSS JOIN stages s
  WHERE p.outcome = 'FAILED' AND NOT EXISTS (
    SELECT 1 FROM runs r WHERE r.execution_name = p.execution_name AND r.stage = s.stage AND r.status = 'SUCCEEDED')
),
first_undone AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY execution_name ORDER BY pos) AS k FROM undone) WHERE k = 1
)
SELECT f.execution_name, f.stage AS resume_stage, l.status AS last_status,
  (SELECT count(*) FROM runs r WHERE r.execution_name = f.execution_name AND r.stage = f.stage) AS attempts_used
FROM first_undone f JOIN latest l USING (execution_name)"""

RUN_DURATION_STATS_SQL = "WITH " + RUNS_CTE + """
SELECT stage, count(*) AS n_runs,
  count(*) FILTER (WHERE status = 'SUCCEEDED') AS n_succeeded,
  count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
  count(*) FILTER (WHERE status IN ('TIMEOUT', 'STOPPED')) AS n_other,
  count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
  quantile_disc((epoch_us(ended_at) - epoch_us(started_at)) / 1e6, 0.5) FILTER (WHERE status = 'SUCCEEDED') AS p50_seconds,
  quantile_disc((epoch_us(ended_at) - epoch_us(started_at)) / 1e6, 0.95) FILTER (WHERE status = 'SUCCEEDED') AS p95_seconds
FROM runs GROUP BY stage"""

FAILED_RUNS_WITH_LOGS_SQL = "WITH " + RUNS_CTE + "," + LOGS_CTE + """,
run_errors AS (
  SELECT run_id, count(*) AS n_error_lines, min(ts) AS first_error_ts,
         arg_min(message, (ts, event_id)) AS first_message
  FROM errors WHERE is_error AND run_id IS NOT NULL GROUP BY run_id
)
SELECT r.run_id, r.execution_name, r.stage, r.attempt, r.error_message,
  coalesce(e.n_error_lines, 0) AS n_error_lines, e.first_error_ts,
  regexp_extract(e.first_message, '^([^\\r\\n]*)', 1) AS first_error_line
FROM runs r LEFT JOIN run_errors e USING (run_id) WHERE r.status = 'FAILED'"""

NOTICES_CTE = """
notices AS (
  SELECT notice_id, object_path, size_bytes, timezone('UTC', arrived_at) AS arrived_at, etag FROM object_arrivals
)"""

REUPLOAD_AUDIT_SQL = "WITH " + NOTICES_CTE + """
SELECT object_path, count(DISTINCT notice_id) AS n_writes, count(*) AS n_deliveries,
  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
  count(DISTINCT size_bytes) AS n_sizes, count(DISTINCT etag) AS n_etags,
  arg_max(size_bytes, (arrived_at, notice_id)) AS final_size
FROM notices GROUP BY object_path HAVING count(DISTINCT notice_id) >= 2"""

LATEST_OBJECT_STATE_SQL = "WITH " + NOTICES_CTE + """
SELECT object_path, arg_max(size_bytes, (arrived_at, notice_id)) AS size_bytes,
  arg_max(etag, (arrived_at, notice_id)) AS etag, max(arrived_at) AS arrived_at,
  count(DISTINCT notice_id) AS n_writes
FROM notices GROUP BY object_path"""

BATCH_ARRIVAL_LAG_SQL = "WITH " + NOTICES_CTE + ", batches AS (" + LIST_RAW_BATCHES_SQL + r"""
),
files AS (
  SELECT DISTINCT source_file,
    coalesce(nullif(regexp_extract(source_file, '(^|/)(sales_[0-9]{8}_[0-9]{6})\.json$', 2), ''),
             nullif(regexp_extract(source_file, '(^|/)(sales_[0-9]{8}_[0-9]{6})/[^/]*\.json$', 2), '')) AS batch
  FROM sales_feed
),
arrivals AS (
  SELECT f.batch, min(n.arrived_at) AS first_arrival, max(n.arrived_at) AS final_arrival
  FROM files f JOIN notices n ON n.object_path = f.source_file GROUP BY f.batch
)
SELECT b.batch, b.batch_ts, a.first_arrival, a.final_arrival,
  (epoch_us(a.final_arrival) - epoch_us(b.batch_ts)) / 1e6 AS lag_seconds,
  coalesce(EXISTS (SELECT 1 FROM batches b2 JOIN arrivals a2 USING (batch)
                   WHERE b2.batch_ts > b.batch_ts AND a2.final_arrival < a.final_arrival), false) AS out_of_order
FROM batches b LEFT JOIN arrivals a USING (batch)"""

# Silver rows: every batch's clean rows stamped with the batch's arrival.
SILVER_CTE = CLEAN_ROWS_CTE + "," + NOTICES_CTE + """,
batch_arrival AS (
  SELECT b.batch, max(n.arrived_at) AS ingested_at
  FROM (SELECT DISTINCT batch, source_file FROM batch_lines) b
  JOIN notices n ON n.object_path = b.source_file GROUP BY b.batch
),
silver AS (
  SELECT c.*, a.ingested_at, year(a.ingested_at)::INTEGER AS sales_year,
         month(a.ingested_at)::INTEGER AS sales_month, day(a.ingested_at)::INTEGER AS sales_day
  FROM clean c LEFT JOIN batch_arrival a USING (batch)
),
latest_day AS (
  SELECT sales_year, sales_month, sales_day FROM silver
  ORDER BY sales_year DESC, sales_month DESC, sales_day DESC LIMIT 1
),
silver_day AS (
  SELECT s.* FROM silver s JOIN latest_day USING (sales_year, sales_month, sales_day)
)"""

_SILVER = "WITH " + SILVER_CTE

REFINE_EVERY_BATCH_SQL = _SILVER + "\nSELECT * FROM silver"

LIST_SILVER_DAYS_SQL = _SILVER + """
SELECT sales_year, sales_month, sales_day, count(*) AS n_rows, count(DISTINCT batch) AS n_batches
FROM silver GROUP BY ALL"""

PICK_LATEST_DAY_SQL = _SILVER + """
SELECT sales_year, sales_month, sales_day, count(*) AS n_rows, count(DISTINCT batch) AS n_batches
FROM silver_day GROUP BY ALL"""

READ_SILVER_DAY_SQL = _SILVER + f"\nSELECT batch, {RECORD_COLUMNS_SQL}, ingested_at FROM silver_day"

FACT_SALES_SQL = _SILVER + """
SELECT transaction_id, date, store_id, product_id, customer_id, quantity_sold, unit_price, total_amount, payment_method
FROM silver_day"""

_DIM_TEMPLATE = """
SELECT {key}, {attrs} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
    ORDER BY date DESC NULLS LAST, transaction_id DESC NULLS LAST, {order}) AS k
  FROM silver_day) WHERE k = 1"""


def _dim_sql(key: str, attrs: list[str]) -> str:
    order = ", ".join(f"{a} DESC NULLS LAST" for a in attrs)
    return _DIM_TEMPLATE.format(key=key, attrs=", ".join(attrs), order=order)


DIM_STORE_SQL = _SILVER + _dim_sql("store_id", ["store_name", "city"])
DIM_PRODUCT_SQL = _SILVER + _dim_sql("product_id", ["product_name", "category"])
DIM_CUSTOMER_SQL = _SILVER + _dim_sql("customer_id", ["customer_name"])

STAR_REPORT_SQL = (
    _SILVER
    + ", dim_store AS ("
    + _dim_sql("store_id", ["store_name", "city"])
    + "), dim_product AS ("
    + _dim_sql("product_id", ["product_name", "category"])
    + f""")
SELECT s.city, p.category, count(*) AS n_sales, sum(f.quantity_sold)::BIGINT AS units,
  coalesce(sum(CASE WHEN isfinite(f.total_amount) THEN CAST(f.total_amount AS DECIMAL(18, 2)) END), 0)::DECIMAL(18, 2) AS revenue
FROM silver_day f JOIN dim_store s USING (store_id) JOIN dim_product p USING (product_id)
GROUP BY ALL"""
)

MODEL_LATEST_DAY_SQL = _SILVER + """
SELECT 'fact_sales' AS table_name, count(*) AS n_rows FROM silver_day
UNION ALL SELECT 'dim_store', count(DISTINCT store_id) FROM silver_day
UNION ALL SELECT 'dim_product', count(DISTINCT product_id) FROM silver_day
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM silver_day"""

TABLE_PREVIEW_SQL = (
    "SELECT * FROM (" + DIM_STORE_SQL + "\n) ORDER BY store_id LIMIT 10"
)

GOLD_CSV_ROUNDTRIP_SQL = DIM_CUSTOMER_SQL

REFERENCE_SQL = {
    "parse_raw_lines": PARSE_RAW_LINES_SQL,
    "list_raw_batches": LIST_RAW_BATCHES_SQL,
    "pick_latest_batch": PICK_LATEST_BATCH_SQL,
    "dedup_exact_rows": DEDUP_EXACT_ROWS_SQL,
    "clean_sales_rows": CLEAN_SALES_ROWS_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "total_mismatch_report": TOTAL_MISMATCH_REPORT_SQL,
    "unparsed_sale_dates": UNPARSED_SALE_DATES_SQL,
    "batch_quality_report": BATCH_QUALITY_REPORT_SQL,
    "late_and_future_sales": LATE_AND_FUTURE_SALES_SQL,
    "malformed_line_quarantine": MALFORMED_LINE_QUARANTINE_SQL,
    "daily_sales_summary": DAILY_SALES_SUMMARY_SQL,
    "monthly_store_revenue": MONTHLY_STORE_REVENUE_SQL,
    "category_mix_by_store": CATEGORY_MIX_BY_STORE_SQL,
    "payment_method_share": PAYMENT_METHOD_SHARE_SQL,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "store_monthly_rank": STORE_MONTHLY_RANK_SQL,
    "store_running_revenue": STORE_RUNNING_REVENUE_SQL,
    "month_over_month_growth": MONTH_OVER_MONTH_GROWTH_SQL,
    "price_band_histogram": PRICE_BAND_HISTOGRAM_SQL,
    "store_revenue_outliers": STORE_REVENUE_OUTLIERS_SQL,
    "dim_attribute_conflicts": DIM_ATTRIBUTE_CONFLICTS_SQL,
    "transaction_id_collisions": TRANSACTION_ID_COLLISIONS_SQL,
    "error_log_lines": ERROR_LOG_LINES_SQL,
    "error_alarm_windows": ERROR_ALARM_WINDOWS_SQL,
    "error_counts_by_group_hour": ERROR_COUNTS_BY_GROUP_HOUR_SQL,
    "error_term_breakdown": ERROR_TERM_BREAKDOWN_SQL,
    "log_delivery_dedup": LOG_DELIVERY_DEDUP_SQL,
    "late_log_events": LATE_LOG_EVENTS_SQL,
    "run_status_notice": RUN_STATUS_NOTICE_SQL,
    "restart_plan": RESTART_PLAN_SQL,
    "run_duration_stats": RUN_DURATION_STATS_SQL,
    "failed_runs_with_logs": FAILED_RUNS_WITH_LOGS_SQL,
    "reupload_audit": REUPLOAD_AUDIT_SQL,
    "latest_object_state": LATEST_OBJECT_STATE_SQL,
    "batch_arrival_lag": BATCH_ARRIVAL_LAG_SQL,
    "refine_every_batch": REFINE_EVERY_BATCH_SQL,
    "list_silver_days": LIST_SILVER_DAYS_SQL,
    "pick_latest_day": PICK_LATEST_DAY_SQL,
    "read_silver_day": READ_SILVER_DAY_SQL,
    "fact_sales": FACT_SALES_SQL,
    "dim_store": DIM_STORE_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "star_report": STAR_REPORT_SQL,
    "model_latest_day": MODEL_LATEST_DAY_SQL,
    "table_preview": TABLE_PREVIEW_SQL,
    "gold_csv_roundtrip": GOLD_CSV_ROUNDTRIP_SQL,
}

ERROR_RATE_ANOMALY_SQL = "WITH " + LOGS_CTE + """,
span AS (SELECT date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi FROM logs),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span),
counts AS (SELECT date_trunc('hour', ts) AS hour, count(*) AS n FROM errors WHERE is_error GROUP BY 1),
series AS (SELECT h.hour, coalesce(c.n, 0)::BIGINT AS n_errors FROM hours h LEFT JOIN counts c USING (hour)),
framed AS (
  SELECT hour, n_errors,
    avg(n_errors::DOUBLE) OVER w AS baseline_mean, stddev_pop(n_errors::DOUBLE) OVER w AS baseline_sd,
    count(n_errors) OVER w AS m, sum(n_errors) OVER w AS s, sum(n_errors * n_errors) OVER w AS q
  FROM series
  WINDOW w AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT hour, n_errors, baseline_mean, baseline_sd,
  coalesce(m > 0 AND n_errors >= 1 AND m * n_errors - s > 0
           AND (m * n_errors - s) * (m * n_errors - s) > 9 * (m * q - s * s), false) AS is_anomaly
FROM framed"""

SKIPPED_BATCHES_SQL = (
    "WITH lag AS ("
    + BATCH_ARRIVAL_LAG_SQL
    + """
), refines AS (
  SELECT timezone('UTC', started_at) AS started_at FROM job_runs WHERE stage = 'refine' AND status = 'SUCCEEDED'
), processed AS (
  SELECT DISTINCT (SELECT l.batch FROM lag l WHERE l.final_arrival <= r.started_at
                   ORDER BY l.batch_ts DESC, l.batch DESC LIMIT 1) AS batch
  FROM refines r
)
SELECT l.batch, l.batch_ts, l.final_arrival,
  (SELECT count(*) FROM refines r WHERE r.started_at >= l.final_arrival) AS n_runs_after
FROM lag l WHERE l.batch NOT IN (SELECT batch FROM processed WHERE batch IS NOT NULL)"""
)

DIMENSION_UPSERT_SQL = _SILVER + """,
per_day AS (
  SELECT make_date(sales_year, sales_month, sales_day) AS day, customer_id, customer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_year, sales_month, sales_day, customer_id
      ORDER BY date DESC NULLS LAST, transaction_id DESC NULLS LAST, customer_name DESC NULLS LAST) AS k
    FROM silver) WHERE k = 1
)
SELECT customer_id, max(CASE WHEN last THEN customer_name END) AS customer_name, min(day) AS first_day,
       max(day) AS last_day, count(*) AS n_days
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day DESC) = 1 AS last FROM per_day)
GROUP BY customer_id"""

STAGE_ROW_COUNTS_SQL = _SILVER + """
SELECT 'raw_lines' AS stage, (SELECT count(*) FROM parsed) AS n_rows
UNION ALL SELECT 'parsed_rows', (SELECT count(*) FROM parsed)
UNION ALL SELECT 'deduplicated_rows', (SELECT count(*) FROM deduped)
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM clean)
UNION ALL SELECT 'silver_day_rows', (SELECT count(*) FROM silver_day)
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM silver_day)"""

STAR_INTEGRITY_CHECK_SQL = """
SELECT * FROM (VALUES ('dim_store_duplicate_keys', 0::BIGINT), ('dim_product_duplicate_keys', 0::BIGINT),
  ('dim_customer_duplicate_keys', 0::BIGINT), ('fact_missing_store', 0::BIGINT), ('fact_missing_product', 0::BIGINT),
  ('fact_missing_customer', 0::BIGINT), ('fact_silver_row_difference', 0::BIGINT)) t(check_name, violations)"""

PUBLISH_WAREHOUSE_SQL = MODEL_LATEST_DAY_SQL

PUBLISH_FACT_APPEND_SQL = "SELECT table_name, CASE WHEN table_name = 'fact_sales' THEN 2 * n_rows ELSE n_rows END AS n_rows FROM (" + MODEL_LATEST_DAY_SQL + "\n)"

# The newest batch, stamped with its own arrival, alone in Silver.
LATEST_BATCH_CTE = CLEAN_ROWS_CTE + "," + NOTICES_CTE + """,
latest AS (
  SELECT batch FROM batch_lines GROUP BY batch
  ORDER BY strptime(substr(batch, 7), '%Y%m%d_%H%M%S') DESC, batch DESC LIMIT 1
),
latest_arrival AS (
  SELECT max(n.arrived_at) AS at FROM (SELECT DISTINCT source_file FROM batch_lines WHERE batch = (SELECT batch FROM latest)) f
  JOIN notices n ON n.object_path = f.source_file
),
latest_silver AS (
  SELECT c.* EXCLUDE (batch), a.at AS ingested_at, year(a.at)::INTEGER AS sales_year,
         month(a.at)::INTEGER AS sales_month, day(a.at)::INTEGER AS sales_day
  FROM clean c, latest_arrival a WHERE c.batch = (SELECT batch FROM latest)
)"""

REFINE_LATEST_BATCH_SQL = "WITH " + LATEST_BATCH_CTE + "\nSELECT * FROM latest_silver"

RUN_ALL_STAGES_SQL = "WITH " + LATEST_BATCH_CTE + """
SELECT 'raw_rows' AS stage, (SELECT count(*) FROM parsed WHERE batch = (SELECT batch FROM latest)) AS n_rows
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM latest_silver)
UNION ALL SELECT 'silver_day_rows', (SELECT count(*) FROM latest_silver)
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM latest_silver)
UNION ALL SELECT 'dim_store_rows', (SELECT count(DISTINCT store_id) FROM latest_silver)
UNION ALL SELECT 'dim_product_rows', (SELECT count(DISTINCT product_id) FROM latest_silver)
UNION ALL SELECT 'dim_customer_rows', (SELECT count(DISTINCT customer_id) FROM latest_silver)"""

RAW_SCHEMA_DRIFT_SQL = "WITH " + PARSED_LINES_CTE + """,
fields(field_name) AS (VALUES ('transaction_id'), ('date'), ('store_id'), ('store_name'), ('city'), ('product_id'),
  ('product_name'), ('category'), ('customer_id'), ('customer_name'), ('quantity_sold'), ('unit_price'),
  ('total_amount'), ('payment_method')),
obj AS (
  SELECT o.batch, o.source_file, o.line_no, o.j, list_distinct(json_keys(o.j)) AS keys, p.quantity_sold, p.unit_price, p.total_amount
  FROM objects2 o JOIN parsed p USING (source_file, line_no) WHERE o.readable
),
issues AS (
  SELECT batch, field_name, 'unknown' AS issue FROM (SELECT batch, unnest(keys) AS field_name FROM obj)
  WHERE field_name NOT IN (SELECT field_name FROM fields)
  UNION ALL
  SELECT o.batch, f.field_name, 'missing' FROM obj o CROSS JOIN fields f WHERE NOT list_contains(o.keys, f.field_name)
  UNION ALL
  SELECT batch, 'quantity_sold', 'wrong_type' FROM obj WHERE json_type(j, '$.quantity_sold') NOT IN ('NULL') AND quantity_sold IS NULL
  UNION ALL
  SELECT batch, 'unit_price', 'wrong_type' FROM obj WHERE json_type(j, '$.unit_price') NOT IN ('NULL') AND unit_price IS NULL
  UNION ALL
  SELECT batch, 'total_amount', 'wrong_type' FROM obj WHERE json_type(j, '$.total_amount') NOT IN ('NULL') AND total_amount IS NULL
)
SELECT batch, field_name, issue, count(*) AS n_lines FROM issues GROUP BY ALL"""

STREAM_DAILY_STORE_REVENUE_SQL = _CLEAN + f"""
SELECT store_id, date AS sale_date, count(*) AS n_sales, {MONEY_SQL} AS revenue
FROM clean WHERE date IS NOT NULL GROUP BY ALL"""

STREAM_NOTICE_DEDUP_SQL = "WITH " + NOTICES_CTE + """
SELECT DISTINCT notice_id, object_path, size_bytes, arrived_at, etag FROM notices"""

REFERENCE_SQL.update(
    {
        "error_rate_anomaly": ERROR_RATE_ANOMALY_SQL,
        "skipped_batches": SKIPPED_BATCHES_SQL,
        "dimension_upsert": DIMENSION_UPSERT_SQL,
        "stage_row_counts": STAGE_ROW_COUNTS_SQL,
        "star_integrity_check": STAR_INTEGRITY_CHECK_SQL,
        "publish_warehouse": PUBLISH_WAREHOUSE_SQL,
        "publish_fact_append": PUBLISH_FACT_APPEND_SQL,
        "refine_latest_batch": REFINE_LATEST_BATCH_SQL,
        "run_all_stages": RUN_ALL_STAGES_SQL,
        "raw_schema_drift": RAW_SCHEMA_DRIFT_SQL,
    }
)

# Streams end in the same state as the batch queries over the whole tables.
STREAM_REFERENCE_SQL = {
    "stream_batch_ingest": REFINE_EVERY_BATCH_SQL,
    "stream_daily_store_revenue": STREAM_DAILY_STORE_REVENUE_SQL,
}


DROP_NULL_KEYS_SQL = "WITH " + CLEAN_ROWS_CTE + f"""
SELECT batch, {RECORD_COLUMNS_SQL} FROM deduped
WHERE transaction_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL"""

POSITIVE_MEASURES_SQL = "WITH " + CLEAN_ROWS_CTE + f"\nSELECT batch, {RECORD_COLUMNS_SQL} FROM kept"

RECOMPUTE_TOTAL_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT batch, transaction_id, date, store_id, store_name, city, product_id, product_name, category, customer_id,
  customer_name, quantity_sold, unit_price, fresh_total AS total_amount, payment_method FROM kept"""

WAREHOUSE_TABLES_SQL = """
SELECT * FROM (VALUES
  ('fact_sales', 'transaction_id', 'varchar(50)'), ('fact_sales', 'date', 'date'), ('fact_sales', 'store_id', 'varchar(20)'),
  ('fact_sales', 'product_id', 'varchar(20)'), ('fact_sales', 'customer_id', 'varchar(20)'), ('fact_sales', 'quantity_sold', 'int'),
  ('fact_sales', 'unit_price', 'double'), ('fact_sales', 'total_amount', 'double'), ('fact_sales', 'payment_method', 'varchar(50)'),
  ('dim_store', 'store_id', 'varchar(20)'), ('dim_store', 'store_name', 'varchar(100)'), ('dim_store', 'city', 'varchar(100)'),
  ('dim_product', 'product_id', 'varchar(20)'), ('dim_product', 'product_name', 'varchar(100)'), ('dim_product', 'category', 'varchar(50)'),
  ('dim_customer', 'customer_id', 'varchar(20)'), ('dim_customer', 'customer_name', 'varchar(100)')
) t(table_name, column_name, data_type)"""

REFERENCE_SQL.update(
    {
        "drop_null_keys": DROP_NULL_KEYS_SQL,
        "conform_types": DROP_NULL_KEYS_SQL,
        "positive_measures": POSITIVE_MEASURES_SQL,
        "recompute_total": RECOMPUTE_TOTAL_SQL,
        "parse_sale_date": CLEAN_SALES_ROWS_SQL,
        "ingestion_stamp": REFINE_EVERY_BATCH_SQL,
        "warehouse_tables": WAREHOUSE_TABLES_SQL,
    }
)

# Field kinds of every JSON-object line of every .json file, classified by the type rules.
CATALOG_RAW_SCHEMA_SQL = """
WITH objs AS (
  SELECT line::JSON AS j FROM sales_feed
  WHERE source_file LIKE '%.json' AND json_valid(line) AND json_type(line::JSON) = 'OBJECT'
),
fields AS (SELECT e.key AS column_name, e.type AS t FROM objs, json_each(objs.j) AS e),
kinds AS (
  SELECT column_name,
    list_distinct(list(CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN 'int' WHEN t = 'DOUBLE' THEN 'frac'
                            WHEN t = 'BOOLEAN' THEN 'bool' WHEN t = 'VARCHAR' THEN 'text' ELSE 'nested' END)
                  FILTER (WHERE t <> 'NULL')) AS ks
  FROM fields GROUP BY column_name
)
SELECT column_name,
  CASE WHEN coalesce(len(ks), 0) = 0 THEN 'string'
       WHEN list_sort(ks) = ['int'] THEN 'bigint'
       WHEN list_has_all(['frac', 'int'], ks) THEN 'double'
       WHEN ks = ['bool'] THEN 'boolean'
       ELSE 'string' END AS data_type
FROM kinds"""

REFERENCE_SQL["catalog_raw_schema"] = CATALOG_RAW_SCHEMA_SQL

CUSTOMER_COHORT_RETENTION_SQL = _CLEAN + f""",
dated AS (
  SELECT *, date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort_month FROM clean WHERE date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, date)::INTEGER AS months_since,
  count(DISTINCT customer_id) AS n_customers, any_value(cohort_size) AS cohort_size,
  count(DISTINCT customer_id) / any_value(cohort_size) AS retention, {MONEY_SQL} AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

REVENUE_RESTATEMENTS_SQL = _SILVER + f""",
added AS (
  SELECT date_trunc('month', date)::DATE AS month, ingested_at::DATE AS ingestion_day, count(*) AS n_sales, {MONEY_SQL} AS revenue_added
  FROM silver WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT a.*, sum(b.revenue_added) FILTER (WHERE b.ingestion_day <= a.ingestion_day)::DECIMAL(18, 2) AS revenue_to_date,
  sum(b.revenue_added) FILTER (WHERE b.ingestion_day <= a.ingestion_day)::DOUBLE / nullif(sum(b.revenue_added), 0)::DOUBLE AS share_of_final
FROM added a JOIN added b USING (month) GROUP BY ALL"""

SILVER_BATCH_LINEAGE_SQL = _SILVER + """,
held AS (SELECT sales_year, sales_month, sales_day, batch, count(*) AS silver_rows FROM silver GROUP BY ALL),
files AS (SELECT source_file, count(*) AS n_lines FROM sales_feed GROUP BY source_file),
latest AS (
  SELECT object_path AS source_file, arg_max(notice_id, (arrived_at, notice_id)) AS notice_id, max(arrived_at) AS arrived_at
  FROM notices GROUP BY object_path
)
SELECT sales_year, sales_month, sales_day, batch, source_file, n_lines, notice_id, arrived_at, silver_rows
FROM held JOIN files ON source_file LIKE '%/' || batch || '.json' OR source_file LIKE '%/' || batch || '/%.json'
LEFT JOIN latest USING (source_file)"""

INGEST_LATENCY_BY_STAGE_SQL = "WITH " + NOTICES_CTE + """,
started AS (
  SELECT 'exec-' || substr(replace(notice_id, '-', ''), 1, 20) AS execution_name,
    arg_min(object_path, (arrived_at, notice_id)) AS object_path, min(arrived_at) AS arrived_at
  FROM notices GROUP BY 1
),
done AS (
  SELECT execution_name, stage, min(timezone('UTC', ended_at)) FILTER (WHERE status = 'SUCCEEDED') AS done_at FROM job_runs GROUP BY ALL
)
SELECT execution_name, any_value(object_path) AS object_path, any_value(arrived_at) AS arrived_at, """ + ", ".join(
    f"max(epoch_us(done_at) - epoch_us(arrived_at)) FILTER (WHERE stage = '{stage}') / 1e6 AS {stage}_seconds"
    for stage in ("crawl", "refine", "model", "publish")
) + """
FROM done LEFT JOIN started USING (execution_name) GROUP BY execution_name"""

RECONCILE_TILL_RECEIPTS_SQL = _CLEAN + """,
lake AS (
  SELECT store_id, transaction_id, reason IS NULL AS is_clean,
    coalesce(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END,
             strptime(substr(batch, 7), '%Y%m%d_%H%M%S'))::DATE AS day
  FROM judged WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL
),
sold AS (SELECT DISTINCT store_id, day, transaction_id FROM lake WHERE is_clean),
dropped AS (SELECT DISTINCT store_id, day, transaction_id FROM lake WHERE NOT is_clean),
rung AS (SELECT DISTINCT store_id, timezone('UTC', sold_at)::DATE AS day, transaction_id FROM till_receipts),
sales AS (
  SELECT store_id, day, r IS NOT NULL AS receipt, k IS NOT NULL AS clean, d IS NOT NULL AS rejected
  FROM (SELECT *, 1 AS r FROM rung) FULL JOIN (SELECT *, 1 AS k FROM sold) USING (store_id, day, transaction_id)
  LEFT JOIN (SELECT *, 1 AS d FROM dropped) USING (store_id, day, transaction_id)
)
SELECT store_id, day, count(*) FILTER (WHERE receipt AND clean) AS n_both, count(*) FILTER (WHERE receipt AND rejected AND NOT clean) AS n_rejected,
  count(*) FILTER (WHERE receipt AND NOT rejected AND NOT clean) AS n_missing, count(*) FILTER (WHERE NOT receipt) AS n_no_receipt
FROM sales GROUP BY store_id, day"""

STANDARDIZE_SALES_TEXT_SQL = _SILVER + """,
spelt AS (
  SELECT field, spelling, trim(spelling, ' ') AS bare, lower(trim(spelling, ' ')) AS name
  FROM (SELECT store_name, city, product_name, category, customer_name, payment_method FROM silver)
  UNPIVOT (spelling FOR field IN (store_name, city, product_name, category, customer_name, payment_method))
),
standards AS (
  SELECT field, name, arg_max(bare, (n, bare)) AS standard
  FROM (SELECT field, name, bare, count(*) AS n FROM spelt GROUP BY ALL) GROUP BY field, name
)
SELECT field, spelling, standard, count(*) AS n_rows FROM spelt JOIN standards USING (field, name) GROUP BY ALL"""

REFERENCE_SQL.update(
    {
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
        "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
        "silver_batch_lineage": SILVER_BATCH_LINEAGE_SQL,
        "ingest_latency_by_stage": INGEST_LATENCY_BY_STAGE_SQL,
        "reconcile_till_receipts": RECONCILE_TILL_RECEIPTS_SQL,
        "standardize_sales_text": STANDARDIZE_SALES_TEXT_SQL,
    }
)
