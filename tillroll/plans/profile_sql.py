"""Plain SQL (DuckDB dialect) statements of the profiling jobs in `profile`.

Written independently of the Spark plans over a view named retail_export,
so tests can check each job against a second engine.
"""

# Staging: the export with each (source_file, line_no) once.
STAGING_CTE = """
stg AS (
  SELECT * FROM retail_export
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
)
"""


def blank(x: str) -> str:
    return f"({x} IS NULL OR rtrim({x}) = '')"


def fold(x: str) -> str:
    return f"upper(strip_accents(rtrim({x})))"


def quantity(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^-?[0-9]+$') THEN TRY_CAST({x} AS INTEGER) END)"


def price(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^-?[0-9]+(\\.[0-9]+)?$') "
        f"AND length(replace(split_part({x}, '.', 1), '-', '')) <= 8 "
        f"THEN TRY_CAST({x} AS DECIMAL(10,2)) END)"
    )


def datetime_(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN TRY_CAST({x} AS TIMESTAMP) END)"
    )


def customer(x: str) -> str:
    head = f"split_part(rtrim({x}), '.', 1)"
    return f"(CASE WHEN NOT {blank(x)} AND regexp_matches({head}, '^[0-9]+$') THEN TRY_CAST({head} AS BIGINT) END)"


STAGING_ROW_COUNT_SQL = f"WITH {STAGING_CTE} SELECT count(*) AS row_count FROM stg"

MISSING_VALUES_SQL = f"""
WITH {STAGING_CTE}
SELECT CAST(sum(CASE WHEN {blank('description')} THEN 1 ELSE 0 END) AS BIGINT) AS missing_description,
       CAST(sum(CASE WHEN {blank('customer_id')} THEN 1 ELSE 0 END) AS BIGINT) AS missing_customer_id
FROM stg
"""

CANCELLED_ROWS_SQL = f"""
WITH {STAGING_CTE}
SELECT CAST(sum(CASE WHEN upper(invoice) LIKE 'C%' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_invoice_rows
FROM stg
"""

INVALID_AMOUNTS_SQL = f"""
WITH {STAGING_CTE}
SELECT CAST(sum(CASE WHEN {quantity('quantity')} < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_quantity_rows,
       CAST(sum(CASE WHEN {price('price')} <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_or_negative_price_rows
FROM stg
"""

DESCRIPTION_VARIANTS_SQL = f"""
WITH {STAGING_CTE}
SELECT upper(rtrim(stock_code)) AS stock_code, count(DISTINCT {fold('description')}) AS description_variants
FROM stg GROUP BY 1 HAVING count(DISTINCT {fold('description')}) > 1
ORDER BY 2 DESC, 1
LIMIT 10
"""

_DUP_COLS = ["invoice", "stock_code", "quantity", "invoice_date", "price", "customer_id", "country"]

DUPLICATE_ROWS_SQL = f"""
WITH {STAGING_CTE}
SELECT {', '.join(f'{fold(c)} AS {c}' for c in _DUP_COLS)}, count(*) AS occurrences
FROM stg GROUP BY ALL HAVING count(*) > 1
ORDER BY occurrences DESC, {', '.join(f'{c} NULLS FIRST' for c in _DUP_COLS)}
LIMIT 10
"""

MALFORMED_CUSTOMER_IDS_SQL = f"""
WITH {STAGING_CTE}
SELECT DISTINCT rtrim(customer_id) AS customer_id FROM stg
WHERE NOT {blank('customer_id')} AND rtrim(customer_id) NOT LIKE '%.0'
"""

DATE_RANGE_SQL = f"""
WITH {STAGING_CTE}
SELECT min(CASE WHEN NOT {blank('invoice_date')} THEN invoice_date END) AS earliest,
       max(CASE WHEN NOT {blank('invoice_date')} THEN invoice_date END) AS latest
FROM stg
"""

VALIDATION_SUMMARY_SQL = f"""
WITH {STAGING_CTE},
one AS (
  SELECT count(*) AS row_count,
    CAST(sum(CASE WHEN {blank('description')} THEN 1 ELSE 0 END) AS BIGINT) AS missing_description,
    CAST(sum(CASE WHEN {blank('customer_id')} THEN 1 ELSE 0 END) AS BIGINT) AS missing_customer_id,
    CAST(sum(CASE WHEN upper(invoice) LIKE 'C%' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_invoice_rows,
    CAST(sum(CASE WHEN {quantity('quantity')} < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_quantity_rows,
    CAST(sum(CASE WHEN {price('price')} <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_or_negative_price_rows,
    min(CASE WHEN NOT {blank('invoice_date')} THEN invoice_date END) AS earliest,
    max(CASE WHEN NOT {blank('invoice_date')} THEN invoice_date END) AS latest
  FROM stg
),
v AS (
  SELECT count(*) AS codes_with_variants FROM (
    SELECT upper(rtrim(stock_code)) FROM stg GROUP BY 1 HAVING count(DISTINCT {fold('description')}) > 1)
),
d AS (
  SELECT count(*) AS duplicate_groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_in_duplicate_groups FROM (
    SELECT count(*) AS n FROM stg GROUP BY {', '.join(fold(c) for c in _DUP_COLS)} HAVING count(*) > 1)
),
m AS (
  SELECT count(DISTINCT rtrim(customer_id)) AS malformed_customer_ids FROM stg
  WHERE NOT {blank('customer_id')} AND rtrim(customer_id) NOT LIKE '%.0'
)
SELECT row_count, missing_description, missing_customer_id, cancelled_invoice_rows,
       negative_quantity_rows, zero_or_negative_price_rows, codes_with_variants, duplicate_groups,
       rows_in_duplicate_groups, malformed_customer_ids, earliest, latest
FROM one, v, d, m
"""

FILE_QUALITY_PROFILE_SQL = f"""
WITH {STAGING_CTE}
SELECT source_file, max(received_at) AS received_at, count(*) AS lines,
  CAST(sum(CASE WHEN {blank('description')} THEN 1 ELSE 0 END) AS BIGINT) AS missing_description,
  CAST(sum(CASE WHEN {blank('customer_id')} THEN 1 ELSE 0 END) AS BIGINT) AS missing_customer_id,
  CAST(sum(CASE WHEN upper(invoice) LIKE 'C%' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_rows,
  CAST(sum(CASE WHEN {quantity('quantity')} < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_quantity_rows,
  CAST(sum(CASE WHEN {price('price')} <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_or_negative_price_rows,
  count(DISTINCT upper(rtrim(invoice))) AS invoices
FROM stg GROUP BY source_file
"""

REDELIVERED_FILES_SQL = """
WITH per_line AS (SELECT source_file, line_no, count(*) AS n FROM retail_export GROUP BY 1, 2)
SELECT source_file, count(*) AS distinct_lines, CAST(sum(n) AS BIGINT) AS landed_rows,
       CAST(max(n) AS BIGINT) AS copies
FROM per_line GROUP BY source_file HAVING max(n) > 1
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""
WITH {STAGING_CTE},
l AS (SELECT {customer('customer_id')} AS customer_id, {fold('country')} AS c FROM stg)
SELECT customer_id, count(DISTINCT c) AS country_count, max(c) AS kept_country
FROM l WHERE customer_id IS NOT NULL AND c <> ''
GROUP BY customer_id HAVING count(DISTINCT c) > 1
"""
