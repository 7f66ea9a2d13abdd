"""Plain SQL (DuckDB dialect) statements of the build jobs in `build`.

Written independently of the Spark plans over a view named retail_export.
"""

from tillroll.plans.profile_sql import STAGING_CTE, blank, customer, datetime_, fold, price, quantity

_CUSTOMERS = f"""
customers_b AS (
  SELECT customer_id, sp AS country FROM (
    SELECT {customer('customer_id')} AS customer_id, {fold('country')} AS f, rtrim(country) AS sp FROM stg)
  WHERE customer_id IS NOT NULL AND f <> ''
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY f DESC, sp DESC) = 1
)
"""

_MODAL = f"""
desc_counts AS (
  SELECT upper(rtrim(stock_code)) AS stock_code, {fold('description')} AS fdesc,
         count(*) AS lines, min(rtrim(description)) AS spelling
  FROM stg WHERE NOT {blank('description')} AND stock_code IS NOT NULL GROUP BY 1, 2
),
modal AS (
  SELECT stock_code, spelling AS description FROM desc_counts
  QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY lines DESC, fdesc) = 1
)
"""

_PRODUCTS = """
products_b AS (
  SELECT c.stock_code, m.description
  FROM (SELECT DISTINCT upper(rtrim(stock_code)) AS stock_code FROM stg WHERE stock_code IS NOT NULL) c
  LEFT JOIN modal m ON m.stock_code = c.stock_code
)
"""

_INVOICES = f"""
invoices_b AS (
  SELECT invoice_no, invoice_date, {customer('ctext')} AS customer_id,
         coalesce(invoice_no LIKE 'C%', false) AS is_cancelled
  FROM (
    SELECT upper(rtrim(invoice)) AS invoice_no, max({datetime_('invoice_date')}) AS invoice_date,
           max(CASE WHEN NOT {blank('customer_id')} THEN rtrim(customer_id) END) AS ctext
    FROM stg GROUP BY 1)
  WHERE invoice_date IS NOT NULL
)
"""

_ITEMS = f"""
items_b AS (
  SELECT DISTINCT * FROM (
    SELECT upper(rtrim(invoice)) AS invoice_no, upper(rtrim(stock_code)) AS stock_code,
           {quantity('quantity')} AS quantity, {price('price')} AS unit_price FROM stg)
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
)
"""

_PURGED = """
invoices_p AS (SELECT * FROM invoices_b WHERE NOT coalesce(invoice_no LIKE 'A%', false)),
items_p AS (
  SELECT * FROM items_b WHERE invoice_no NOT IN (
    SELECT invoice_no FROM invoices_b WHERE invoice_no LIKE 'A%')
),
products_p AS (SELECT * FROM products_b WHERE stock_code IS DISTINCT FROM 'B')
"""

# The built tables before (_b) and after (_p) the bad-debt purge, as common table expressions.
BUILT_TABLES_CTE = f"WITH {STAGING_CTE}, {_CUSTOMERS}, {_MODAL}, {_PRODUCTS}, {_INVOICES}, {_ITEMS}, {_PURGED}"
_ALL = BUILT_TABLES_CTE

BUILD_CUSTOMERS_SQL = f"{_ALL} SELECT customer_id, country FROM customers_b"
MODAL_DESCRIPTIONS_SQL = f"{_ALL} SELECT stock_code, description FROM modal"
BUILD_PRODUCTS_SQL = f"{_ALL} SELECT stock_code, description FROM products_b"
BUILD_INVOICES_SQL = f"{_ALL} SELECT invoice_no, invoice_date, customer_id, is_cancelled FROM invoices_b"
BUILD_INVOICE_ITEMS_SQL = f"{_ALL} SELECT invoice_no, stock_code, quantity, unit_price FROM items_b"

TRACE_EXPORT_LINES_SQL = f"""{_ALL},
  made AS (
    SELECT source_file, line_no, received_at, upper(rtrim(invoice)) AS invoice_no, upper(rtrim(stock_code)) AS code,
           {quantity('quantity')} AS q, {price('price')} AS p
    FROM stg
  ),
  judged AS (
    SELECT *, CASE WHEN q IS NULL OR p IS NULL THEN 'untyped'
                   WHEN invoice_no LIKE 'A%' AND invoice_no IN (SELECT invoice_no FROM invoices_b) THEN 'bad_debt'
              END AS left_out,
           first_value(source_file) OVER w AS f, first_value(line_no) OVER w AS l
    FROM made WINDOW w AS (PARTITION BY invoice_no, code, q, p ORDER BY received_at, source_file, line_no)
  )
SELECT source_file, line_no,
       coalesce(left_out, CASE WHEN source_file = f AND line_no = l THEN 'item' ELSE 'repeated' END) AS outcome,
       CASE WHEN left_out IS NULL THEN f END AS item_file, CASE WHEN left_out IS NULL THEN l END AS item_line
FROM judged
"""

RETYPE_STAGING_COLUMNS_SQL = f"""
WITH {STAGING_CTE}
SELECT source_file, line_no, upper(rtrim(invoice)) AS invoice, upper(rtrim(stock_code)) AS stock_code,
       description, {quantity('quantity')} AS quantity, {datetime_('invoice_date')} AS invoice_date,
       {price('price')} AS unit_price, {customer('customer_id')} AS customer_id, country
FROM stg
"""

TABLE_ROW_COUNTS_SQL = f"""{_ALL}
SELECT (SELECT count(*) FROM customers_b) AS customer_rows, (SELECT count(*) FROM products_b) AS product_rows,
       (SELECT count(*) FROM invoices_b) AS invoice_rows, (SELECT count(*) FROM items_b) AS invoice_item_rows
"""

PURGE_BAD_DEBT_SQL = f"""{_ALL}
SELECT 'invoices' AS table_name, (SELECT count(*) FROM invoices_b) - (SELECT count(*) FROM invoices_p) AS rows_removed
UNION ALL
SELECT 'invoice_items', (SELECT count(*) FROM items_b) - (SELECT count(*) FROM items_p)
UNION ALL
SELECT 'products', (SELECT count(*) FROM products_b) - (SELECT count(*) FROM products_p)
"""

PURGE_LEFTOVERS_SQL = f"""{_ALL}
SELECT (SELECT count(*) FROM invoices_p WHERE invoice_no LIKE 'A%') AS bad_debt_invoices,
       (SELECT count(*) FROM items_p WHERE stock_code = 'B') AS bad_debt_items,
       (SELECT count(*) FROM products_p WHERE stock_code = 'B') AS bad_debt_products
"""

FINAL_AUDIT_SQL = f"""{_ALL}
SELECT (SELECT count(*) FROM customers_b) AS customer_rows, (SELECT count(*) FROM products_p) AS product_rows,
       (SELECT count(*) FROM invoices_p) AS invoice_rows, (SELECT count(*) FROM items_p) AS invoice_item_rows,
       (SELECT count(*) FROM invoices_p WHERE invoice_no LIKE 'A%') AS leftover_bad_debt_invoices
"""

REPORT_TOP_CUSTOMERS_SQL = f"""{_ALL}
SELECT c.customer_id, c.country, count(DISTINCT i.invoice_no) AS total_orders,
       CAST(sum(ii.quantity * ii.unit_price) AS DECIMAL(31,2)) AS lifetime_revenue
FROM customers_b c
JOIN invoices_p i ON c.customer_id = i.customer_id
JOIN items_p ii ON ii.invoice_no = i.invoice_no
WHERE NOT i.is_cancelled AND ii.unit_price > 0
GROUP BY c.customer_id, c.country
ORDER BY lifetime_revenue DESC, c.customer_id
LIMIT 10
"""

LOAD_EXPORT_FILES_SQL = f"WITH {STAGING_CTE} SELECT * FROM stg"

QUARANTINE_INVALID_LINES_SQL = f"""
WITH {STAGING_CTE},
r AS (
  SELECT source_file, line_no, 'invoice' AS column_name, 'required' AS rule, invoice AS value FROM stg WHERE {blank('invoice')}
  UNION ALL SELECT source_file, line_no, 'invoice', 'too_long', invoice FROM stg WHERE length(rtrim(invoice)) > 10
  UNION ALL SELECT source_file, line_no, 'stock_code', 'required', stock_code FROM stg WHERE {blank('stock_code')}
  UNION ALL SELECT source_file, line_no, 'stock_code', 'too_long', stock_code FROM stg WHERE length(rtrim(stock_code)) > 20
  UNION ALL SELECT source_file, line_no, 'description', 'too_long', description FROM stg WHERE length(description) > 225
  UNION ALL SELECT source_file, line_no, 'quantity', 'bad_type', quantity FROM stg WHERE {quantity('quantity')} IS NULL
  UNION ALL SELECT source_file, line_no, 'price', 'bad_type', price FROM stg WHERE {price('price')} IS NULL
  UNION ALL SELECT source_file, line_no, 'invoice_date', 'bad_type', invoice_date FROM stg WHERE {datetime_('invoice_date')} IS NULL
  UNION ALL SELECT source_file, line_no, 'customer_id', 'bad_type', customer_id FROM stg
    WHERE NOT {blank('customer_id')} AND NOT regexp_matches(split_part(rtrim(customer_id), '.', 1), '^[0-9]+$')
  UNION ALL SELECT source_file, line_no, 'country', 'too_long', country FROM stg WHERE length(country) > 50
)
SELECT * FROM r
"""
