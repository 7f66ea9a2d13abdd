"""Plain SQL (DuckDB dialect) statements of the checking jobs in `maintenance`.

Written independently of the Spark plans over views named after the stored
tables.  Sequential request feeds (key renames) have no statement here;
their tests replay the feed one request at a time instead.
"""

from tillroll.plans.build_sql import BUILT_TABLES_CTE

_COLUMN_RULES = [
    ("customers", "CAST(customer_id AS VARCHAR)", [("customer_id", True, None), ("country", True, 50)]),
    ("products", "stock_code", [("stock_code", True, 20), ("description", False, 225)]),
    (
        "invoices",
        "invoice_no",
        [("invoice_no", True, 10), ("invoice_date", True, None), ("customer_id", False, None), ("is_cancelled", True, None)],
    ),
    (
        "invoice_items",
        "CAST(item_id AS VARCHAR)",
        [
            ("item_id", True, None),
            ("invoice_no", True, 10),
            ("stock_code", True, 20),
            ("quantity", True, None),
            ("unit_price", True, None),
        ],
    ),
]


def _column_checks() -> str:
    parts = []
    for table, key, cols in _COLUMN_RULES:
        for col, required, length in cols:
            if required:
                parts.append(
                    f"SELECT '{table}' AS table_name, {key} AS key_value, '{col}' AS column_name, 'null' AS rule "
                    f"FROM {table} WHERE {col} IS NULL"
                )
            if length:
                parts.append(
                    f"SELECT '{table}', {key}, '{col}', 'too_long' FROM {table} WHERE length({col}) > {length}"
                )
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMNS_SQL = _column_checks()

CHECK_PRIMARY_KEY_SQL = """
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'products', upper(rtrim(stock_code)), count(*) FROM products
GROUP BY upper(rtrim(stock_code)) HAVING upper(rtrim(stock_code)) IS NULL OR count(*) > 1
UNION ALL
SELECT 'invoices', upper(rtrim(invoice_no)), count(*) FROM invoices
GROUP BY upper(rtrim(invoice_no)) HAVING upper(rtrim(invoice_no)) IS NULL OR count(*) > 1
UNION ALL
SELECT 'invoice_items', CAST(item_id AS VARCHAR), count(*) FROM invoice_items
GROUP BY item_id HAVING item_id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'invoices' AS table_name, invoice_no AS key_value, 'customer_id' AS column_name,
       CAST(customer_id AS VARCHAR) AS ref_value
FROM invoices WHERE customer_id IS NOT NULL AND customer_id NOT IN (
  SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'invoice_items', CAST(item_id AS VARCHAR), 'invoice_no', invoice_no FROM invoice_items
WHERE invoice_no IS NOT NULL AND upper(rtrim(invoice_no)) NOT IN (
  SELECT upper(rtrim(invoice_no)) FROM invoices WHERE invoice_no IS NOT NULL)
UNION ALL
SELECT 'invoice_items', CAST(item_id AS VARCHAR), 'stock_code', stock_code FROM invoice_items
WHERE stock_code IS NOT NULL AND upper(rtrim(stock_code)) NOT IN (
  SELECT upper(rtrim(stock_code)) FROM products WHERE stock_code IS NOT NULL)
"""

AUDIT_STORED_INTEGRITY_SQL = f"""
{CHECK_COLUMNS_SQL}
UNION ALL
SELECT 'customers', CAST(customer_id AS VARCHAR), 'customer_id', 'duplicate_key' FROM customers
WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'products', stock_code, 'stock_code', 'duplicate_key' FROM products
WHERE upper(rtrim(stock_code)) IN (SELECT upper(rtrim(stock_code)) FROM products GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'invoices', invoice_no, 'invoice_no', 'duplicate_key' FROM invoices
WHERE upper(rtrim(invoice_no)) IN (SELECT upper(rtrim(invoice_no)) FROM invoices GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'invoice_items', CAST(item_id AS VARCHAR), 'item_id', 'duplicate_key' FROM invoice_items
WHERE item_id IN (SELECT item_id FROM invoice_items GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT table_name, key_value, column_name, 'orphan' FROM ({CHECK_FOREIGN_KEY_SQL})
"""

DELETE_CASCADE_SQL = """
WITH d AS (SELECT upper(rtrim(invoice_no)) AS k FROM invoices WHERE customer_id = 10007)
SELECT (SELECT count(*) FROM invoices WHERE customer_id = 10007) AS invoices_deleted,
       (SELECT count(*) FROM invoice_items WHERE upper(rtrim(invoice_no)) IN (SELECT k FROM d)) AS items_deleted,
       (SELECT count(*) FROM invoices WHERE customer_id IS DISTINCT FROM 10007) AS invoices_left,
       (SELECT count(*) FROM invoice_items
        WHERE invoice_no IS NULL OR upper(rtrim(invoice_no)) NOT IN (SELECT k FROM d)) AS items_left
"""

DELETE_RESTRICT_SQL = """
WITH m AS (SELECT customer_id FROM customers WHERE upper(rtrim(country)) = 'UNSPECIFIED'),
r AS (SELECT count(*) AS referenced FROM m WHERE customer_id IN (
        SELECT customer_id FROM invoices WHERE customer_id IS NOT NULL))
SELECT (SELECT count(*) FROM m) AS matched, referenced,
       CASE WHEN referenced = 0 THEN (SELECT count(*) FROM m) ELSE 0 END AS deleted,
       referenced > 0 AS rejected
FROM r
"""

UPDATE_KEY_CASCADE_SQL = """
WITH s AS (
  SELECT (SELECT count(*) FROM products WHERE upper(rtrim(stock_code)) = '85048') AS old_rows,
         (SELECT count(*) FROM products WHERE upper(rtrim(stock_code)) = '85049') AS new_rows,
         (SELECT count(*) FROM invoice_items WHERE upper(rtrim(stock_code)) = '85048') AS item_rows
), o AS (
  SELECT CASE WHEN old_rows = 0 THEN 'not_found' WHEN new_rows > 0 THEN 'rejected' ELSE 'applied' END AS outcome,
         old_rows, item_rows FROM s
)
SELECT 'products' AS table_name, outcome, CASE WHEN outcome = 'applied' THEN old_rows ELSE 0 END AS rows_updated FROM o
UNION ALL
SELECT 'invoice_items', outcome, CASE WHEN outcome = 'applied' THEN item_rows ELSE 0 END FROM o
"""

APPEND_CHECKED_BATCH_SQL = f"""{BUILT_TABLES_CTE},
batch AS (SELECT * FROM invoices_b WHERE NOT coalesce(invoice_no LIKE 'A%', false)),
flag AS (
  SELECT (upper(rtrim(b.invoice_no)) IN (SELECT upper(rtrim(invoice_no)) FROM invoices)
          OR (b.customer_id IS NOT NULL AND b.customer_id NOT IN (SELECT customer_id FROM customers))) AS bad
  FROM batch b
)
SELECT count(*) AS rows_offered, count(*) FILTER (WHERE bad) AS violations,
       CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN count(*) ELSE 0 END AS rows_appended
FROM flag
"""

APPLY_DELETE_REQUESTS_SQL = """
WITH req AS (
  SELECT request_id, entity, key_value, lower(trim(entity)) AS e,
         CASE WHEN lower(trim(entity)) = 'customer' THEN
              CASE WHEN TRY_CAST(trim(key_value) AS DECIMAL(38,6)) = floor(TRY_CAST(trim(key_value) AS DECIMAL(38,6)))
                   THEN CAST(CAST(TRY_CAST(trim(key_value) AS DECIMAL(38,6)) AS DECIMAL(38,0)) AS VARCHAR) END
              ELSE upper(trim(key_value)) END AS k
  FROM delete_requests
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e, k ORDER BY request_id) > 1 AS dup FROM req
), inv AS (
  SELECT r.request_id, count(DISTINCT i.invoice_no) AS parents FROM ranked r
  JOIN invoices i ON upper(trim(i.invoice_no)) = r.k
  WHERE NOT r.dup AND r.e = 'invoice' GROUP BY r.request_id
), gone AS (
  SELECT DISTINCT r.k FROM ranked r JOIN invoices i ON upper(trim(i.invoice_no)) = r.k
  WHERE NOT r.dup AND r.e = 'invoice'
), inv_rows AS (
  SELECT inv.request_id, inv.parents + (
    SELECT count(*) FROM invoice_items ii JOIN ranked r2 ON upper(trim(ii.invoice_no)) = r2.k
    WHERE r2.request_id = inv.request_id) AS n
  FROM inv
), inv_left AS (
  SELECT * FROM invoices WHERE invoice_no IS NULL OR upper(trim(invoice_no)) NOT IN (SELECT k FROM gone)
), items_left AS (
  SELECT * FROM invoice_items WHERE invoice_no IS NULL OR upper(trim(invoice_no)) NOT IN (SELECT k FROM gone)
), decided AS (
  SELECT request_id, 'deleted' AS o, n AS rows FROM inv_rows
  UNION ALL
  SELECT r.request_id,
         CASE WHEN r.k IN (SELECT CAST(customer_id AS VARCHAR) FROM inv_left WHERE customer_id IS NOT NULL)
              THEN 'rejected' ELSE 'deleted' END,
         CASE WHEN r.k IN (SELECT CAST(customer_id AS VARCHAR) FROM inv_left WHERE customer_id IS NOT NULL)
              THEN 0 ELSE 1 END
  FROM ranked r WHERE NOT r.dup AND r.e = 'customer'
    AND r.k IN (SELECT CAST(customer_id AS VARCHAR) FROM customers)
  UNION ALL
  SELECT r.request_id,
         CASE WHEN r.k IN (SELECT upper(trim(stock_code)) FROM items_left) THEN 'rejected' ELSE 'deleted' END,
         CASE WHEN r.k IN (SELECT upper(trim(stock_code)) FROM items_left) THEN 0 ELSE 1 END
  FROM ranked r WHERE NOT r.dup AND r.e = 'product'
    AND r.k IN (SELECT upper(trim(stock_code)) FROM products)
)
SELECT r.request_id, r.entity, r.key_value,
       CASE WHEN r.dup THEN 'duplicate' ELSE coalesce(d.o, 'not_found') END AS outcome,
       CASE WHEN r.dup THEN 0 ELSE coalesce(d.rows, 0) END AS rows_deleted
FROM ranked r LEFT JOIN decided d ON d.request_id = r.request_id
"""

MERGE_EXPORT_INTO_DATABASE_SQL = f"""{BUILT_TABLES_CTE},
c AS (
  SELECT s.customer_id AS sid, b.customer_id AS bid, s.country AS sc, b.country AS bc
  FROM customers s FULL JOIN customers_b b ON s.customer_id = b.customer_id
),
new_items AS (
  SELECT invoice_no, stock_code, quantity, unit_price FROM items_p
  EXCEPT
  SELECT upper(rtrim(invoice_no)), upper(rtrim(stock_code)), quantity, unit_price FROM invoice_items
)
SELECT 'customers' AS table_name, count(sid) AS rows_before, count(*) FILTER (WHERE sid IS NULL) AS rows_added,
       count(*) FILTER (WHERE sid IS NOT NULL AND bc IS NOT NULL
                        AND upper(strip_accents(rtrim(bc))) > upper(strip_accents(rtrim(sc)))) AS rows_changed,
       count(*) AS rows_after
FROM c
UNION ALL
SELECT 'products', (SELECT count(*) FROM products),
       (SELECT count(*) FROM products_p WHERE upper(rtrim(stock_code)) NOT IN
          (SELECT upper(rtrim(stock_code)) FROM products)), 0,
       (SELECT count(*) FROM products) + (SELECT count(*) FROM products_p WHERE upper(rtrim(stock_code)) NOT IN
          (SELECT upper(rtrim(stock_code)) FROM products))
UNION ALL
SELECT 'invoices', (SELECT count(*) FROM invoices),
       (SELECT count(*) FROM invoices_p WHERE upper(rtrim(invoice_no)) NOT IN
          (SELECT upper(rtrim(invoice_no)) FROM invoices)), 0,
       (SELECT count(*) FROM invoices) + (SELECT count(*) FROM invoices_p WHERE upper(rtrim(invoice_no)) NOT IN
          (SELECT upper(rtrim(invoice_no)) FROM invoices))
UNION ALL
SELECT 'invoice_items', (SELECT count(*) FROM invoice_items), (SELECT count(*) FROM new_items), 0,
       (SELECT count(*) FROM invoice_items) + (SELECT count(*) FROM new_items)
"""
