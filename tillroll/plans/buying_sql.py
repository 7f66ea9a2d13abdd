"""What the reports on buying return, stated in SQL."""

_PRICED = """
  priced AS (
    SELECT i.invoice_no, i.customer_id, i.invoice_date, t.stock_code, t.quantity, t.unit_price
    FROM invoices i JOIN invoice_items t ON t.invoice_no = i.invoice_no
    WHERE NOT i.is_cancelled AND t.unit_price > 0
  )"""

_PAIRS = (
    _PRICED
    + """,
  basket AS (SELECT DISTINCT invoice_no, stock_code FROM priced),
  total AS (SELECT count(DISTINCT invoice_no) AS n FROM basket),
  held AS (SELECT stock_code, count(*) AS n FROM basket GROUP BY stock_code),
  pairs AS (
    SELECT a.stock_code, b.stock_code AS other_code, count(*) AS orders_together
    FROM basket a JOIN basket b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY ALL HAVING count(*) * 100 >= (SELECT n FROM total)
  )"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_PAIRS}
SELECT p.stock_code, p.other_code, p.orders_together,
       p.orders_together / a.n AS confidence,
       (p.orders_together / a.n) / (b.n / (SELECT n FROM total)) AS lift
FROM pairs p JOIN held a ON a.stock_code = p.stock_code JOIN held b ON b.stock_code = p.other_code
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH {_PAIRS},
  owned AS (SELECT DISTINCT customer_id, stock_code FROM priced JOIN customers USING (customer_id)),
  scored AS (
    SELECT o.customer_id, p.other_code AS stock_code, sum(p.orders_together)::BIGINT AS score
    FROM owned o JOIN pairs p ON p.stock_code = o.stock_code
    WHERE NOT EXISTS (FROM owned x WHERE x.customer_id = o.customer_id AND x.stock_code = p.other_code)
    GROUP BY ALL
  )
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS item_rank,
       stock_code, score
FROM scored QUALIFY item_rank <= 5
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_PRICED},
  figures AS (
    SELECT customer_id, max(invoice_date)::DATE AS last_day, count(DISTINCT invoice_no) AS orders,
           sum(quantity * unit_price)::DECIMAL(31,2) AS revenue
    FROM priced JOIN customers USING (customer_id) GROUP BY customer_id
  )
SELECT customer_id, (max(last_day) OVER () - last_day)::INT AS recency_days, orders, revenue,
       1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score
FROM figures
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH orders AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS m
    FROM invoices WHERE NOT is_cancelled AND customer_id IS NOT NULL
  ),
  firsts AS (SELECT customer_id, min(m) AS cohort FROM orders GROUP BY customer_id),
  sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
  grid AS (
    SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(m) FROM orders), INTERVAL 1 MONTH))::DATE AS m
    FROM sizes
  )
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, date_diff('month', g.cohort, g.m) AS months_later, g.cohort_size,
       count(o.customer_id) AS active_customers, count(o.customer_id) / g.cohort_size AS retention
FROM grid g LEFT JOIN (FROM orders JOIN firsts USING (customer_id)) o ON o.cohort = g.cohort AND o.m = g.m
GROUP BY g.cohort, g.m, g.cohort_size
"""

PRICE_CHANGE_HISTORY_SQL = f"""
WITH {_PRICED},
  counted AS (SELECT stock_code, invoice_date::DATE AS day, unit_price, count(*) AS n FROM priced GROUP BY ALL),
  usual AS (
    SELECT stock_code, day, unit_price FROM counted
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY n DESC, unit_price) = 1
  )
SELECT stock_code, day AS change_date, lag(unit_price) OVER w AS old_price, unit_price AS new_price
FROM usual
WINDOW w AS (PARTITION BY stock_code ORDER BY day)
QUALIFY old_price <> new_price
"""
