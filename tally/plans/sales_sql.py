"""SQL statements (DuckDB dialect) for the sales reports, over the landing log table
register_files. Each constant states what the report of the same name returns; the tests
compare the Spark reports with it."""

# Text of a JSON field as the reports hold it: a string as written, any other value as its
# JSON text, NULL when missing or null.
def _text(doc: str, path: str) -> str:
    return (f"CASE json_type({doc}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
            f"WHEN 'NULL' THEN NULL ELSE json_extract({doc}, '{path}')::VARCHAR END")


def _amount(text: str) -> str:
    stripped = rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"
    return (rf"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+(\.[0-9]+)?') "
            f"THEN try_cast({stripped} AS DECIMAL(18,4)) END")


# Current files, parsed documents, malformed files, purchases and item lines.
DOCUMENT_STAGES = f"""
WITH current_files AS (
  SELECT * FROM register_files
  WHERE suffix(file_name, '.json') AND NOT starts_with(file_name, '_')
        AND NOT starts_with(file_name, '.')
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1),
parsed AS (
  SELECT file_id, file_name, closed_at, arrived_at,
         CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM current_files),
purchase_list AS (
  SELECT p.file_id, t.pos - 1 AS purchase_pos, t.purchase
  FROM parsed p, unnest(json_extract(p.doc, '$.compras[*]')) WITH ORDINALITY AS t(purchase, pos)
  WHERE json_type(p.doc) = 'OBJECT' AND json_type(p.doc, '$.compras') = 'ARRAY'),
item_list AS (
  SELECT l.file_id, l.purchase_pos, t.pos - 1 AS item_pos, t.item
  FROM purchase_list l, unnest(json_extract(l.purchase, '$[*]')) WITH ORDINALITY AS t(item, pos)
  WHERE json_type(l.purchase) = 'ARRAY'),
bad AS (
  SELECT file_id FROM parsed
  WHERE doc IS NULL OR json_type(doc) <> 'OBJECT'
        OR coalesce(json_type(doc, '$.compras'), 'NULL') NOT IN ('ARRAY', 'NULL')
  UNION SELECT file_id FROM purchase_list WHERE json_type(purchase) NOT IN ('ARRAY', 'NULL')
  UNION SELECT file_id FROM item_list WHERE json_type(item) NOT IN ('OBJECT', 'NULL')),
good AS (
  SELECT *, {_text('doc', '$.numero_caja')} AS register_id
  FROM parsed WHERE file_id NOT IN (SELECT file_id FROM bad)),
sizes AS (
  SELECT g.file_id, g.file_name, g.register_id,
         (CASE WHEN json_type(g.doc, '$.compras') = 'ARRAY'
               THEN json_array_length(g.doc, '$.compras') END)::INT AS n_purchases,
         (CASE WHEN json_type(g.doc, '$.compras') = 'ARRAY'
               THEN coalesce((SELECT sum(CASE WHEN json_type(l.purchase) = 'ARRAY'
                                              THEN json_array_length(l.purchase) ELSE 0 END)
                              FROM purchase_list l WHERE l.file_id = g.file_id), 0) END)::INT AS n_items,
         g.closed_at
  FROM good g),
purchases AS (
  SELECT l.file_id, g.register_id, l.purchase_pos::INT AS purchase_pos,
         (CASE WHEN json_type(l.purchase) = 'ARRAY' THEN json_array_length(l.purchase) END)::INT AS n_items
  FROM purchase_list l JOIN good g ON l.file_id = g.file_id),
items AS (
  SELECT i.file_id, g.register_id, i.purchase_pos::INT AS purchase_pos, i.item_pos::INT AS item_pos,
         {_text('i.item', '$.cantidad')} AS quantity,
         {_text('i.item', '$.nombre')} AS product,
         {_text('i.item', '$.precio_unitario')} AS unit_price,
         g.closed_at
  FROM item_list i JOIN good g ON i.file_id = g.file_id),
valued AS (
  SELECT *, {_amount('quantity')} AS q, {_amount('unit_price')} AS p FROM items),
lines AS (
  SELECT *, CAST(trunc(q::DECIMAL(20,4) * p) AS BIGINT) AS line_total FROM valued),
products AS (
  SELECT product, CAST(trunc(sum(q)) AS BIGINT) AS units, CAST(sum(line_total) AS BIGINT) AS revenue
  FROM lines GROUP BY product),
registers AS (
  SELECT register_id, CAST(sum(line_total) AS BIGINT) AS sales FROM lines GROUP BY register_id),
t1 AS (SELECT register_id, sales FROM registers ORDER BY sales DESC NULLS LAST, register_id ASC NULLS FIRST LIMIT 1),
t2 AS (SELECT register_id, sales FROM registers ORDER BY sales ASC NULLS FIRST, register_id ASC NULLS FIRST LIMIT 1),
t3 AS (SELECT product, units FROM products ORDER BY units DESC NULLS LAST, product ASC NULLS FIRST LIMIT 1),
t4 AS (SELECT product, revenue FROM products ORDER BY revenue DESC NULLS LAST, product ASC NULLS FIRST LIMIT 1),
t5 AS (
  SELECT p.pct::INT AS pct, r.register_id, r.sales
  FROM (SELECT *, row_number() OVER (ORDER BY sales ASC NULLS FIRST, register_id ASC NULLS FIRST) - 1 AS pos,
               count(*) OVER () AS n FROM registers) r
  JOIN (VALUES (25), (50), (75)) p(pct) ON r.pos = (p.pct * r.n) // 100),
found AS (
  SELECT 'caja_mas_ventas' AS metric, register_id AS value FROM t1
  UNION ALL SELECT 'caja_menos_ventas', register_id FROM t2
  UNION ALL SELECT concat('percen_', pct, '_cajas'), register_id FROM t5
  UNION ALL SELECT 'prod_mas_vendido', product FROM t3
  UNION ALL SELECT 'prod_mayor_ingreso', product FROM t4),
metrics AS (
  SELECT l.metric, f.value
  FROM (VALUES ('caja_mas_ventas'), ('caja_menos_ventas'), ('percen_25_cajas'), ('percen_50_cajas'),
               ('percen_75_cajas'), ('prod_mas_vendido'), ('prod_mayor_ingreso')) l(metric)
  LEFT JOIN found f ON l.metric = f.metric)
"""

DOCUMENT_SIZES = DOCUMENT_STAGES + "SELECT file_id, file_name, register_id, n_purchases, n_items FROM sizes"
MALFORMED_FILES = DOCUMENT_STAGES + """
SELECT file_id, file_name, arrived_at FROM parsed WHERE file_id IN (SELECT file_id FROM bad)"""
PURCHASES = DOCUMENT_STAGES + "SELECT * FROM purchases"
ITEMS = DOCUMENT_STAGES + """
SELECT file_id, register_id, purchase_pos, item_pos, quantity, product, unit_price FROM items"""
LINE_TOTALS = DOCUMENT_STAGES + """
SELECT file_id, register_id, purchase_pos, item_pos, quantity, product, unit_price, line_total FROM lines"""
INVALID_ITEMS = DOCUMENT_STAGES + """
SELECT file_id, purchase_pos, item_pos, register_id, product, quantity, unit_price,
       CASE WHEN q IS NULL THEN 'quantity' ELSE 'unit_price' END AS reason
FROM lines WHERE line_total IS NULL"""
PRODUCTS_BOUGHT_TOGETHER = DOCUMENT_STAGES + """
, n AS (SELECT count(*) AS n FROM purchases WHERE n_items > 0),
bought AS (SELECT DISTINCT file_id, purchase_pos, product FROM lines WHERE product IS NOT NULL),
single AS (SELECT product, count(*) AS purchases FROM bought GROUP BY product),
pair AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS purchases
  FROM bought a JOIN bought b ON a.file_id = b.file_id AND a.purchase_pos = b.purchase_pos AND a.product < b.product
  GROUP BY ALL)
SELECT product_a, product_b, pair.purchases, a.purchases AS purchases_a, b.purchases AS purchases_b,
       pair.purchases::DOUBLE * n / (a.purchases::DOUBLE * b.purchases) AS lift
FROM pair JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b, n
WHERE 1000 * pair.purchases >= n"""
HOURLY_LOADS = DOCUMENT_STAGES + """
SELECT date_trunc('hour', p.arrived_at) AS batch_start, count(*) AS files, count(b.file_id) AS malformed,
       min(b.file_id) AS first_malformed, CASE WHEN count(b.file_id) = 0 THEN 'loaded' ELSE 'refused' END AS status,
       CASE WHEN count(b.file_id) = 0 THEN sum(l.value)::BIGINT END AS sales
FROM parsed p LEFT JOIN bad b ON p.file_id = b.file_id
     LEFT JOIN (SELECT file_id, sum(line_total) AS value FROM lines GROUP BY file_id) l ON p.file_id = l.file_id
GROUP BY 1"""
PURCHASE_TOTALS = DOCUMENT_STAGES + """
SELECT file_id, purchase_pos, register_id, count(*) AS n_items, sum(line_total)::BIGINT AS value
FROM lines GROUP BY file_id, purchase_pos, register_id"""
BASKET_SIZES = DOCUMENT_STAGES + """
SELECT n_items, count(*) AS purchases FROM (
  SELECT file_id, purchase_pos, count(*) AS n_items FROM lines GROUP BY file_id, purchase_pos)
GROUP BY n_items"""
BATCHES_APRIL_OVERLAP = DOCUMENT_STAGES + """
SELECT 'a' AS batch, file_id, register_id, n_purchases FROM sizes
WHERE closed_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
UNION ALL
SELECT 'b', file_id, register_id, n_purchases FROM sizes
WHERE closed_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'"""
REGISTER_COUNT = DOCUMENT_STAGES + "SELECT count(*) AS n FROM registers"
PRODUCT_UNITS = DOCUMENT_STAGES + "SELECT product, units FROM products"
PRODUCT_REVENUE = DOCUMENT_STAGES + "SELECT product, revenue FROM products"
REGISTER_TOTALS = DOCUMENT_STAGES + "SELECT * FROM registers"
TOP_REGISTER = DOCUMENT_STAGES + "SELECT * FROM t1"
BOTTOM_REGISTER = DOCUMENT_STAGES + "SELECT * FROM t2"
TOP_PRODUCT_BY_UNITS = DOCUMENT_STAGES + "SELECT * FROM t3"
TOP_PRODUCT_BY_REVENUE = DOCUMENT_STAGES + "SELECT * FROM t4"
REGISTER_QUARTILE_POSITIONS = DOCUMENT_STAGES + "SELECT * FROM t5"
HEADLINE_METRICS = DOCUMENT_STAGES + "SELECT * FROM metrics"
REGISTER_REPORT_LINES = DOCUMENT_STAGES + """
SELECT (row_number() OVER (ORDER BY sales DESC NULLS LAST, register_id ASC NULLS FIRST))::INT AS pos,
       register_id, sales
FROM registers"""
PRODUCT_LEADERBOARD_TOP_10 = DOCUMENT_STAGES + """
SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, product ASC NULLS FIRST))::INT AS pos,
       product, revenue, units
FROM products ORDER BY pos LIMIT 10"""
REGISTER_PRODUCT_TOTALS = DOCUMENT_STAGES + """
SELECT register_id, product, trunc(sum(q))::BIGINT AS units, sum(line_total)::BIGINT AS revenue
FROM lines GROUP BY register_id, product"""
TOP_THREE_PRODUCTS_PER_REGISTER = DOCUMENT_STAGES + """
SELECT register_id, product, revenue, rank FROM (
  SELECT register_id, product, revenue,
         (rank() OVER (PARTITION BY register_id ORDER BY revenue DESC NULLS LAST))::INT AS rank
  FROM (SELECT register_id, product, sum(line_total)::BIGINT AS revenue
        FROM lines GROUP BY register_id, product))
WHERE rank <= 3"""
DAILY_REGISTER_SALES = DOCUMENT_STAGES + """
SELECT register_id, timezone('UTC', closed_at)::DATE AS day, sum(line_total)::BIGINT AS sales,
       count(DISTINCT file_id) AS files
FROM lines GROUP BY register_id, timezone('UTC', closed_at)::DATE"""
LATE_FILES = DOCUMENT_STAGES + """
SELECT file_id, file_name, closed_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(closed_at)) / 3600000000.0 AS delay_hours
FROM current_files WHERE epoch_us(arrived_at) - epoch_us(closed_at) > 86400000000"""
PRODUCT_NAME_VARIANTS = DOCUMENT_STAGES + r"""
SELECT norm, product, lines FROM (
  SELECT product, count(*) AS lines,
         trim(regexp_replace(lower(nfc_normalize(product)), '\s+', ' ', 'g')) AS norm
  FROM lines WHERE product IS NOT NULL GROUP BY product)
QUALIFY count(*) OVER (PARTITION BY norm) >= 2"""
PRODUCT_TOTALS = DOCUMENT_STAGES + "SELECT product, units, revenue FROM products"
LATEST_DELIVERIES = """
SELECT file_name, file_id, closed_at, arrived_at, body, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY file_name) AS deliveries FROM register_files)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1"""
REGISTER_BASKET_STATS = DOCUMENT_STAGES + """
SELECT register_id, count(*) AS purchases, sum(n_items)::BIGINT AS items, avg(n_items)::DOUBLE AS mean_items,
       avg(value)::DOUBLE AS mean_value, max(value) AS max_value
FROM (SELECT file_id, purchase_pos, register_id, count(*) AS n_items, sum(line_total)::BIGINT AS value
      FROM lines GROUP BY file_id, purchase_pos, register_id)
GROUP BY register_id"""
PRODUCT_PRICE_POINTS = DOCUMENT_STAGES + """
SELECT product, count(*) AS priced_lines, count(DISTINCT p) AS prices, min(p) AS min_price, max(p) AS max_price
FROM lines WHERE p IS NOT NULL GROUP BY product"""
REDELIVERED_FILES = """
SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
       arg_max(file_id, (arrived_at, file_id)) AS kept_file_id, count(DISTINCT body) > 1 AS bodies_differ
FROM register_files GROUP BY file_name HAVING count(*) >= 2"""
REGISTER_ARRIVAL_DELAYS = DOCUMENT_STAGES + """
SELECT CASE WHEN p.file_id IN (SELECT file_id FROM bad) THEN NULL ELSE g.register_id END AS register_id,
       count(*) AS files,
       count(*) FILTER (WHERE epoch_us(p.arrived_at) - epoch_us(p.closed_at) > 86400000000) AS late_files,
       avg((epoch_us(p.arrived_at) - epoch_us(p.closed_at)) / 3600000000.0) AS mean_delay_hours,
       max((epoch_us(p.arrived_at) - epoch_us(p.closed_at)) / 3600000000.0) AS max_delay_hours
FROM parsed p LEFT JOIN good g ON p.file_id = g.file_id
GROUP BY 1"""
PRODUCT_MASTER = DOCUMENT_STAGES + r"""
SELECT norm, arg_min(product, (-n, product)) AS product, count(product) AS spellings, sum(n)::BIGINT AS lines,
       trunc(sum(units))::BIGINT AS units, sum(revenue)::BIGINT AS revenue
FROM (SELECT product, count(*) AS n, sum(q) AS units, sum(line_total) AS revenue,
             trim(regexp_replace(lower(nfc_normalize(product)), '\s+', ' ', 'g')) AS norm
      FROM lines GROUP BY product)
GROUP BY norm"""
PRICE_HISTORY = DOCUMENT_STAGES + """
SELECT product, min(day) AS valid_from, (lead(min(day)) OVER (PARTITION BY product ORDER BY min(day)) - 1)::DATE AS valid_to,
       any_value(price) AS price, sum(n)::BIGINT AS lines, sum(n - main)::BIGINT AS other_price_lines
FROM (SELECT *, count_if(changed) OVER (PARTITION BY product ORDER BY day) AS period
      FROM (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product ORDER BY day) AS changed
            FROM (SELECT product, day, p AS price, main, n
                  FROM (SELECT product, timezone('UTC', closed_at)::DATE AS day, p, count(*) AS main,
                               sum(count(*)) OVER (PARTITION BY product, timezone('UTC', closed_at)::DATE) AS n
                        FROM lines WHERE p IS NOT NULL GROUP BY product, timezone('UTC', closed_at)::DATE, p)
                  QUALIFY row_number() OVER (PARTITION BY product, day ORDER BY main DESC, p DESC) = 1)))
GROUP BY product, period"""
REFUND_AUDIT = DOCUMENT_STAGES + """
SELECT file_id, purchase_pos, item_pos, register_id, product, p AS price, -q AS refunded,
       low - least(low, balance) AS uncovered
FROM (SELECT *, least(0, min(balance) OVER (PARTITION BY product, p ORDER BY closed_at, file_id, purchase_pos, item_pos
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS low
      FROM (SELECT *, sum(q) OVER (PARTITION BY product, p ORDER BY closed_at, file_id, purchase_pos, item_pos
                                   ROWS UNBOUNDED PRECEDING) AS balance
            FROM lines WHERE p IS NOT NULL AND q <> 0))
WHERE q < 0"""
