"""DuckDB reference queries that give the tests the expected results of the publishing jobs."""

from tillbook.sales import sql as sales
from tillbook.sales.sql import CURRENT_ORDERS, GEOGRAPHY, LATEST_EXPORT, SALES_ROWS
from tillbook.sources.sql import (
    DROP_LINES,
    DROP_RECORDS,
    FIELD_IS_VALID,
    ITEM_RECORDS,
    ORDER_RECORDS,
)

_ORDER_BY_LATEST = "ORDER BY received_at DESC, file_id DESC, file_line DESC"

CONSOLIDATED_SALES = f"""
SELECT uid, channel, order_date, order_total::DECIMAL(18,2) AS order_total, delivery_address,
       round(delivery_fee, 2)::DECIMAL(18,2) AS delivery_fee, nullif(status, '') AS status,
       quantity, item_value::DECIMAL(18,2) AS item_value, note, order_year, order_month,
       product, branch, state, country
FROM {SALES_ROWS}
"""

MARTS_BY_STATUS = f"""
WITH wide AS ({CONSOLIDATED_SALES})
SELECT 'product' AS mart, status, product, NULL::INT AS order_year, NULL::VARCHAR AS branch,
       NULL::VARCHAR AS country, sum(quantity)::BIGINT AS units_sold, NULL::BIGINT AS sales,
       sum(item_value)::DECIMAL(28,2) AS revenue
FROM wide GROUP BY status, product
UNION ALL
SELECT 'country', status, NULL, NULL, NULL, country, NULL, count(*), sum(order_total)::DECIMAL(28,2)
FROM wide GROUP BY status, country
UNION ALL
SELECT 'year_branch', status, NULL, order_year, branch, country, NULL, count(*),
       sum(order_total)::DECIMAL(28,2)
FROM wide GROUP BY status, order_year, branch, country
"""

COMPLETED_SALES_BY_MONTH = f"""
SELECT order_year, order_month, country, count(*) AS sales, sum(quantity)::BIGINT AS units_sold,
       sum(item_value)::DECIMAL(28,2) AS item_revenue
FROM {SALES_ROWS} WHERE status = 'Finalizado' GROUP BY ALL
"""

LABELLED_COLUMNS = f"""
WITH stored(table_name, row_count, filled, labels) AS (
    SELECT 'consolidated_sales', count(*),
           [count(uid), count(channel), count(order_date), count(order_total),
            count(delivery_address), count(delivery_fee), count(status), count(quantity),
            count(item_value), count(note), count(order_year), count(order_month), count(product),
            count(branch), count(state), count(country)],
           ['uid', 'Forma de venda', 'Data', 'Valor do pedido', 'Endereço de entrega',
            'Taxa de entrega', 'Status', 'Quantidade do item', 'Valor do item', 'Observacao',
            'Ano', 'Mês', 'Produto', 'Filial', 'Estado', 'País']
    FROM ({CONSOLIDATED_SALES})
    UNION ALL
    SELECT 'sales_by_product', count(*), [count(product), count(units_sold), count(revenue)],
           ['Produto', 'Total vendido', 'Receita (R$)']
    FROM ({sales.SALES_BY_PRODUCT})
    UNION ALL
    SELECT 'sales_by_country', count(*), [count(country), count(sales), count(revenue)],
           ['País', 'Vendas', 'Receita (R$)']
    FROM ({sales.SALES_BY_COUNTRY})
    UNION ALL
    SELECT 'sales_by_year_branch', count(*),
           [count(order_year), count(branch), count(country), count(sales), count(revenue)],
           ['Ano', 'Filial', 'País', 'Vendas', 'Receita (R$)']
    FROM ({sales.SALES_BY_YEAR_BRANCH})
)
SELECT table_name, generate_subscripts(labels, 1)::INT AS position, unnest(labels) AS label,
       row_count, unnest(filled) AS filled
FROM stored
"""

CREATED_BRANCHES = "SELECT *, true AS second_write_refused FROM branches"

MERGED_BRANCHES = f"""
SELECT coalesce(s.branch_id, e.branch_id) AS branch_id,
       if(e.branch_id IS NULL, s.branch, e.branch) AS branch,
       if(e.branch_id IS NULL, s.state_id, e.state_id) AS state_id,
       s.branch AS old_branch, s.state_id AS old_state_id,
       CASE WHEN s.branch_id IS NULL THEN 'inserted'
            WHEN e.branch_id IS NULL THEN 'absent'
            WHEN s.branch IS DISTINCT FROM e.branch OR s.state_id IS DISTINCT FROM e.state_id
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM branches s FULL JOIN {LATEST_EXPORT} e ON s.branch_id = e.branch_id
"""

MERGED_ORDERS = f"""
WITH versions AS (
    SELECT branch_id, order_id, order_date, order_total, status, received_at, false AS is_change
    FROM ({CURRENT_ORDERS})
    UNION ALL
    SELECT branch_id, order_id, order_date, order_total, status, received_at, true
    FROM {ORDER_RECORDS} WHERE branch_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_id, order_id {_ORDER_BY_LATEST}) = 1
)
SELECT * EXCLUDE (is_change),
       CASE WHEN NOT is_change THEN 'kept'
            WHEN count(*) OVER (PARTITION BY branch_id, order_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY branch_id, order_id ORDER BY received_at DESC, is_change DESC) = 1
"""

LANDED_ORDERS = f"SELECT * EXCLUDE (sender_id) FROM {ORDER_RECORDS}"

DROP_REJECTIONS = f"""
SELECT file_id, file_line, branch_id, kind, 'header' AS reason, raw_text
FROM {DROP_LINES} WHERE NOT readable AND file_line = 1
UNION ALL
SELECT file_id, file_line, branch_id, kind, fault, raw_text
FROM {DROP_RECORDS} WHERE fault IS NOT NULL
"""

REPAIRED_RECORDS = rf"""
WITH headers AS (
    SELECT file_id, separator, string_split(lower(raw_text), separator) AS names
    FROM {DROP_LINES}, (VALUES (','), (';')) choices(separator)
    WHERE file_line = 1 AND strlen(raw_text) = strlen(header)
      AND list_sort(names) = list_sort(string_split(lower(header), ','))
), split AS (
    SELECT *, coalesce(separator, ',') AS s, regexp_extract_all(
               raw_text || s, '("([^"]|"")*"|[^"' || s || '][^' || s || ']*|)' || s) AS cells
    FROM {DROP_LINES} LEFT JOIN headers USING (file_id)
    ANTI JOIN (FROM {DROP_RECORDS} WHERE fault IS NULL) USING (file_id, file_line)
    WHERE header IS NOT NULL AND raw_text <> '' AND (file_line > 1 OR names IS NULL)
), ordered AS (
    SELECT *, list_transform(
        list_transform(string_split(lower(header), ','),
                       lambda name, n: cells[coalesce(list_position(names, name), n)]),
        lambda cell: nullif(if(cell[1] = '"', replace(cell[2:-3], '""', '"'), cell[:-2]), '')
    ) AS fields
    FROM split
), judged AS (
    SELECT *, list_transform(fields, lambda field, n: CASE
            WHEN types[n] = 'date'
                THEN regexp_replace(field, '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1')
            WHEN types[n] IN ('2', '3') THEN replace(ltrim(field, ' $'), ',', '.')
            ELSE field END) AS spelled,
        coalesce(array_to_string(cells, '') = raw_text || s, false) AND len(cells) = len(types)
        AND list_bool_and(list_transform(spelled, lambda field, n: {FIELD_IS_VALID})) AS repaired
    FROM ordered
)
SELECT file_id, file_line, kind, repaired, o[1]::BIGINT AS branch_id,
       coalesce(o[2], i[1])::BIGINT AS order_id, o[3] AS channel, o[4]::DATE AS order_date,
       o[5]::DECIMAL(12,2) AS order_total, o[6] AS delivery_address,
       o[7]::DECIMAL(12,3) AS delivery_fee, o[8] AS status, i[2]::INT AS line_no,
       i[3]::BIGINT AS product_id, i[4]::INT AS quantity, i[5]::DECIMAL(12,3) AS item_value,
       i[6] AS note
FROM (
    SELECT *, if(repaired AND kind = 'order', spelled, NULL) AS o,
           if(repaired AND kind = 'item', spelled, NULL) AS i
    FROM judged
)
"""

DROP_SALES = f"""
WITH headers AS (
    SELECT sender_id AS branch_id, order_id, order_date, status, order_total FROM {ORDER_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY sender_id, order_id {_ORDER_BY_LATEST}) = 1
), lines AS (
    SELECT sender_id AS branch_id, order_id, line_no, product_id, quantity, item_value
    FROM {ITEM_RECORDS} WHERE line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sender_id, order_id, line_no {_ORDER_BY_LATEST}) = 1
)
SELECT branch_id, order_id, line_no, order_date, status, order_total::DECIMAL(18,2) AS order_total,
       quantity, round(item_value, 2)::DECIMAL(18,2) AS item_value, product, branch, country
FROM headers JOIN lines USING (branch_id, order_id) JOIN products USING (product_id) {GEOGRAPHY}
"""

YEAR_MART_AFTER_EACH_RUN = f"""
SELECT run_no, order_year, branch, country, count(*) AS sales,
       sum(order_total)::DECIMAL(28,2) AS revenue
FROM {SALES_ROWS}
JOIN (VALUES (1, TIMESTAMP '2025-12-30'), (2, TIMESTAMP '2025-12-31'), (3, TIMESTAMP 'infinity'))
    runs(run_no, ends_at) ON greatest(header_at, line_at) < ends_at
GROUP BY ALL
"""

YEAR_MART_UNDER_EACH_EXPORT = """
WITH runs(run_no, ends_at) AS (
    VALUES (1, TIMESTAMP '2025-04-01'), (2, TIMESTAMP '2025-12-01'), (3, TIMESTAMP 'infinity')
), listed AS (
    SELECT DISTINCT * FROM runs JOIN branch_exports ON export_date < ends_at
    QUALIFY export_date = max(export_date) OVER (PARTITION BY run_no)
)
SELECT run_no, year(order_date)::INT AS order_year, branch, country, count(*) AS sales,
       sum(order_total)::DECIMAL(28,2) AS revenue
FROM sales_orders o JOIN sales_items i USING (order_id) JOIN products USING (product_id)
JOIN listed USING (branch_id) JOIN states USING (state_id) JOIN countries USING (country_id)
WHERE greatest(o.received_at, i.received_at) < ends_at GROUP BY ALL
"""

MENTIONED_ORDERS = f"""
SELECT branch_id, order_id, o.received_at IS NOT NULL AS found, order_date, order_total, status,
       o.received_at AS header_received_at, line_no, product_id, quantity, item_value,
       line_received_at
FROM (SELECT DISTINCT branch_id, order_id FROM {ORDER_RECORDS})
LEFT JOIN (
    FROM sales_orders
    LEFT JOIN (SELECT * RENAME (received_at AS line_received_at) FROM sales_items) USING (order_id)
) o USING (branch_id, order_id)
WHERE branch_id IS NOT NULL AND order_id IS NOT NULL
"""

MONTHS_AFTER_BACKFILL = f"""
SELECT order_year, order_month, count(*) AS sales, sum(quantity)::BIGINT AS units_sold,
       sum(order_total)::DECIMAL(28,2) AS revenue
FROM {SALES_ROWS}
WHERE greatest(header_at, line_at) < TIMESTAMP '2025-12-01'
   OR (order_year = 2025 AND order_month = 11)
GROUP BY ALL
"""

NET_MARTS_AFTER_EACH_RUN = f"""
WITH runs(run_no, until) AS (
    VALUES (1, TIMESTAMP '2026-01-31'), (2, TIMESTAMP '2026-02-01'), (3, TIMESTAMP 'infinity')
), headers AS (
    SELECT run_no, sales_orders.* FROM runs, sales_orders
    UNION ALL BY NAME
    SELECT run_no, records.* FROM runs JOIN {ORDER_RECORDS} records ON received_at < until
), lines AS (
    SELECT run_no, sales_items.* FROM runs, sales_items
    UNION ALL BY NAME
    SELECT run_no, records.* FROM runs JOIN {ITEM_RECORDS} records ON received_at < until
), completed AS MATERIALIZED (
    SELECT * FROM headers WHERE branch_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY status = 'Finalizado' AND 1 = row_number() OVER (
        PARTITION BY run_no, branch_id, order_id
        ORDER BY received_at DESC, status, channel, order_date, order_total)
)
SELECT run_no, 'branch_month' AS mart, branch_id,
       date_trunc('month', order_date)::DATE AS order_month, NULL::BIGINT AS product_id,
       count(*) AS sales, coalesce(sum(order_total), 0)::DECIMAL(28,2) AS revenue
FROM completed GROUP BY ALL
UNION ALL
SELECT run_no, 'product', NULL, NULL, product_id, count(*),
       coalesce(sum(round(item_value, 2)), 0)::DECIMAL(28,2)
FROM (SELECT DISTINCT run_no, order_id, line_no, product_id, quantity, item_value FROM lines)
SEMI JOIN completed USING (run_no, order_id) GROUP BY run_no, product_id
"""
