"""DuckDB reference SQL defining the expected results of the shop queries."""

_SHOP_CTES = """
    items AS (
        SELECT p_partkey AS item_id, p_name AS item_name,
               try_cast(p_retailprice::VARCHAR AS DECIMAL(18, 2)) AS price
        FROM part),
    bought AS (
        SELECT l_orderkey AS order_id, l_linenumber AS line_number, l_partkey AS item_id,
               c_custkey AS customer_id, c_name AS customer_name
        FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey)
"""

SPEND_PER_CUSTOMER = f"""
    WITH {_SHOP_CTES}
    SELECT customer_id, customer_name, count(*) AS items_bought,
           sum(price)::DECIMAL(28, 2) AS total
    FROM bought JOIN items USING (item_id) GROUP BY ALL
"""

PURCHASES_PER_CUSTOMER = f"""
    WITH {_SHOP_CTES}
    SELECT customer_id, customer_name, count(*) AS purchase_count FROM bought GROUP BY ALL
"""

PURCHASE_DETAILS = f"""
    WITH {_SHOP_CTES}
    SELECT order_id, line_number, customer_id, customer_name, item_id, item_name, price
    FROM bought JOIN items USING (item_id)
"""

SALES_PER_ITEM = f"""
    WITH {_SHOP_CTES}
    SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS FIRST, item_id) AS sort_pos
    FROM (SELECT item_id, item_name, price, count(*) AS units,
                 sum(price)::DECIMAL(28, 2) AS revenue
          FROM lineitem JOIN items ON item_id = l_partkey GROUP BY ALL)
"""

REVENUE_PER_CUSTOMER_VIEW = f"""
    SELECT customer_id, customer_name, total AS money_spent,
           row_number() OVER (ORDER BY customer_id) AS sort_pos
    FROM ({SPEND_PER_CUSTOMER})
"""

TOP_CUSTOMER_JSON = f"""
    SELECT *, json_object('status', status, 'result', result)::VARCHAR AS reply
    FROM (SELECT max(customer_id) AS customer_id,
                 coalesce(max(purchase_count), 0) AS purchase_count,
                 'success' AS status, coalesce(max(customer_name), '') AS result
          FROM ({PURCHASES_PER_CUSTOMER} ORDER BY purchase_count DESC, customer_id LIMIT 1))
"""

ITEM_UPDATE_DELETE = f"""
    WITH {_SHOP_CTES}
    SELECT item_id, item_name, if(item_id = 3, 3.50, price)::DECIMAL(18, 2) AS price
    FROM items WHERE item_id IS DISTINCT FROM 4
"""

JSON_ORDERS_REPORT = """
    SELECT c_name AS customer, coalesce(to_json(c_name)::VARCHAR, 'null') AS customer_json,
           p_name AS product, try_cast(trunc(l_quantity) AS INTEGER)::VARCHAR AS quantity
    FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN part ON p_partkey = l_partkey
    WHERE try_cast(trunc(l_quantity) AS INTEGER) > 1
"""

CUSTOMER_NAME_LOOKUP = """
    SELECT o_orderkey AS order_id, o_custkey AS customer_id,
           c_name || ' ' || c_mktsegment AS full_name
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
"""
