"""Reference SQL for the prepared views, in DuckDB's dialect.

The queries' reference SQL (in the module beside each query) starts with this WITH
clause.  It reads the raw source tables under their own names and states each
view the plain way: copies removed with DISTINCT, joins written out.  Tests run
it in DuckDB and compare with the Spark result.
"""

PREPARED_VIEWS_SQL = """
WITH orders_clean AS (SELECT DISTINCT * FROM shop_orders),
lines_clean AS (SELECT DISTINCT * FROM order_lines),
payments_clean AS (SELECT DISTINCT * FROM payments),
reviews_clean AS (SELECT DISTINCT * FROM reviews),
orders_located AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.purchased_at, o.logistics_at,
           o.delivered_at, o.estimated_at, s.city, st.state_name AS state
    FROM orders_clean o
    JOIN shoppers s ON o.customer_id = s.customer_id
    JOIN state_codes st ON s.state_code = st.state_code),
sellers_located AS (
    SELECT m.seller_id, m.city, st.state_name AS state
    FROM merchants m JOIN state_codes st ON m.state_code = st.state_code),
items_located AS (
    SELECT l.order_id, l.line_no, l.product_id, l.seller_id, l.price, l.freight,
           ol.city, ol.state
    FROM lines_clean l JOIN orders_located ol ON l.order_id = ol.order_id),
items_categorized AS (
    SELECT il.*, p.weight_g, p.length_cm, p.height_cm, p.width_cm,
           c.category_english AS category
    FROM items_located il
    JOIN products p ON il.product_id = p.product_id
    JOIN category_names c ON p.category_local = c.category_local),
items_with_sellers AS (
    SELECT * FROM items_categorized WHERE seller_id IN (SELECT seller_id FROM merchants)),
order_totals AS (
    SELECT order_id, city, state, sum(price) AS goods_total, sum(freight) AS freight_total,
           sum(price) + sum(freight) AS order_total
    FROM items_located GROUP BY order_id, city, state),
order_reviews AS (
    SELECT r.review_id, r.order_id, r.score, ol.order_status, ol.delivered_at,
           ol.estimated_at, ol.city, ol.state
    FROM reviews_clean r JOIN orders_located ol ON r.order_id = ol.order_id),
item_reviews AS (
    SELECT ic.order_id, ic.line_no, r.review_id, ic.category, r.score
    FROM items_categorized ic JOIN reviews_clean r ON ic.order_id = r.order_id),
order_payments AS (
    SELECT p.order_id, p.payment_sequential, p.payment_type, p.installments, p.amount,
           ol.state
    FROM payments_clean p JOIN orders_located ol ON p.order_id = ol.order_id),
delivered_orders AS (SELECT * FROM orders_located WHERE order_status = 'delivered'),
order_lead_times AS (
    SELECT * FROM (
        SELECT order_id, state, city,
               CAST(epoch_us(logistics_at) - epoch_us(purchased_at) AS DOUBLE) / 86400000000
                   AS logistics_days,
               CAST(epoch_us(delivered_at) - epoch_us(purchased_at) AS DOUBLE) / 86400000000
                   AS delivery_days
        FROM delivered_orders)
    WHERE logistics_days > 0 AND delivery_days > 0),
late_deliveries AS (
    SELECT review_id, order_id, delivered_at, estimated_at,
           CAST(epoch_us(delivered_at) - epoch_us(estimated_at) AS DOUBLE) / 86400000000
               AS days_late,
           CAST(score AS DOUBLE) AS score
    FROM order_reviews
    WHERE order_status = 'delivered' AND delivered_at > estimated_at),
city_counts AS (SELECT city, count(order_id) AS order_count FROM orders_located GROUP BY city),
busy_cities AS (
    SELECT * FROM city_counts WHERE order_count > (SELECT avg(order_count) FROM city_counts)),
city_centroids AS (
    SELECT g.city, st.state_name AS state, g.latitude, g.longitude
    FROM (SELECT city, state_code, avg(lat) AS latitude, avg(lng) AS longitude
          FROM geo_points GROUP BY city, state_code) g
    JOIN state_codes st ON g.state_code = st.state_code)
"""
