-- Reporting views over the stored warehouse tables.  {dw} is the warehouse database and
-- {mart} the schema holding the views.  Each view computes the same rows as the
-- DataFrame mart of the same name in marts.py.

-- view: v_orders_base
SELECT
  f.order_id,
  f.order_placed_at,
  CAST(f.order_placed_at AS DATE) AS order_date,
  f.order_status,
  f.delivery_type,
  TRY_CAST(NULLIF(regexp_replace(lower(f.distance), '[^0-9.]', ''), '') AS DECIMAL(18,6)) AS distance_km,
  CAST(COALESCE(regexp_count(f.items_in_order, ' x '), 0) AS INT) AS items_count,
  f.bill_subtotal,
  f.packaging_charges,
  f.restaurant_discount_promo,
  f.restaurant_discount_flat,
  f.gold_discount,
  f.brand_pack_discount,
  f.total,
  r.restaurant_id,
  r.restaurant_name,
  r.subzone,
  r.city
FROM {dw}.fact_orders f
JOIN {dw}.dim_restaurant r ON r.restaurant_id = f.restaurant_id;

-- view: v_revenue_daily
SELECT
  order_date,
  COUNT(*) AS orders,
  SUM(total) AS revenue,
  CAST(try_divide(SUM(total), COUNT(total)) AS DOUBLE) AS aov
FROM {mart}.v_orders_base
GROUP BY order_date;

-- view: v_revenue_by_area
SELECT city, subzone, COUNT(*) AS orders, SUM(total) AS revenue
FROM {mart}.v_orders_base
GROUP BY city, subzone;

-- view: v_order_status_ratio
SELECT
  order_status,
  COUNT(*) AS orders,
  CAST(ROUND(CAST(COUNT(*) AS DECIMAL(20,0)) * 100
             / CAST(SUM(COUNT(*)) OVER () AS DECIMAL(20,0)), 2) AS DECIMAL(5,2)) AS pct
FROM {mart}.v_orders_base
GROUP BY order_status;

-- view: v_distance_items_dist
SELECT order_date, distance_km, items_count, total
FROM {mart}.v_orders_base
WHERE distance_km IS NOT NULL;

-- view: v_event_funnel
SELECT
  event_name,
  CASE WHEN regexp_replace(timestamp, '(?U)^\\s+|\\s+$', '') RLIKE '^(\\d{4}-\\d{2}-\\d{2})([ T]\\d{1,2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})?)?$'
       THEN try_to_date(regexp_extract(regexp_replace(timestamp, '(?U)^\\s+|\\s+$', ''),
                                       '^(\\d{4}-\\d{2}-\\d{2})([ T]\\d{1,2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})?)?$', 1), 'yyyy-MM-dd')
  END AS event_date,
  COUNT(*) AS events
FROM {dw}.fact_app_events
GROUP BY 1, 2;

-- view: v_reviews_summary
SELECT score, COUNT(*) AS reviews, AVG(sentiment_score) AS avg_sentiment
FROM {dw}.fact_reviews
GROUP BY score;

-- view: v_top_restaurants
SELECT restaurant_id, restaurant_name, city, subzone, COUNT(*) AS orders, SUM(total) AS revenue
FROM {mart}.v_orders_base
GROUP BY restaurant_id, restaurant_name, city, subzone;
