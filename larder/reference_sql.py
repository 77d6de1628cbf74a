"""DuckDB statements of what the reports return, used to test them.

Each constant is one self-contained SELECT over the raw sources registered as views
under their names (``order_history``, ``survey_responses``, ``app_clickstream``,
``product_reviews``, ``sentiment_lexicon``).  They restate the cleaning rules in plain
SQL, independently of the Spark plans, so running both over the same tables checks
the plans.  Reports whose result is approximate by design have no statement here.
"""

from __future__ import annotations

from larder.schemas import CLICKSTREAM_COLUMNS, ORDER_COLUMNS, REVIEW_COLUMNS, SURVEY_COLUMNS

# Null markers read as missing (besides the empty field), as in the text functions.
_TOKENS = (
    "('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)
# Unicode white space (the White_Space property).
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_OT = r"(\d{1,2}):(\d{1,2}) ([AaPp][Mm]), ([A-Za-z]+) (\d{1,2}) (\d{4})"
_MONTHS = (
    "['january','february','march','april','may','june','july','august','september',"
    "'october','november','december']"
)


def _present(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN {_TOKENS} THEN NULL ELSE {c} END)"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(c: str) -> str:
    s = _strip(_present(c))
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DECIMAL(38,10)) END)"


def _money(c: str) -> str:
    return f"TRY_CAST(round({_number(c)}, 2) AS DECIMAL(10,2))"


def _int_round(c: str) -> str:
    return f"TRY_CAST(round({_number(c)}, 0) AS INTEGER)"


def _int_trunc(c: str) -> str:
    return f"TRY_CAST(trunc({_number(c)}) AS INTEGER)"


def _order_time(c: str) -> str:
    t = f"regexp_replace({_present(c)}, '{_WS}+', ' ', 'g')"
    parts = f"regexp_extract({t}, '^{_OT}$', ['h','mi','ap','mon','d','y'])"
    return f"""(SELECT CASE WHEN regexp_full_match(tt, '{_OT}')
        AND TRY_CAST(p.h AS INT) BETWEEN 1 AND 12 AND TRY_CAST(p.mi AS INT) BETWEEN 0 AND 59
        AND list_position({_MONTHS}, lower(p.mon)) > 0
      THEN try_strptime(printf('%s-%02d-%02d %02d:%02d', p.y, list_position({_MONTHS}, lower(p.mon)),
             TRY_CAST(p.d AS INT),
             TRY_CAST(p.h AS INT) % 12 + CASE WHEN lower(p.ap) = 'pm' THEN 12 ELSE 0 END,
             TRY_CAST(p.mi AS INT)), '%Y-%m-%d %H:%M') END
      FROM (SELECT {t} AS tt, {parts} AS p))"""


def _clean_label(c: str) -> str:
    s = _strip(_present(c))
    return f"(CASE WHEN {s} = 'nan' THEN NULL ELSE {s} END)"


def _event_date(c: str) -> str:
    s = _strip(c)
    return (
        f"(CASE WHEN regexp_full_match({s}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})([ T]\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}:?\\d{{2}})?)?') "
        f"THEN TRY_CAST(try_strptime(regexp_extract({s}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d') AS DATE) END)"
    )


def _event_time(c: str) -> str:
    s = _strip(c)
    pat = r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})Z?"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{pat}') THEN try_strptime("
        f"regexp_replace({s}, '^{pat}$', '\\1-\\2-\\3 \\4:\\5:\\6'), '%Y-%m-%d %H:%M:%S') END)"
    )


def _pct(n: str, total: str) -> str:
    # 100 * n / total rounded half away from zero to 2 places, in exact integer arithmetic.
    return f"CAST(((20000 * ({n}) + ({total})) // (2 * ({total}))) / 100.0 AS DECIMAL(5,2))"


MONEY = [
    "bill_subtotal", "packaging_charges", "restaurant_discount_promo", "restaurant_discount_flat",
    "gold_discount", "brand_pack_discount", "total", "restaurant_compensation",
    "restaurant_penalty", "kpt_duration", "rider_wait_time",
]

# --- Orders ------------------------------------------------------------------------

_PARSED_ORDERS = f"""parsed_orders AS (
  SELECT line_no,
    {_present('order_id')} AS order_id,
    {_present('restaurant_id')} AS restaurant_id,
    'ORD_' || {_present('customer_id')} AS customer_id,
    {_order_time('order_placed_at')} AS order_placed_at,
    {_present('order_status')} AS order_status,
    {_present('delivery')} AS delivery_type,
    {_present('distance')} AS distance,
    {_present('items_in_order')} AS items_in_order,
    {_present('instructions')} AS instructions,
    {_present('discount_construct')} AS discount_construct,
    {', '.join(f"{_money(m)} AS {m}" for m in MONEY)},
    {_present('cancellation_reason')} AS cancellation_reason,
    {_present('order_ready_marked')} AS order_ready_marked,
    {_strip(_present('restaurant_name'))} AS restaurant_name,
    {_strip(_present('subzone'))} AS subzone,
    {_strip(_present('city'))} AS city
  FROM order_history)"""

_FACT_COLUMNS = (
    "order_id, restaurant_id, customer_id, order_placed_at, order_status, delivery_type, "
    "distance, items_in_order, instructions, discount_construct, bill_subtotal, "
    "packaging_charges, restaurant_discount_promo, restaurant_discount_flat, gold_discount, "
    "brand_pack_discount, total, cancellation_reason, restaurant_compensation, "
    "restaurant_penalty, kpt_duration, rider_wait_time, order_ready_marked"
)

_FACT = f"""{_PARSED_ORDERS},
fact AS (
  SELECT line_no, {_FACT_COLUMNS} FROM parsed_orders
  WHERE order_id IS NOT NULL AND restaurant_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_placed_at IS NOT NULL)"""

_DIM_RESTAURANT = """dim_restaurant AS (
  SELECT restaurant_id, restaurant_name, subzone, city FROM (
    SELECT restaurant_id, restaurant_name, subzone, city,
      row_number() OVER (PARTITION BY restaurant_id
        ORDER BY restaurant_name IS NULL, restaurant_name COLLATE "binary", line_no) AS rn
    FROM parsed_orders WHERE restaurant_id IS NOT NULL) WHERE rn = 1)"""

_BASE = f"""{_FACT},
{_DIM_RESTAURANT},
base AS (
  SELECT f.line_no, f.order_id, f.order_placed_at, CAST(f.order_placed_at AS DATE) AS order_date,
    f.order_status, f.delivery_type,
    TRY_CAST(NULLIF(regexp_replace(lower(f.distance), '[^0-9.]', '', 'g'), '') AS DECIMAL(18,6)) AS distance_km,
    CAST(CASE WHEN f.items_in_order IS NULL THEN 0
      ELSE (length(f.items_in_order) - length(replace(f.items_in_order, ' x ', ''))) // 3 END AS INTEGER) AS items_count,
    f.bill_subtotal, f.packaging_charges, f.restaurant_discount_promo, f.restaurant_discount_flat,
    f.gold_discount, f.brand_pack_discount, f.total,
    r.restaurant_id, r.restaurant_name, r.subzone, r.city
  FROM fact f JOIN dim_restaurant r ON r.restaurant_id = f.restaurant_id)"""

_BASE_COLUMNS = (
    "order_id, order_placed_at, order_date, order_status, delivery_type, distance_km, "
    "items_count, bill_subtotal, packaging_charges, restaurant_discount_promo, "
    "restaurant_discount_flat, gold_discount, brand_pack_discount, total, restaurant_id, "
    "restaurant_name, subzone, city"
)

_DAILY = """daily AS (
  SELECT order_date, COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue,
    CAST(SUM(total) AS DOUBLE) / NULLIF(COUNT(total), 0) AS aov
  FROM base GROUP BY order_date)"""

_AREA = """area AS (
  SELECT city, subzone, COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue
  FROM base GROUP BY city, subzone)"""

_STATUS = f"""status AS (
  SELECT order_status, COUNT(*) AS orders,
    {_pct('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS pct
  FROM base GROUP BY order_status)"""

_RESTAURANTS = """rest AS (
  SELECT restaurant_id, restaurant_name, city, subzone, COUNT(*) AS orders,
    CAST(SUM(total) AS DECIMAL(20,2)) AS revenue
  FROM base GROUP BY restaurant_id, restaurant_name, city, subzone)"""

FACT_ORDERS_SQL = f"WITH {_FACT} SELECT {_FACT_COLUMNS} FROM fact"

DIM_RESTAURANT_SQL = f"WITH {_PARSED_ORDERS}, {_DIM_RESTAURANT} SELECT * FROM dim_restaurant"

DIM_CUSTOMER_ORDERS_SQL = (
    f"SELECT DISTINCT 'ORD_' || {_present('customer_id')} AS customer_id FROM order_history "
    f"WHERE {_present('customer_id')} IS NOT NULL"
)

DIM_TIME_SQL = f"""WITH t AS (SELECT line_no, {_order_time('order_placed_at')} AS ts FROM order_history),
firsts AS (SELECT ts, MIN(line_no) AS first_line FROM t GROUP BY ts)
SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS time_key,
  ts AS order_placed_at, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M:%S') AS time,
  CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month,
  CAST(year(ts) AS INTEGER) AS year, dayname(ts) AS weekday
FROM firsts"""

ORDERS_BASE_SQL = f"WITH {_BASE} SELECT {_BASE_COLUMNS} FROM base"

REVENUE_DAILY_SQL = f"WITH {_BASE}, {_DAILY} SELECT * FROM daily ORDER BY order_date"

REVENUE_BY_AREA_SQL = (
    f"WITH {_BASE}, {_AREA} SELECT * FROM area "
    "ORDER BY revenue DESC NULLS FIRST, city NULLS LAST, subzone NULLS LAST"
)

ORDER_STATUS_RATIO_SQL = f"WITH {_BASE}, {_STATUS} SELECT * FROM status ORDER BY orders DESC"

DISTANCE_ITEMS_DIST_SQL = (
    f"WITH {_BASE} SELECT order_date, distance_km, items_count, total FROM base "
    "WHERE distance_km IS NOT NULL"
)

RESTAURANT_REVENUE_SQL = (
    f"WITH {_BASE}, {_RESTAURANTS} SELECT * FROM rest "
    "ORDER BY revenue DESC NULLS FIRST, restaurant_id"
)

LATEST_ORDERS_SQL = (
    f"WITH {_BASE} SELECT {_BASE_COLUMNS} FROM base "
    "ORDER BY order_placed_at DESC, order_id COLLATE \"binary\" LIMIT 20"
)

LATEST_DAILY_REVENUE_SQL = (
    f"WITH {_BASE}, {_DAILY} SELECT * FROM daily ORDER BY order_date DESC LIMIT 20"
)

TOP_AREAS_SQL = (
    f"WITH {_BASE}, {_AREA} SELECT * FROM area "
    "ORDER BY revenue DESC NULLS FIRST, city NULLS LAST, subzone NULLS LAST LIMIT 20"
)

STATUS_BREAKDOWN_SQL = (
    f"WITH {_BASE}, {_STATUS} SELECT * FROM status ORDER BY orders DESC, order_status NULLS LAST"
)

LATEST_DISTANCE_ITEMS_SQL = (
    f"WITH {_BASE} SELECT order_date, distance_km, items_count, total FROM base "
    "WHERE distance_km IS NOT NULL "
    "ORDER BY order_date DESC, distance_km NULLS LAST, items_count NULLS LAST, total NULLS LAST LIMIT 20"
)

TOP_RESTAURANTS_SQL = (
    f"WITH {_BASE}, {_RESTAURANTS} SELECT * FROM rest "
    "ORDER BY revenue DESC NULLS FIRST, restaurant_id LIMIT 20"
)

REVENUE_RECONCILIATION_SQL = f"""WITH {_BASE}, {_DAILY}, {_AREA}, {_RESTAURANTS}
SELECT 'orders_base' AS source, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue FROM base
UNION ALL SELECT 'revenue_daily', CAST(SUM(orders) AS BIGINT), CAST(SUM(revenue) AS DECIMAL(20,2)) FROM daily
UNION ALL SELECT 'revenue_by_area', CAST(SUM(orders) AS BIGINT), CAST(SUM(revenue) AS DECIMAL(20,2)) FROM area
UNION ALL SELECT 'restaurant_revenue', CAST(SUM(orders) AS BIGINT), CAST(SUM(revenue) AS DECIMAL(20,2)) FROM rest"""

REVENUE_BY_CITY_MONTH_SQL = f"""WITH {_BASE}
SELECT city, CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS orders,
  CAST(SUM(total) AS DECIMAL(20,2)) AS revenue
FROM base GROUP BY 1, 2 ORDER BY city NULLS LAST, month"""

ORDERS_BY_WEEKDAY_HOUR_SQL = f"""WITH {_FACT}
SELECT dayname(order_placed_at) AS weekday, CAST(hour(order_placed_at) AS INTEGER) AS hour,
  COUNT(*) AS orders FROM fact GROUP BY 1, 2"""

RESTAURANT_STATUS_RATIO_SQL = f"""WITH {_BASE}
SELECT restaurant_id, order_status, COUNT(*) AS orders,
  {_pct('COUNT(*)', 'SUM(COUNT(*)) OVER (PARTITION BY restaurant_id)')} AS pct
FROM base GROUP BY restaurant_id, order_status"""

CANCELLATION_REASONS_SQL = f"""WITH {_FACT}
SELECT order_status, cancellation_reason, COUNT(*) AS orders,
  CAST(SUM(restaurant_compensation) AS DECIMAL(20,2)) AS compensation,
  CAST(SUM(restaurant_penalty) AS DECIMAL(20,2)) AS penalty
FROM fact WHERE cancellation_reason IS NOT NULL GROUP BY 1, 2"""

DISCOUNT_TOTALS_DAILY_SQL = f"""WITH {_BASE}
SELECT order_date,
  CAST(SUM(bill_subtotal) AS DECIMAL(20,2)) AS subtotal,
  CAST(SUM(restaurant_discount_promo) AS DECIMAL(20,2)) AS promo,
  CAST(SUM(restaurant_discount_flat) AS DECIMAL(20,2)) AS flat,
  CAST(SUM(gold_discount) AS DECIMAL(20,2)) AS gold,
  CAST(SUM(brand_pack_discount) AS DECIMAL(20,2)) AS brand_pack
FROM base GROUP BY order_date ORDER BY order_date"""

RESTAURANT_PREP_TIMES_SQL = f"""WITH {_FACT}
SELECT restaurant_id, COUNT(*) AS orders,
  CAST(SUM(kpt_duration) AS DOUBLE) / NULLIF(COUNT(kpt_duration), 0) AS avg_kpt,
  CAST(SUM(rider_wait_time) AS DOUBLE) / NULLIF(COUNT(rider_wait_time), 0) AS avg_rider_wait,
  MAX(kpt_duration) AS max_kpt
FROM fact GROUP BY restaurant_id"""

DISH_POPULARITY_SQL = f"""WITH {_FACT},
entries AS (
  SELECT line_no, unnest(string_split(items_in_order, ', ')) AS entry
  FROM fact WHERE items_in_order IS NOT NULL),
parsed AS (
  SELECT line_no, {_strip("regexp_extract(entry, '^(\\d+) x (.*)$', 2)")} AS dish,
    TRY_CAST(regexp_extract(entry, '^(\\d+) x (.*)$', 1) AS BIGINT) AS qty
  FROM entries WHERE regexp_full_match(entry, '(\\d+) x (.*)'))
SELECT dish, COUNT(DISTINCT line_no) AS orders, CAST(SUM(qty) AS BIGINT) AS quantity
FROM parsed GROUP BY dish"""

CUSTOMER_ORDER_FREQUENCY_SQL = f"""WITH {_FACT}
SELECT customer_id, COUNT(*) AS orders, MIN(order_placed_at) AS first_order_at,
  MAX(order_placed_at) AS last_order_at, CAST(SUM(total) AS DECIMAL(20,2)) AS spend
FROM fact GROUP BY customer_id"""

NEW_VS_REPEAT_CUSTOMERS_DAILY_SQL = f"""WITH {_FACT},
d AS (SELECT customer_id, CAST(order_placed_at AS DATE) AS order_date FROM fact),
firsts AS (SELECT customer_id, CAST(MIN(order_placed_at) AS DATE) AS first_date FROM fact GROUP BY 1)
SELECT d.order_date, COUNT(DISTINCT d.customer_id) AS customers,
  COUNT(DISTINCT CASE WHEN f.first_date = d.order_date THEN d.customer_id END) AS new_customers,
  COUNT(DISTINCT d.customer_id)
    - COUNT(DISTINCT CASE WHEN f.first_date = d.order_date THEN d.customer_id END) AS returning
FROM d JOIN firsts f USING (customer_id) GROUP BY d.order_date ORDER BY d.order_date"""

ORDER_CALENDAR_GAPS_SQL = f"""WITH {_BASE},
span AS (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM base),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS gap_date
        FROM span WHERE lo IS NOT NULL)
SELECT gap_date FROM cal WHERE gap_date NOT IN (SELECT order_date FROM base) ORDER BY gap_date"""

TOP_RESTAURANTS_PER_CITY_SQL = f"""WITH {_BASE}, {_RESTAURANTS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY city
  ORDER BY revenue DESC NULLS LAST, restaurant_id) AS rk FROM rest)
SELECT city, CAST(rk AS INTEGER) AS rank, restaurant_id, restaurant_name, orders, revenue
FROM ranked WHERE rk <= 3"""

REVENUE_RUNNING_TOTAL_SQL = f"""WITH {_BASE}, {_DAILY},
d AS (SELECT order_date, CAST(COALESCE(revenue, 0) AS DECIMAL(20,2)) AS revenue FROM daily)
SELECT a.order_date, a.revenue,
  CAST((SELECT SUM(b.revenue) FROM d b WHERE b.order_date <= a.order_date) AS DECIMAL(20,2)) AS cumulative_revenue,
  CAST((SELECT SUM(b.revenue) FROM d b WHERE b.order_date BETWEEN a.order_date - 6 AND a.order_date) AS DECIMAL(20,2)) AS revenue_7d
FROM d a ORDER BY a.order_date"""

REJECTED_ORDERS_SQL = f"""WITH {_PARSED_ORDERS}
SELECT p.line_no, h.order_id, CASE
    WHEN p.order_id IS NULL THEN 'missing_order_id'
    WHEN p.restaurant_id IS NULL THEN 'missing_restaurant_id'
    WHEN p.customer_id IS NULL THEN 'missing_customer_id'
    ELSE 'bad_order_time' END AS reason
FROM parsed_orders p JOIN order_history h ON h.line_no = p.line_no
WHERE p.order_id IS NULL OR p.restaurant_id IS NULL OR p.customer_id IS NULL OR p.order_placed_at IS NULL"""

RESTAURANT_NAME_CONFLICTS_SQL = f"""WITH {_PARSED_ORDERS}, {_DIM_RESTAURANT},
names AS (SELECT restaurant_id, COUNT(DISTINCT restaurant_name) AS names FROM parsed_orders
  WHERE restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT restaurant_name) >= 2)
SELECT n.restaurant_id, n.names, d.restaurant_name AS kept_name
FROM names n LEFT JOIN dim_restaurant d USING (restaurant_id)"""

# --- Survey ------------------------------------------------------------------------

_REQUIRED = [
    ("age", "age"), ("family_size", "family_size"), ("restaurant_rating", "restaurant_rating"),
    ("delivery_rating", "delivery_rating"), ("no_of_orders_placed", "orders_placed"),
    ("order_value", "order_value"),
]


def _likert(c: str) -> str:
    p = _present(c)
    return (
        f"(CASE {p} WHEN 'Strongly agree' THEN 5 WHEN 'Agree' THEN 4 WHEN 'Neutral' THEN 3 "
        f"WHEN 'Disagree' THEN 2 WHEN 'Strongly disagree' THEN 1 ELSE 3 END)"
    )


def _flag(c: str) -> str:
    return f"COALESCE(lower({_strip(_present(c))}) IN ('yes', 'true', '1'), false)"


_SHEETS = f"""sheets AS (
  SELECT line_no, 'CUS_' || CAST(row_number() OVER (ORDER BY line_no) AS VARCHAR) AS customer_id,
    {', '.join(f"{_int_trunc(src)} AS {dst}" for src, dst in _REQUIRED)},
    {_int_round('delivery_time')} AS delivery_time,
    {_present('gender')} AS gender, {_present('marital_status')} AS marital_status,
    {_present('occupation')} AS occupation, {_present('educational_qualifications')} AS education,
    {_present('frequently_used_medium')} AS medium_used,
    {_present('frequently_ordered_meal_category')} AS meal_category,
    {_present('preference')} AS preference,
    {_likert('ease_and_convenient')} AS ease_convenience, {_flag('self_cooking')} AS self_cooking,
    {_likert('health_concern')} AS health_concern, {_flag('late_delivery')} AS late_delivery,
    {_flag('poor_hygiene')} AS poor_hygiene, {_likert('bad_past_experience')} AS bad_experience,
    {_likert('more_offers_and_discount')} AS more_offers_discount,
    {_present('maximum_wait_time')} AS max_wait_time,
    {_present('influence_of_rating')} AS influence_of_rating
  FROM survey_responses)"""

_DIM_CUSTOMER_COLUMNS = (
    "customer_id, age, gender, marital_status, occupation, education, family_size, "
    "medium_used, meal_category, preference, restaurant_rating, delivery_rating, "
    "orders_placed, delivery_time, order_value, ease_convenience, self_cooking, "
    "health_concern, late_delivery, poor_hygiene, bad_experience, more_offers_discount, "
    "max_wait_time, influence_of_rating"
)

_CUSTOMERS = f"""{_SHEETS},
customers AS (SELECT {_DIM_CUSTOMER_COLUMNS} FROM sheets WHERE
  {' AND '.join(f'{dst} IS NOT NULL' for _, dst in _REQUIRED)})"""

DIM_CUSTOMER_SQL = f"WITH {_CUSTOMERS} SELECT * FROM customers"

REJECTED_SURVEY_ROWS_SQL = f"""WITH {_SHEETS}
SELECT line_no, customer_id, CASE
  {' '.join(f"WHEN {dst} IS NULL THEN '{src}'" for src, dst in _REQUIRED)} END AS reason
FROM sheets WHERE {' OR '.join(f'{dst} IS NULL' for _, dst in _REQUIRED)}"""

SURVEY_RATING_BY_OCCUPATION_SQL = f"""WITH {_CUSTOMERS}
SELECT occupation, COUNT(*) AS respondents,
  AVG(restaurant_rating) AS avg_restaurant_rating, AVG(delivery_rating) AS avg_delivery_rating,
  AVG(orders_placed) AS avg_orders_placed, AVG(order_value) AS avg_order_value
FROM customers GROUP BY occupation"""

SURVEY_LIKERT_DISTRIBUTION_SQL = f"""WITH {_CUSTOMERS},
answers AS (
  SELECT 'ease_convenience' AS question, ease_convenience AS level FROM customers
  UNION ALL SELECT 'health_concern', health_concern FROM customers
  UNION ALL SELECT 'bad_experience', bad_experience FROM customers
  UNION ALL SELECT 'more_offers_discount', more_offers_discount FROM customers)
SELECT question, CAST(level AS INTEGER) AS level, COUNT(*) AS respondents FROM answers
GROUP BY 1, 2 ORDER BY 1, 2"""

SURVEY_MEDIUM_SHARE_SQL = f"""WITH {_CUSTOMERS}
SELECT medium_used, COUNT(*) AS respondents,
  {_pct('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS pct,
  AVG(CASE WHEN late_delivery THEN 1.0 ELSE 0.0 END) AS late_delivery_rate,
  AVG(CASE WHEN poor_hygiene THEN 1.0 ELSE 0.0 END) AS poor_hygiene_rate
FROM customers GROUP BY medium_used"""

SURVEY_ORDER_VALUE_BY_FAMILY_SQL = f"""WITH {_CUSTOMERS}
SELECT family_size, COUNT(*) AS respondents, AVG(order_value) AS avg_order_value,
  AVG(orders_placed) AS avg_orders_placed, AVG(delivery_time) AS avg_delivery_time
FROM customers GROUP BY family_size ORDER BY family_size"""

# --- Clickstream ---------------------------------------------------------------------

_EVENTS = f"""ev AS (
  SELECT line_no, {_present('user_id')} AS user_id, {_int_round('session_id')} AS sessionid,
    {_present('event_time')} AS timestamp, {_clean_label('event_type')} AS event_name,
    {_clean_label('product_id')} AS productid, {_money('amount')} AS amount,
    {_clean_label('outcome')} AS outcome
  FROM app_clickstream),
users AS (
  SELECT 'CLK_U' || CAST(row_number() OVER (ORDER BY first_line) AS VARCHAR) AS user_sk, user_id
  FROM (SELECT user_id, MIN(line_no) AS first_line FROM ev GROUP BY user_id)),
fact_ev AS (
  SELECT u.user_sk, e.* EXCLUDE (user_id), e.user_id,
    {_event_date('e.timestamp')} AS event_date
  FROM ev e JOIN users u ON u.user_id IS NOT DISTINCT FROM e.user_id)"""

DIM_USER_SQL = f"WITH {_EVENTS} SELECT user_sk, user_id FROM users"

FACT_APP_EVENTS_SQL = (
    f"WITH {_EVENTS} SELECT user_sk, sessionid, timestamp, event_name, productid, amount, outcome "
    "FROM fact_ev"
)

EVENT_FUNNEL_SQL = (
    f"WITH {_EVENTS} SELECT event_name, event_date, COUNT(*) AS events FROM fact_ev "
    "GROUP BY 1, 2 ORDER BY event_date NULLS LAST, event_name NULLS LAST"
)

LATEST_FUNNEL_SQL = (
    f"WITH {_EVENTS} SELECT event_name, event_date, COUNT(*) AS events FROM fact_ev "
    "GROUP BY 1, 2 ORDER BY event_date DESC NULLS FIRST, event_name NULLS LAST LIMIT 50"
)

DAILY_ACTIVE_USERS_SQL = (
    f"WITH {_EVENTS} SELECT event_date, COUNT(DISTINCT user_sk) AS users, COUNT(*) AS events "
    "FROM fact_ev GROUP BY event_date ORDER BY event_date NULLS LAST"
)

SESSION_SUMMARY_SQL = f"""WITH {_EVENTS}
SELECT user_sk, sessionid, COUNT(*) AS events,
  MIN({_event_time('timestamp')}) AS first_event, MAX({_event_time('timestamp')}) AS last_event,
  CAST(date_diff('second', MIN({_event_time('timestamp')}), MAX({_event_time('timestamp')})) AS BIGINT) AS duration_seconds,
  COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  CAST(SUM(amount) FILTER (WHERE event_name = 'purchase') AS DECIMAL(20,2)) AS amount
FROM fact_ev WHERE sessionid IS NOT NULL GROUP BY user_sk, sessionid"""

FUNNEL_CONVERSION_DAILY_SQL = f"""WITH {_EVENTS}
SELECT event_date,
  COUNT(DISTINCT user_sk) FILTER (WHERE event_name = 'product_view') AS viewers,
  COUNT(DISTINCT user_sk) FILTER (WHERE event_name = 'add_to_cart') AS carters,
  COUNT(DISTINCT user_sk) FILTER (WHERE event_name = 'purchase') AS buyers
FROM fact_ev GROUP BY event_date ORDER BY event_date NULLS LAST"""

PURCHASE_REVENUE_DAILY_SQL = f"""WITH {_EVENTS}
SELECT event_date, COUNT(*) AS purchases, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue,
  COUNT(DISTINCT user_sk) AS buyers
FROM fact_ev WHERE event_name = 'purchase' GROUP BY event_date ORDER BY event_date NULLS LAST"""

TOP_PRODUCTS_PURCHASED_SQL = f"""WITH {_EVENTS}
SELECT productid, COUNT(*) AS purchases, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue
FROM fact_ev WHERE event_name = 'purchase' AND productid IS NOT NULL
GROUP BY productid ORDER BY purchases DESC, productid COLLATE "binary" LIMIT 20"""

USER_ACTIVITY_SQL = f"""WITH {_EVENTS}
SELECT u.user_sk, u.user_id, COUNT(*) AS events, COUNT(DISTINCT f.sessionid) AS sessions,
  COUNT(*) FILTER (WHERE f.event_name = 'purchase') AS purchases,
  COUNT(DISTINCT f.event_date) AS active_days
FROM users u JOIN fact_ev f ON f.user_sk = u.user_sk GROUP BY u.user_sk, u.user_id"""

HOURLY_EVENTS_BY_TYPE_SQL = f"""WITH {_EVENTS},
t AS (SELECT event_name, {_event_time('timestamp')} AS ts FROM fact_ev)
SELECT event_name, date_trunc('hour', ts) AS hour, COUNT(*) AS events
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_EVENT_ROWS_SQL = """SELECT user_id, session_id, event_time, event_type, product_id, amount, outcome,
  COUNT(*) AS copies, MIN(line_no) AS first_line_no
FROM app_clickstream GROUP BY ALL HAVING COUNT(*) >= 2"""

# --- Reviews -------------------------------------------------------------------------

_REVIEWS = f"""rv AS (
  SELECT line_no, review_id, 'REV_' || {_present('user_id')} AS reviewer_id,
    {_int_round('score')} AS score,
    CASE WHEN {_number('time')} IS NOT NULL THEN CAST(CAST(trunc({_number('time')}) AS DECIMAL(38,0)) AS VARCHAR)
      ELSE {_strip(_present('time'))} END AS time,
    {_present('summary')} AS summary
  FROM product_reviews),
kept AS (SELECT DISTINCT reviewer_id, score, time, summary FROM rv
  WHERE reviewer_id IS NOT NULL AND score IS NOT NULL AND summary IS NOT NULL)"""

_SENTIMENT = r"""texts AS (SELECT DISTINCT summary FROM scored_source WHERE summary IS NOT NULL),
toks AS (SELECT summary, regexp_extract_all(lower(summary), '[\p{L}\p{Nd}'']+') AS t FROM texts),
pos AS (SELECT summary, t, generate_subscripts(t, 1) AS i FROM toks),
vals AS (
  SELECT p.summary,
    CASE WHEN lp.polarity IS NOT NULL THEN
      greatest(-1.0, least(1.0, lp.polarity * COALESCE(li.intensity, 1.0)))
      * CASE WHEN (p.i > 1 AND p.t[p.i - 1] IN ('not', 'no', 'never'))
              OR (p.i > 2 AND li.intensity IS NOT NULL AND p.t[p.i - 2] IN ('not', 'no', 'never'))
             THEN -0.5 ELSE 1.0 END
    END AS v
  FROM pos p
  LEFT JOIN sentiment_lexicon lp ON lp.word = p.t[p.i] AND lp.polarity IS NOT NULL
  LEFT JOIN sentiment_lexicon li ON p.i > 1 AND li.word = p.t[p.i - 1] AND li.intensity IS NOT NULL),
sentiment AS (
  SELECT x.summary, COALESCE(AVG(v.v), 0.0) AS sentiment_score
  FROM texts x LEFT JOIN vals v ON v.summary = x.summary GROUP BY x.summary)"""

REVIEW_SENTIMENT_SQL = (
    f"WITH scored_source AS (SELECT {_present('summary')} AS summary FROM product_reviews), "
    f"{_SENTIMENT} SELECT summary, sentiment_score FROM sentiment"
)

_FACT_REVIEWS = f"""{_REVIEWS},
scored_source AS (SELECT summary FROM kept),
{_SENTIMENT},
fact_rv AS (SELECT k.reviewer_id, k.score, k.time, k.summary, s.sentiment_score
  FROM kept k JOIN sentiment s USING (summary))"""

FACT_REVIEWS_SQL = f"WITH {_FACT_REVIEWS} SELECT * FROM fact_rv"

DIM_REVIEWER_SQL = f"WITH {_REVIEWS} SELECT DISTINCT reviewer_id FROM kept"

REVIEWS_SUMMARY_SQL = (
    f"WITH {_FACT_REVIEWS} SELECT score, COUNT(*) AS reviews, AVG(sentiment_score) AS avg_sentiment "
    "FROM fact_rv GROUP BY score ORDER BY score"
)

REVIEWS_BY_SCORE_SQL = REVIEWS_SUMMARY_SQL

_WHOLE_TIME = "(CASE WHEN regexp_full_match(time, '[+-]?\\d+') THEN TRY_CAST(time AS BIGINT) END)"

REVIEWER_ACTIVITY_SQL = f"""WITH {_FACT_REVIEWS}
SELECT reviewer_id, COUNT(*) AS reviews, AVG(score) AS avg_score,
  AVG(sentiment_score) AS avg_sentiment, MIN({_WHOLE_TIME}) AS first_time, MAX({_WHOLE_TIME}) AS last_time
FROM fact_rv GROUP BY reviewer_id"""

SENTIMENT_SCORE_DISAGREEMENT_SQL = f"""WITH {_FACT_REVIEWS}
SELECT * FROM fact_rv WHERE (score >= 4 AND sentiment_score < 0) OR (score <= 2 AND sentiment_score > 0)"""

REVIEWS_MONTHLY_SQL = f"""WITH {_FACT_REVIEWS},
t AS (SELECT *, {_WHOLE_TIME} AS secs FROM fact_rv)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER)) AS DATE) AS month,
  COUNT(*) AS reviews, AVG(score) AS avg_score, AVG(sentiment_score) AS avg_sentiment
FROM t WHERE secs IS NOT NULL GROUP BY 1 ORDER BY 1"""

PRODUCT_REVIEW_SCORES_SQL = f"""WITH s AS (
  SELECT {_present('product_id')} AS product_id, {_int_round('score')} AS score FROM product_reviews)
SELECT product_id, COUNT(*) AS reviews, AVG(score) AS avg_score,
  COUNT(*) FILTER (WHERE score = 5) AS five_star
FROM s WHERE product_id IS NOT NULL AND score IS NOT NULL GROUP BY product_id"""

REVIEW_HELPFULNESS_SQL = f"""WITH s AS (
  SELECT {_int_round('score')} AS score,
    TRY_CAST(round({_number('helpfulness_numerator')}, 0) AS BIGINT) AS num,
    TRY_CAST(round({_number('helpfulness_denominator')}, 0) AS BIGINT) AS den
  FROM product_reviews)
SELECT score, COUNT(*) AS reviews, CAST(SUM(num) AS BIGINT) AS helpful_votes,
  CAST(SUM(den) AS BIGINT) AS total_votes,
  CASE WHEN SUM(den) <> 0 THEN CAST(SUM(num) AS DOUBLE) / SUM(den) END AS helpful_ratio
FROM s WHERE score IS NOT NULL AND num IS NOT NULL AND den IS NOT NULL
GROUP BY score ORDER BY score"""

REJECTED_REVIEWS_SQL = f"""WITH {_REVIEWS}
SELECT line_no, review_id, CASE WHEN reviewer_id IS NULL THEN 'missing_user'
  WHEN score IS NULL THEN 'bad_score' ELSE 'missing_summary' END AS reason
FROM rv WHERE reviewer_id IS NULL OR score IS NULL OR summary IS NULL"""

# --- Cross-source ----------------------------------------------------------------------

MART_ROW_COUNTS_SQL = f"""WITH {_BASE}, {_DAILY}, {_AREA}, {_STATUS}, {_RESTAURANTS}, {_EVENTS}, {_FACT_REVIEWS}
SELECT 'v_orders_base' AS view, COUNT(*) AS rows FROM base
UNION ALL SELECT 'v_revenue_daily', COUNT(*) FROM daily
UNION ALL SELECT 'v_revenue_by_area', COUNT(*) FROM area
UNION ALL SELECT 'v_order_status_ratio', COUNT(*) FROM status
UNION ALL SELECT 'v_distance_items_dist', COUNT(*) FROM base WHERE distance_km IS NOT NULL
UNION ALL SELECT 'v_event_funnel', COUNT(*) FROM (SELECT DISTINCT event_name, event_date FROM fact_ev)
UNION ALL SELECT 'v_reviews_summary', COUNT(*) FROM (SELECT DISTINCT score FROM fact_rv)
UNION ALL SELECT 'v_top_restaurants', COUNT(*) FROM rest"""

_TABLE_COUNTS = f"""{_CUSTOMERS}, {_BASE}, {_EVENTS}, {_FACT_REVIEWS},
counts AS (
  SELECT 'dim_customer' AS table_name, (SELECT COUNT(*) FROM survey_responses) AS source_rows, (SELECT COUNT(*) FROM customers) AS loaded_rows
  UNION ALL SELECT 'dim_restaurant', (SELECT COUNT(*) FROM order_history), (SELECT COUNT(*) FROM dim_restaurant)
  UNION ALL SELECT 'dim_customer_orders', (SELECT COUNT(*) FROM order_history),
    (SELECT COUNT(DISTINCT customer_id) FROM parsed_orders)
  UNION ALL SELECT 'dim_time', (SELECT COUNT(*) FROM order_history),
    (SELECT COUNT(*) FROM (SELECT DISTINCT order_placed_at FROM parsed_orders))
  UNION ALL SELECT 'fact_orders', (SELECT COUNT(*) FROM order_history), (SELECT COUNT(*) FROM fact)
  UNION ALL SELECT 'dim_user', (SELECT COUNT(*) FROM app_clickstream), (SELECT COUNT(*) FROM users)
  UNION ALL SELECT 'fact_app_events', (SELECT COUNT(*) FROM app_clickstream), (SELECT COUNT(*) FROM fact_ev)
  UNION ALL SELECT 'fact_reviews', (SELECT COUNT(*) FROM product_reviews), (SELECT COUNT(*) FROM fact_rv)
  UNION ALL SELECT 'dim_reviewer', (SELECT COUNT(*) FROM product_reviews), (SELECT COUNT(DISTINCT reviewer_id) FROM kept))"""

LOAD_ROW_COUNTS_SQL = f"WITH {_TABLE_COUNTS} SELECT table_name, source_rows, loaded_rows FROM counts"

WAREHOUSE_REFRESH_SQL = (
    f"WITH {_TABLE_COUNTS} SELECT table_name, loaded_rows AS rows FROM counts"
)


def _loaded(tables: list[str]) -> str:
    names = ", ".join(f"'{t}'" for t in tables)
    return f"WITH {_TABLE_COUNTS} SELECT table_name, loaded_rows AS rows FROM counts WHERE table_name IN ({names})"


CUSTOMER_SURVEY_LOAD_SQL = _loaded(["dim_customer"])
ORDERS_LOAD_SQL = _loaded(["dim_restaurant", "dim_customer_orders", "dim_time", "fact_orders"])
CLICKSTREAM_LOAD_SQL = _loaded(["dim_user", "fact_app_events"])
CLICKSTREAM_STREAM_LOAD_SQL = CLICKSTREAM_LOAD_SQL
REVIEWS_LOAD_SQL = _loaded(["dim_reviewer", "fact_reviews"])
STAGING_EXPORTS_SQL = _loaded(
    ["dim_customer", "dim_restaurant", "dim_customer_orders", "dim_time", "fact_orders",
     "dim_user", "fact_app_events", "fact_reviews"]
)

FACT_ORDERS_LAYOUT_SQL = f"""WITH {_FACT}
SELECT CAST(date_trunc('month', order_placed_at) AS DATE) AS order_month, COUNT(*) AS orders
FROM fact GROUP BY 1 ORDER BY 1"""

ORACLE_SQL = {
    "fact_orders": FACT_ORDERS_SQL,
    "dim_restaurant": DIM_RESTAURANT_SQL,
    "dim_customer_orders": DIM_CUSTOMER_ORDERS_SQL,
    "dim_time": DIM_TIME_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_user": DIM_USER_SQL,
    "fact_app_events": FACT_APP_EVENTS_SQL,
    "review_sentiment": REVIEW_SENTIMENT_SQL,
    "fact_reviews": FACT_REVIEWS_SQL,
    "dim_reviewer": DIM_REVIEWER_SQL,
    "orders_base": ORDERS_BASE_SQL,
    "revenue_daily": REVENUE_DAILY_SQL,
    "revenue_by_area": REVENUE_BY_AREA_SQL,
    "order_status_ratio": ORDER_STATUS_RATIO_SQL,
    "distance_items_dist": DISTANCE_ITEMS_DIST_SQL,
    "event_funnel": EVENT_FUNNEL_SQL,
    "event_counts_stream": EVENT_FUNNEL_SQL,
    "reviews_summary": REVIEWS_SUMMARY_SQL,
    "restaurant_revenue": RESTAURANT_REVENUE_SQL,
    "mart_row_counts": MART_ROW_COUNTS_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "latest_orders": LATEST_ORDERS_SQL,
    "latest_daily_revenue": LATEST_DAILY_REVENUE_SQL,
    "top_areas": TOP_AREAS_SQL,
    "status_breakdown": STATUS_BREAKDOWN_SQL,
    "latest_distance_items": LATEST_DISTANCE_ITEMS_SQL,
    "latest_funnel": LATEST_FUNNEL_SQL,
    "reviews_by_score": REVIEWS_BY_SCORE_SQL,
    "top_restaurants": TOP_RESTAURANTS_SQL,
    "revenue_by_city_month": REVENUE_BY_CITY_MONTH_SQL,
    "orders_by_weekday_hour": ORDERS_BY_WEEKDAY_HOUR_SQL,
    "restaurant_status_ratio": RESTAURANT_STATUS_RATIO_SQL,
    "cancellation_reasons": CANCELLATION_REASONS_SQL,
    "discount_totals_daily": DISCOUNT_TOTALS_DAILY_SQL,
    "restaurant_prep_times": RESTAURANT_PREP_TIMES_SQL,
    "dish_popularity": DISH_POPULARITY_SQL,
    "customer_order_frequency": CUSTOMER_ORDER_FREQUENCY_SQL,
    "new_vs_repeat_customers_daily": NEW_VS_REPEAT_CUSTOMERS_DAILY_SQL,
    "order_calendar_gaps": ORDER_CALENDAR_GAPS_SQL,
    "top_restaurants_per_city": TOP_RESTAURANTS_PER_CITY_SQL,
    "revenue_running_total": REVENUE_RUNNING_TOTAL_SQL,
    "rejected_orders": REJECTED_ORDERS_SQL,
    "restaurant_name_conflicts": RESTAURANT_NAME_CONFLICTS_SQL,
    "rejected_survey_rows": REJECTED_SURVEY_ROWS_SQL,
    "survey_rating_by_occupation": SURVEY_RATING_BY_OCCUPATION_SQL,
    "survey_likert_distribution": SURVEY_LIKERT_DISTRIBUTION_SQL,
    "survey_medium_share": SURVEY_MEDIUM_SHARE_SQL,
    "survey_order_value_by_family": SURVEY_ORDER_VALUE_BY_FAMILY_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "funnel_conversion_daily": FUNNEL_CONVERSION_DAILY_SQL,
    "purchase_revenue_daily": PURCHASE_REVENUE_DAILY_SQL,
    "top_products_purchased": TOP_PRODUCTS_PURCHASED_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "hourly_events_by_type": HOURLY_EVENTS_BY_TYPE_SQL,
    "duplicate_event_rows": DUPLICATE_EVENT_ROWS_SQL,
    "reviewer_activity": REVIEWER_ACTIVITY_SQL,
    "sentiment_score_disagreement": SENTIMENT_SCORE_DISAGREEMENT_SQL,
    "reviews_monthly": REVIEWS_MONTHLY_SQL,
    "product_review_scores": PRODUCT_REVIEW_SCORES_SQL,
    "review_helpfulness": REVIEW_HELPFULNESS_SQL,
    "rejected_reviews": REJECTED_REVIEWS_SQL,
    "load_row_counts": LOAD_ROW_COUNTS_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "customer_survey_load": CUSTOMER_SURVEY_LOAD_SQL,
    "orders_load": ORDERS_LOAD_SQL,
    "clickstream_load": CLICKSTREAM_LOAD_SQL,
    "clickstream_stream_load": CLICKSTREAM_STREAM_LOAD_SQL,
    "reviews_load": REVIEWS_LOAD_SQL,
    "staging_exports": STAGING_EXPORTS_SQL,
    "fact_orders_layout": FACT_ORDERS_LAYOUT_SQL,
}

# --- Source audits --------------------------------------------------------------------

_SOURCE_COLUMNS = {
    "survey_responses": ["line_no"] + SURVEY_COLUMNS,
    "order_history": ["line_no"] + ORDER_COLUMNS,
    "app_clickstream": ["line_no"] + CLICKSTREAM_COLUMNS,
    "product_reviews": ["line_no"] + REVIEW_COLUMNS,
}

RAW_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS total_rows, "
    f"COUNT(*) FILTER (WHERE {_present(f'CAST({c} AS VARCHAR)')} IS NULL) AS missing FROM {t}"
    for t, cols in _SOURCE_COLUMNS.items()
    for c in cols
)


def _distance(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace(lower({c}), '[^0-9.]', '', 'g'), '') AS DECIMAL(18,6))"


_PARSED_COLUMNS = (
    [("order_history", "order_placed_at", _order_time)]
    + [("order_history", m, _number) for m in MONEY]
    + [("order_history", "distance", _distance)]
    + [("app_clickstream", "session_id", _number), ("app_clickstream", "amount", _number),
       ("app_clickstream", "event_time", _event_date)]
    + [("product_reviews", "score", _number), ("product_reviews", "time", _number)]
    + [("survey_responses", c, _number) for c in (
        "age", "family_size", "restaurant_rating", "delivery_rating", "no_of_orders_placed",
        "delivery_time", "order_value")]
)

UNPARSED_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {_present(c)} IS NOT NULL) AS present, "
    f"COUNT(*) FILTER (WHERE {_present(c)} IS NOT NULL AND {parse(_present(c))} IS NULL) AS bad FROM {t}"
    for t, c, parse in _PARSED_COLUMNS
)

ORACLE_SQL["raw_null_profile"] = RAW_NULL_PROFILE_SQL
ORACLE_SQL["unparsed_values"] = UNPARSED_VALUES_SQL

RESTAURANT_HOURLY_LOAD_SQL = f"""WITH {_FACT}
SELECT restaurant_id, CAST(hour(order_placed_at) AS INTEGER) AS hour, COUNT(*) AS orders,
  {_pct('COUNT(*)', 'SUM(COUNT(*)) OVER (PARTITION BY restaurant_id)')} AS pct
FROM fact GROUP BY 1, 2"""

DELIVERY_TYPE_MIX_DAILY_SQL = f"""WITH {_BASE}
SELECT order_date, delivery_type, COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue
FROM base GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"""

ORACLE_SQL["restaurant_hourly_load"] = RESTAURANT_HOURLY_LOAD_SQL
ORACLE_SQL["delivery_type_mix_daily"] = DELIVERY_TYPE_MIX_DAILY_SQL
