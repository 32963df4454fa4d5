"""DuckDB statements that state what the named queries return.

They are written straight from the definitions of the queries - correlated
subqueries and whole-group windows where that is the plainest statement - so
that the Spark plans, which are shaped for scale, can be checked against an
independent single-machine answer. Each statement reads the export tables as
views named web_events, intraday_events, products and promotions.
"""

from __future__ import annotations

from clickpath.rules import JOURNEY_LABELS, SANKEY_LABELS, LabelSet


def _sql_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _param(key: str, kind: str) -> str:
    matches = f"list_filter(event_params, lambda p: p.key = '{key}')"
    return (
        f"CASE WHEN len({matches}) > 1 THEN error('duplicate {key}') "
        f"ELSE {matches}[1].value.{kind} END"
    )


def events_cte(start: str = "20201101", end: str = "20210131", table: str = "web_events") -> str:
    """CTE `e`: events of shards [start, end] with sid, ts and the landing-page fields."""
    return f"""e AS (
  SELECT w.*,
    {_param('ga_session_id', 'int_value')} AS sid,
    event_timestamp AS ts,
    CASE WHEN event_name = 'session_start' THEN lower({_param('page_title', 'string_value')}) END AS page_title,
    CASE WHEN event_name = 'session_start' THEN lower({_param('page_location', 'string_value')}) END AS page_location
  FROM {table} w
  WHERE table_suffix BETWEEN '{start}' AND '{end}'
)"""


DISCOVERY_CTE = """disc AS (
  SELECT user_pseudo_id, sid, ts, rule FROM (
    SELECT user_pseudo_id, sid, ts,
      CASE
        WHEN event_name = 'session_start' AND contains(page_title, 'google merchandise store') THEN 1
        WHEN event_name = 'session_start' AND contains(page_location, 'google+redesign')
             AND NOT contains(page_title, 'google merchandise store') THEN 2
        WHEN event_name = 'select_promotion' THEN 3
        WHEN event_name = 'view_search_results' THEN 4
      END AS rule
    FROM e) x
  WHERE rule IS NOT NULL
)"""

STAGE_CASE = """CASE
        WHEN event_name IN ('view_item_list', 'view_promotion') THEN 1
        WHEN event_name = 'select_item' THEN 2
        WHEN event_name = 'view_item' THEN 3
        WHEN event_name = 'add_to_wishlist' THEN 4
        WHEN event_name = 'add_to_cart' THEN 5
        WHEN event_name = 'purchase' THEN 6
      END"""

ALL_FUNNEL_CTE = f"""funnel_all AS (
  SELECT user_pseudo_id, sid, ts, stage, it.item_id AS sku FROM (
    SELECT user_pseudo_id, sid, ts, {STAGE_CASE} AS stage, unnest(items) AS it
    FROM e) x
  WHERE stage IS NOT NULL
),
funnel AS (SELECT * FROM funnel_all WHERE sid IS NOT NULL)"""

NUMBERED_CTE = """numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_pseudo_id ORDER BY ts, sid NULLS FIRST, rule) AS rn
  FROM disc
)"""

# A funnel row takes the number of each discovery action at its exact session
# and time; otherwise the largest number anchored at a funnel instant of its
# session no later than itself, else 0.
RANKED_CTE = """anchor AS (SELECT * FROM numbered WHERE sid IS NOT NULL),
ranked AS (
  SELECT f.user_pseudo_id, f.sid, f.ts, f.stage, f.sku, a.rn AS lvl_1_rank
  FROM funnel f JOIN anchor a ON a.sid = f.sid AND a.ts = f.ts
  UNION ALL
  SELECT f.user_pseudo_id, f.sid, f.ts, f.stage, f.sku,
    coalesce((SELECT max(a.rn) FROM anchor a
              WHERE a.sid = f.sid AND a.ts <= f.ts
                AND EXISTS (SELECT 1 FROM funnel g WHERE g.sid = a.sid AND g.ts = a.ts)), 0)
  FROM funnel f
  WHERE NOT EXISTS (SELECT 1 FROM anchor a WHERE a.sid = f.sid AND a.ts = f.ts)
)"""

LOOKUP_CTE = """lookup AS (SELECT DISTINCT sid, rn AS lvl_1_rank, rule FROM numbered)"""


def attributed_cte(labels: LabelSet) -> str:
    return f"""attributed AS (
  SELECT r.user_pseudo_id, r.sid, r.ts, r.stage, r.sku,
    coalesce({_sql_list(labels.discovery)}[l.rule], '{labels.fallback}') AS disco_action,
    {_sql_list(labels.stages)}[r.stage] AS funnel_action
  FROM ranked r LEFT JOIN lookup l ON l.sid = r.sid AND l.lvl_1_rank = r.lvl_1_rank
)"""


DIMS_CTE = """dims AS (
  SELECT sid, max(device.category) AS category, max(geo.region) AS region, max(geo.city) AS city,
    max(traffic_source.source || traffic_source.medium) AS source_medium,
    max(traffic_source.name) AS campaign_name
  FROM e GROUP BY sid
)"""

METRICS_CTE = """metrics AS (
  SELECT sid, sku, sum(revenue) AS revenue, count(quantity) AS items FROM (
    SELECT sid, unnest(items).item_id AS sku, ecommerce.purchase_revenue AS revenue,
      ecommerce.total_item_quantity AS quantity
    FROM e WHERE event_name = 'purchase') x
  GROUP BY sid, sku
)"""


def journey_ctes(labels: LabelSet = JOURNEY_LABELS, start="20201101", end="20210131",
                 table="web_events", events: str | None = None) -> str:
    """CTEs e ... journey; `journey` has the 19 journey columns."""
    first = events or events_cte(start, end, table)
    return f"""{first},
{DISCOVERY_CTE},
{ALL_FUNNEL_CTE},
{NUMBERED_CTE},
{RANKED_CTE},
{LOOKUP_CTE},
{attributed_cte(labels)},
{DIMS_CTE},
{METRICS_CTE},
journey AS (
  SELECT a.sid AS session_id, a.user_pseudo_id, make_timestamp(a.ts) AS hit_time,
    d.category, d.region, d.city, d.source_medium, d.campaign_name,
    a.disco_action, a.funnel_action,
    CASE WHEN a.stage = 1 THEN a.sid END AS impressions,
    CASE WHEN a.stage = 2 THEN a.sid END AS clicks,
    CASE WHEN a.stage = 3 THEN a.sid END AS pdpViews,
    CASE WHEN a.stage = 4 THEN a.sid END AS atw,
    CASE WHEN a.stage = 5 THEN a.sid END AS atb,
    CASE WHEN a.stage = 6 THEN a.sid END AS purchase,
    a.sku, m.revenue, m.items::BIGINT AS items
  FROM attributed a
  LEFT JOIN dims d ON d.sid = a.sid
  LEFT JOIN metrics m ON m.sid = a.sid AND m.sku = a.sku
)"""


JOURNEY = "WITH " + journey_ctes()
SANKEY_JOURNEY = "WITH " + journey_ctes(SANKEY_LABELS)

EVENT_SESSION_IDS_SQL = f"""WITH {events_cte()}
SELECT event_timestamp, event_name, user_pseudo_id, table_suffix, sid AS session_id FROM e"""

LANDING_PAGES_SQL = f"""WITH {events_cte()}
SELECT sid AS session_id, user_pseudo_id, make_timestamp(ts) AS hit_time, page_title, page_location
FROM e WHERE event_name = 'session_start'"""

ITEM_EVENTS_SQL = f"""WITH {events_cte()}
SELECT event_date, make_timestamp(ts) AS hit_time, user_pseudo_id, sid AS session_id, event_name,
  it.item_id, it.promotion_name, revenue, quantity AS items
FROM (SELECT *, unnest(items) AS it, ecommerce.purchase_revenue AS revenue,
        ecommerce.total_item_quantity AS quantity FROM e) x"""

EVENT_CONTEXT_SQL = f"""WITH {events_cte()}
SELECT event_date, make_timestamp(ts) AS hit_time, user_pseudo_id, sid AS session_id, event_name,
  device.category AS category, geo.region AS region, geo.city AS city, page_title, page_location,
  traffic_source.source || traffic_source.medium AS source_medium, traffic_source.name AS campaign_name
FROM e"""

FLATTEN_EVENT_PARAMS_SQL = """SELECT event_timestamp, event_name, user_pseudo_id, table_suffix,
  pos::INTEGER AS position, p.key AS key, p.value.string_value AS string_value,
  p.value.int_value AS int_value, p.value.double_value AS double_value
FROM (SELECT *, unnest(event_params) AS p, unnest(generate_series(1, len(event_params))) AS pos
      FROM web_events) x"""

DISCOVERY_ACTIONS_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}
SELECT user_pseudo_id, sid AS session_id, make_timestamp(ts) AS hit_time,
  {_sql_list(JOURNEY_LABELS.discovery)}[rule] AS disco_action,
  {_sql_list(SANKEY_LABELS.discovery)}[rule] AS sankey_label
FROM disc"""

FUNNEL_ACTIONS_SQL = f"""WITH {events_cte()}, {ALL_FUNNEL_CTE}
SELECT user_pseudo_id, sid AS session_id, make_timestamp(ts) AS hit_time,
  {_sql_list(JOURNEY_LABELS.stages)}[stage] AS funnel_action,
  {_sql_list(SANKEY_LABELS.stages)}[stage] AS sankey_stage, sku
FROM funnel"""

ACTION_LOG_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}, {ALL_FUNNEL_CTE}
SELECT user_pseudo_id, sid AS session_id, make_timestamp(ts) AS hit_time,
  {_sql_list(JOURNEY_LABELS.discovery)}[rule] AS disco_action, '' AS funnel_action, '' AS sku
FROM disc
UNION ALL
SELECT user_pseudo_id, sid, make_timestamp(ts), '', {_sql_list(JOURNEY_LABELS.stages)}[stage], sku
FROM funnel_all"""

NUMBER_DISCOVERIES_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}, {NUMBERED_CTE}
SELECT user_pseudo_id, sid AS session_id, make_timestamp(ts) AS hit_time,
  {_sql_list(JOURNEY_LABELS.discovery)}[rule] AS disco_action, rn AS lvl_1_rn
FROM numbered"""

ANCHORED_FUNNEL_RANKS_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}, {ALL_FUNNEL_CTE},
{NUMBERED_CTE}, {RANKED_CTE}
SELECT user_pseudo_id, sid AS session_id, make_timestamp(ts) AS hit_time,
  {_sql_list(JOURNEY_LABELS.stages)}[stage] AS funnel_action, sku, lvl_1_rank
FROM ranked"""

DISCOVERY_LOOKUP_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}, {NUMBERED_CTE}, {LOOKUP_CTE}
SELECT sid AS session_id, lvl_1_rank, {_sql_list(JOURNEY_LABELS.discovery)}[rule] AS disco_action
FROM lookup"""

ATTRIBUTE_ACTIONS_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}, {ALL_FUNNEL_CTE},
{NUMBERED_CTE}, {RANKED_CTE}, {LOOKUP_CTE}, {attributed_cte(JOURNEY_LABELS)}
SELECT user_pseudo_id, sid AS session_id, make_timestamp(ts) AS hit_time, disco_action,
  funnel_action, sku
FROM attributed"""

SESSION_DIMENSIONS_SQL = f"""WITH {events_cte()}, {DIMS_CTE}
SELECT sid AS session_id, category, region, city, source_medium, campaign_name FROM dims"""

PURCHASE_METRICS_SQL = f"""WITH {events_cte()}, {METRICS_CTE}
SELECT sid AS session_id, sku, revenue, items::BIGINT AS items FROM metrics"""

JOURNEY_TABLE_SQL = JOURNEY + "\nSELECT * FROM journey"

SANKEY_TABLE_SQL = SANKEY_JOURNEY + """
SELECT sku, count(*) AS action_units, disco_action,
  disco_action || ' ' || funnel_action AS from_variable,
  CASE WHEN funnel_action = 'pdpView' THEN disco_action || ' atb'
       WHEN funnel_action = 'atb' THEN disco_action || ' purchase' END AS to_variable,
  category, region, city, source_medium, campaign_name,
  sum(items)::BIGINT AS units_sold, sum(revenue) AS revenue
FROM journey
GROUP BY sku, disco_action, funnel_action, category, region, city, source_medium, campaign_name"""

SANKEY_LINKS_SQL = SANKEY_JOURNEY + """
SELECT disco_action || ' ' || funnel_action AS from_variable,
  CASE WHEN funnel_action = 'pdpView' THEN disco_action || ' atb'
       ELSE disco_action || ' purchase' END AS to_variable,
  count(*) AS value
FROM journey WHERE funnel_action IN ('pdpView', 'atb')
GROUP BY 1, 2"""

DISCOVERY_PDP_VIEWS_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}, {ALL_FUNNEL_CTE},
{NUMBERED_CTE}, {RANKED_CTE}, {LOOKUP_CTE}, {attributed_cte(JOURNEY_LABELS)}
SELECT disco_action, count(*) AS pdp_views FROM attributed
WHERE funnel_action = '3.pdpView' GROUP BY disco_action"""

DISCOVERY_VOLUME_SQL = JOURNEY + """
SELECT disco_action, count(*) AS rows, count(DISTINCT session_id) AS sessions,
  count(*) / sum(count(*)) OVER () AS share
FROM journey GROUP BY disco_action"""

FUNNEL_SUMMARY_SQL = JOURNEY + """
SELECT disco_action,
  count(DISTINCT impressions) AS impression_sessions, count(DISTINCT clicks) AS click_sessions,
  count(DISTINCT pdpViews) AS pdp_view_sessions, count(DISTINCT atw) AS wishlist_sessions,
  count(DISTINCT atb) AS basket_sessions, count(DISTINCT purchase) AS purchase_sessions
FROM journey GROUP BY disco_action"""

CONVERSION_RATE_SQL = JOURNEY + """
SELECT disco_action, count(DISTINCT pdpViews) AS pdp_view_sessions,
  count(DISTINCT purchase) AS purchase_sessions,
  count(DISTINCT purchase) / nullif(count(DISTINCT pdpViews), 0) AS conversion_rate
FROM journey GROUP BY disco_action"""

REVENUE_PER_UNIT_SQL = JOURNEY + """
SELECT disco_action, sum(revenue) AS revenue, sum(items)::BIGINT AS units,
  sum(revenue) / nullif(sum(items), 0) AS revenue_per_unit
FROM journey WHERE funnel_action = '6.purchase' GROUP BY disco_action"""

VALUE_PER_PURCHASE_SQL = JOURNEY + """
SELECT disco_action, sum(revenue) AS revenue, count(DISTINCT session_id) AS purchase_sessions,
  sum(revenue) / nullif(count(DISTINCT session_id), 0) AS value_per_purchase
FROM journey WHERE funnel_action = '6.purchase' GROUP BY disco_action"""

PDP_VOLUME_RANK_SQL = JOURNEY + """
SELECT disco_action, count(pdpViews) AS pdp_views,
  (rank() OVER (ORDER BY count(pdpViews) DESC))::INTEGER AS pdp_rank
FROM journey GROUP BY disco_action"""

CHANNEL_LANDING_DRIVERS_SQL = JOURNEY + """
SELECT disco_action, source_medium, campaign_name, count(*) AS rows,
  count(DISTINCT session_id) AS sessions, count(DISTINCT pdpViews) AS pdp_view_sessions,
  count(DISTINCT purchase) AS purchase_sessions
FROM journey WHERE disco_action IN ('landPLP', 'landPDP')
GROUP BY disco_action, source_medium, campaign_name"""

_STAGE_ROWS = """count(*) FILTER (WHERE funnel_action = '1.impression') AS impression_rows,
  count(*) FILTER (WHERE funnel_action = '2.click') AS click_rows,
  count(*) FILTER (WHERE funnel_action = '3.pdpView') AS pdp_view_rows,
  count(*) FILTER (WHERE funnel_action = '4.atw') AS wishlist_rows,
  count(*) FILTER (WHERE funnel_action = '5.atb') AS basket_rows,
  count(*) FILTER (WHERE funnel_action = '6.purchase') AS purchase_rows"""

SKU_FUNNEL_REPORT_SQL = JOURNEY + f"""
SELECT sku, disco_action, {_STAGE_ROWS},
  count(DISTINCT purchase) AS purchase_sessions,
  sum(revenue) FILTER (WHERE funnel_action = '6.purchase') AS revenue
FROM journey GROUP BY sku, disco_action"""

CATEGORY_FUNNEL_REPORT_SQL = JOURNEY + f"""
SELECT p.item_category, j.disco_action, {_STAGE_ROWS},
  count(DISTINCT j.purchase) AS purchase_sessions
FROM journey j LEFT JOIN products p ON p.item_id = j.sku
GROUP BY p.item_category, j.disco_action"""

_SESSION_ROWS = f"WITH {events_cte()}"

SESSION_SUMMARY_SQL = _SESSION_ROWS + """
SELECT user_pseudo_id, sid AS session_id, make_timestamp(min(ts)) AS started,
  make_timestamp(max(ts)) AS ended, ((max(ts) - min(ts)) // 1000000)::BIGINT AS duration_s,
  count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
  coalesce(bool_or(len(list_filter(event_params, lambda p: p.key = 'session_engaged'
                                   AND p.value.string_value = '1')) > 0), false) AS engaged,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  sum(ecommerce.purchase_revenue) FILTER (WHERE event_name = 'purchase') AS revenue
FROM e WHERE sid IS NOT NULL GROUP BY user_pseudo_id, sid"""

GAP_SESSIONIZATION_SQL = _SESSION_ROWS + """,
g AS (
  SELECT user_pseudo_id, sid, ts,
    CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000000 THEN 1 ELSE 0 END AS opens
  FROM e WHERE user_pseudo_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY ts)
),
n AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_pseudo_id ORDER BY ts, opens DESC
                             ROWS UNBOUNDED PRECEDING) AS k
  FROM g
)
SELECT user_pseudo_id, make_timestamp(min(ts)) AS session_start, make_timestamp(max(ts)) AS session_end,
  count(*) AS events, count(DISTINCT sid) AS supplied_ids
FROM n GROUP BY user_pseudo_id, k"""

_PAGE = "split_part(lower(" + _param("page_location", "string_value") + "), '?', 1)"

LANDING_PAGE_REPORT_SQL = _SESSION_ROWS + f""",
s AS (SELECT user_pseudo_id, sid, count(*) FILTER (WHERE event_name = 'page_view') AS pv
      FROM e WHERE sid IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT user_pseudo_id, sid, {_PAGE} AS landing_page
      FROM e WHERE event_name = 'session_start' AND sid IS NOT NULL)
SELECT l.landing_page, count(*) AS sessions, count(*) FILTER (WHERE coalesce(s.pv, 0) <= 1) AS bounces,
  count(*) FILTER (WHERE coalesce(s.pv, 0) <= 1) / count(*) AS bounce_rate
FROM l LEFT JOIN s ON s.user_pseudo_id IS NOT DISTINCT FROM l.user_pseudo_id AND s.sid = l.sid
GROUP BY l.landing_page"""

EXIT_PAGE_REPORT_SQL = _SESSION_ROWS + f""",
v AS (SELECT user_pseudo_id, sid, ts, {_PAGE} AS page FROM e
      WHERE event_name = 'page_view' AND sid IS NOT NULL),
x AS (SELECT user_pseudo_id, sid, max(page ORDER BY page NULLS FIRST) AS page FROM (
        SELECT * FROM v WHERE (user_pseudo_id, sid, ts) IN (
          SELECT (user_pseudo_id, sid, max(ts)) FROM v GROUP BY user_pseudo_id, sid)) q
      GROUP BY ALL)
SELECT page AS exit_page, count(*) AS exits, count(*) / sum(count(*)) OVER () AS share
FROM x GROUP BY page"""

_SANKEY_STAGE = f"{_sql_list(SANKEY_LABELS.stages)}[{STAGE_CASE}]"

DAILY_FUNNEL_TREND_SQL = _SESSION_ROWS + f"""
SELECT event_date, stage, count(DISTINCT CASE WHEN sid IS NOT NULL THEN row(user_pseudo_id, sid) END) AS sessions,
  count(*) AS events
FROM (SELECT *, {_SANKEY_STAGE} AS stage FROM e) x
WHERE stage IS NOT NULL GROUP BY event_date, stage"""

TOP_SESSION_PATHS_SQL = _SESSION_ROWS + f""",
f AS (SELECT user_pseudo_id, sid, stage, min(ts) AS first_ts FROM (
        SELECT *, {STAGE_CASE} AS stage FROM e WHERE sid IS NOT NULL) x
      WHERE stage IS NOT NULL GROUP BY ALL),
p AS (SELECT user_pseudo_id, sid,
        string_agg({_sql_list(SANKEY_LABELS.stages)}[stage], ' > ' ORDER BY first_ts, stage) AS path
      FROM f GROUP BY ALL),
s AS (SELECT DISTINCT user_pseudo_id, sid FROM e WHERE sid IS NOT NULL),
c AS (SELECT coalesce(p.path, '') AS path, count(*) AS sessions
      FROM s LEFT JOIN p ON p.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND p.sid = s.sid
      GROUP BY 1)
SELECT (row_number() OVER (ORDER BY sessions DESC, path))::INTEGER AS rank, path, sessions
FROM c ORDER BY sessions DESC, path LIMIT 20"""

ITEM_LIST_CTR_SQL = _SESSION_ROWS + """
SELECT item_id,
  count(*) FILTER (WHERE event_name = 'view_item_list') AS impressions,
  count(*) FILTER (WHERE event_name = 'select_item') AS clicks,
  count(*) FILTER (WHERE event_name = 'view_item') AS views,
  count(*) FILTER (WHERE event_name = 'select_item')
    / nullif(count(*) FILTER (WHERE event_name = 'view_item_list'), 0) AS ctr
FROM (SELECT event_name, unnest(items).item_id AS item_id FROM e
      WHERE event_name IN ('view_item_list', 'select_item', 'view_item')) x
GROUP BY item_id
HAVING impressions > 0 OR clicks > 0"""

SEARCH_TERM_REPORT_SQL = _SESSION_ROWS + f""",
s AS (SELECT user_pseudo_id, sid, ts,
        lower(regexp_replace({_param('search_term', 'string_value')}, '^\\s+|\\s+$', '', 'g')) AS term
      FROM e WHERE event_name = 'view_search_results'),
b AS (SELECT user_pseudo_id, sid, max(ts) AS last_purchase FROM e
      WHERE event_name = 'purchase' AND sid IS NOT NULL GROUP BY ALL),
ss AS (SELECT term, user_pseudo_id, sid, min(ts) AS first_search FROM s WHERE sid IS NOT NULL GROUP BY ALL)
SELECT t.term, t.searches, coalesce(x.sessions, 0) AS sessions, coalesce(x.buying_sessions, 0) AS buying_sessions
FROM (SELECT term, count(*) AS searches FROM s GROUP BY term) t
LEFT JOIN (
  SELECT ss.term, count(*) AS sessions,
    count(*) FILTER (WHERE b.last_purchase >= ss.first_search) AS buying_sessions
  FROM ss LEFT JOIN b ON b.user_pseudo_id IS NOT DISTINCT FROM ss.user_pseudo_id AND b.sid = ss.sid
  GROUP BY ss.term) x ON x.term IS NOT DISTINCT FROM t.term"""

CART_ABANDONMENT_SQL = _SESSION_ROWS + """,
s AS (SELECT user_pseudo_id, sid, max(device.category) AS device_category,
        bool_or(event_name = 'add_to_cart') AS cart, bool_or(event_name = 'purchase') AS bought
      FROM e WHERE sid IS NOT NULL GROUP BY ALL)
SELECT device_category, count(*) FILTER (WHERE cart) AS cart_sessions,
  count(*) FILTER (WHERE cart AND NOT bought) AS abandoned,
  count(*) FILTER (WHERE cart AND NOT bought) / nullif(count(*) FILTER (WHERE cart), 0) AS abandonment_rate
FROM s GROUP BY device_category"""

TIME_TO_PURCHASE_SQL = _SESSION_ROWS + """,
s AS (SELECT user_pseudo_id, sid, min(ts) AS first_ts,
        min(ts) FILTER (WHERE event_name = 'purchase') AS purchase_ts
      FROM e WHERE sid IS NOT NULL GROUP BY ALL HAVING purchase_ts IS NOT NULL)
SELECT s.user_pseudo_id, s.sid AS session_id, make_timestamp(s.first_ts) AS first_event,
  make_timestamp(s.purchase_ts) AS first_purchase, (s.purchase_ts - s.first_ts) / 1000000.0 AS seconds,
  (SELECT count(*) FROM e WHERE e.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id
     AND e.sid = s.sid AND e.ts < s.purchase_ts) AS events_before
FROM s"""

NEW_VS_RETURNING_SQL = _SESSION_ROWS + """
SELECT event_date, count(DISTINCT user_pseudo_id) AS active,
  count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'first_visit') AS new,
  count(DISTINCT user_pseudo_id) - count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'first_visit') AS returning
FROM e WHERE user_pseudo_id IS NOT NULL GROUP BY event_date"""

ACQUISITION_COHORTS_SQL = _SESSION_ROWS + """,
r AS (SELECT user_pseudo_id, strptime(event_date, '%Y%m%d')::DATE AS day, event_name FROM e
      WHERE user_pseudo_id IS NOT NULL),
c AS (SELECT user_pseudo_id, date_trunc('week', min(day))::DATE AS cohort_week FROM r
      WHERE event_name = 'first_visit' GROUP BY ALL),
w AS (SELECT DISTINCT user_pseudo_id, date_trunc('week', day)::DATE AS week FROM r)
SELECT c.cohort_week, ((w.week - c.cohort_week) // 7)::INTEGER AS week_number,
  count(*) AS browsers, any_value(z.cohort_size) AS cohort_size
FROM w JOIN c USING (user_pseudo_id)
JOIN (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL) z USING (cohort_week)
GROUP BY 1, 2"""

ORDERED_FUNNEL_SQL = _SESSION_ROWS + """,
r AS (SELECT user_pseudo_id, sid, ts, event_name FROM e WHERE sid IS NOT NULL),
s1 AS (SELECT user_pseudo_id, sid, min(ts) AS t FROM r WHERE event_name = 'view_item' GROUP BY ALL),
s2 AS (SELECT r.user_pseudo_id, r.sid, min(r.ts) AS t FROM r JOIN s1
         ON r.user_pseudo_id IS NOT DISTINCT FROM s1.user_pseudo_id AND r.sid = s1.sid
       WHERE r.event_name = 'add_to_cart' AND r.ts >= s1.t GROUP BY ALL),
s3 AS (SELECT r.user_pseudo_id, r.sid, min(r.ts) AS t FROM r JOIN s2
         ON r.user_pseudo_id IS NOT DISTINCT FROM s2.user_pseudo_id AND r.sid = s2.sid
       WHERE r.event_name = 'begin_checkout' AND r.ts >= s2.t GROUP BY ALL),
s4 AS (SELECT r.user_pseudo_id, r.sid, min(r.ts) AS t FROM r JOIN s3
         ON r.user_pseudo_id IS NOT DISTINCT FROM s3.user_pseudo_id AND r.sid = s3.sid
       WHERE r.event_name = 'purchase' AND r.ts >= s3.t GROUP BY ALL)
SELECT 1::INTEGER AS step, 'view_item' AS event_name, (SELECT count(*) FROM s1) AS sessions
UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'begin_checkout', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4)"""

KEPT_ORDERS_CTE = """p AS (
  SELECT event_date, user_pseudo_id, ecommerce.transaction_id AS tid, event_timestamp AS ts,
    ecommerce.purchase_revenue AS revenue, items
  FROM web_events WHERE event_name = 'purchase'
),
kept AS (
  SELECT event_date, user_pseudo_id, tid, ts, revenue, items FROM (
    SELECT *, row_number() OVER (PARTITION BY tid ORDER BY ts, revenue DESC NULLS LAST) AS k
    FROM p WHERE tid IS NOT NULL AND tid <> '(not set)') x
  WHERE k = 1
  UNION ALL
  SELECT event_date, user_pseudo_id, tid, ts, revenue, items FROM p
  WHERE tid IS NULL OR tid = '(not set)'
)"""

TRANSACTION_REVENUE_DAILY_SQL = f"""WITH {KEPT_ORDERS_CTE}
SELECT event_date, count(*) AS orders, sum(coalesce(revenue, 0.0)) AS revenue FROM kept GROUP BY event_date"""

BROWSER_VALUE_RFM_SQL = f"""WITH {KEPT_ORDERS_CTE}
SELECT user_pseudo_id, count(*) AS orders, sum(coalesce(revenue, 0.0)) AS revenue,
  max(strptime(event_date, '%Y%m%d')::DATE) AS last_order_date,
  (DATE '2021-01-31' - max(strptime(event_date, '%Y%m%d')::DATE))::INTEGER AS recency_days
FROM kept WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id"""

ADDITIVE_ITEM_REVENUE_SQL = _SESSION_ROWS + """,
x AS (SELECT sid, user_pseudo_id, ecommerce.transaction_id AS transaction_id,
        ecommerce.purchase_revenue AS order_revenue,
        list_sum(list_transform(items, lambda i: coalesce(i.price * i.quantity, 0.0))) AS total_weight,
        len(items) AS n_items, unnest(items) AS it
      FROM e WHERE event_name = 'purchase')
SELECT sid AS session_id, user_pseudo_id, transaction_id, it.item_id AS sku, it.quantity AS quantity,
  order_revenue * CASE WHEN total_weight <> 0 THEN coalesce(it.price * it.quantity, 0.0) / total_weight
                       ELSE 1.0 / n_items END AS item_revenue
FROM x"""

PROMOTION_AUDIT_SQL = _SESSION_ROWS + """,
el AS (SELECT user_pseudo_id, sid, ts, strptime(event_date, '%Y%m%d')::DATE AS day,
         event_name = 'select_promotion' AS is_click, unnest(items).promotion_id AS promotion_id
       FROM e WHERE event_name IN ('view_promotion', 'select_promotion')),
m AS (SELECT el.*, pr.start_date, pr.end_date FROM el JOIN promotions pr USING (promotion_id)),
b AS (SELECT m.promotion_id, count(DISTINCT row(m.user_pseudo_id, m.sid)) AS buying_sessions
      FROM m WHERE m.is_click AND m.sid IS NOT NULL AND EXISTS (
        SELECT 1 FROM e WHERE e.event_name = 'purchase' AND e.sid = m.sid
          AND e.user_pseudo_id IS NOT DISTINCT FROM m.user_pseudo_id AND e.ts >= m.ts)
      GROUP BY 1)
SELECT pr.promotion_id, pr.promotion_name,
  count(m.promotion_id) FILTER (WHERE NOT m.is_click) AS views,
  count(m.promotion_id) FILTER (WHERE m.is_click) AS clicks,
  count(m.promotion_id) FILTER (WHERE m.is_click)
    / nullif(count(m.promotion_id) FILTER (WHERE NOT m.is_click), 0) AS ctr,
  coalesce(any_value(b.buying_sessions), 0) AS buying_sessions,
  count(m.promotion_id) FILTER (WHERE m.day < m.start_date OR m.day > m.end_date) AS outside_window
FROM promotions pr LEFT JOIN m USING (promotion_id) LEFT JOIN b USING (promotion_id)
GROUP BY pr.promotion_id, pr.promotion_name"""

DATA_QUALITY_AUDIT_SQL = "WITH " + journey_ctes() + f""",
per AS (SELECT table_suffix, event_date, sid, {STAGE_CASE} AS stage, items FROM e)
SELECT p.table_suffix, count(*) AS events, count(*) FILTER (WHERE sid IS NULL) AS no_session,
  count(*) FILTER (WHERE stage IS NOT NULL AND coalesce(len(items), 0) = 0) AS funnel_without_items,
  coalesce(sum(CASE WHEN stage IS NOT NULL THEN len(list_filter(items, lambda i: i IS NULL OR i.item_id IS NULL)) END), 0)::BIGINT AS items_without_sku,
  coalesce(any_value(u.discovery), 0) AS discovery,
  coalesce(any_value(u.unanchored), 0) AS unanchored,
  count(*) FILTER (WHERE event_date <> p.table_suffix) AS late
FROM per p
LEFT JOIN (
  SELECT x.table_suffix, count(*) AS discovery,
    count(*) FILTER (WHERE x.sid IS NULL OR NOT EXISTS (
      SELECT 1 FROM funnel f WHERE f.sid = x.sid AND f.ts = x.ts)) AS unanchored
  FROM (
    SELECT table_suffix, sid, ts,
      CASE
        WHEN event_name = 'session_start' AND contains(page_title, 'google merchandise store') THEN 1
        WHEN event_name = 'session_start' AND contains(page_location, 'google+redesign')
             AND NOT contains(page_title, 'google merchandise store') THEN 2
        WHEN event_name = 'select_promotion' THEN 3
        WHEN event_name = 'view_search_results' THEN 4
      END AS rule
    FROM e) x
  WHERE x.rule IS NOT NULL GROUP BY 1) u ON u.table_suffix = p.table_suffix
GROUP BY p.table_suffix"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT table_suffix, count(*) AS rows, count(*) FILTER (WHERE lateness > 0) AS late_rows,
  greatest(max(lateness), 0)::INTEGER AS max_lateness_days, count(*) FILTER (WHERE lateness < 0) AS early_rows
FROM (SELECT table_suffix, strptime(table_suffix, '%Y%m%d')::DATE - strptime(event_date, '%Y%m%d')::DATE AS lateness
      FROM web_events) x
GROUP BY table_suffix"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT ecommerce.transaction_id AS transaction_id, count(*) AS purchase_events,
  count(DISTINCT event_timestamp) AS distinct_times, make_timestamp(min(event_timestamp)) AS first_time,
  make_timestamp(max(event_timestamp)) AS last_time, count(DISTINCT ecommerce.purchase_revenue) AS revenues
FROM web_events
WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)'
GROUP BY 1 HAVING count(*) >= 2"""

SESSION_ID_COLLISIONS_SQL = _SESSION_ROWS + """
SELECT sid AS session_id, count(DISTINCT user_pseudo_id) AS browsers, count(*) AS events
FROM e WHERE sid IS NOT NULL GROUP BY sid HAVING count(DISTINCT user_pseudo_id) >= 2"""

SESSION_DIMENSION_CONFLICTS_SQL = _SESSION_ROWS + """
SELECT sid AS session_id, count(DISTINCT device.category) AS categories, count(DISTINCT geo.region) AS regions,
  count(DISTINCT geo.city) AS cities, count(DISTINCT user_pseudo_id) AS browsers
FROM e WHERE sid IS NOT NULL GROUP BY sid
HAVING count(DISTINCT device.category) >= 2 OR count(DISTINCT geo.region) >= 2 OR count(DISTINCT geo.city) >= 2"""

TOP_BROWSERS_BY_VOLUME_SQL = f"""WITH {events_cte('0', '99999999')},
b AS (SELECT user_pseudo_id, count(*) AS events, count(DISTINCT sid) AS sessions FROM e
      WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY events DESC, user_pseudo_id))::INTEGER AS rank, user_pseudo_id, events,
  sessions, events / (SELECT count(*) FROM web_events) AS share
FROM b ORDER BY events DESC, user_pseudo_id LIMIT 10"""

UNKNOWN_SKUS_SQL = _SESSION_ROWS + """,
el AS (SELECT row_number() OVER () AS rid, event_name, items FROM e),
x AS (SELECT rid, event_name, unnest(items).item_id AS item_id FROM el)
SELECT item_id, count(*) AS elements, count(DISTINCT rid) AS events,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  coalesce(bool_or(lower(item_id) IN (SELECT lower(item_id) FROM products WHERE item_id IS NOT NULL)), false) AS case_match
FROM x WHERE item_id IS NULL OR item_id NOT IN (SELECT item_id FROM products WHERE item_id IS NOT NULL)
GROUP BY item_id"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}, {ALL_FUNNEL_CTE}
SELECT f.user_pseudo_id, f.sid AS session_id, make_timestamp(f.ts) AS hit_time,
  coalesce({_sql_list(JOURNEY_LABELS.discovery)}[(
    SELECT d.rule FROM disc d WHERE d.user_pseudo_id IS NOT DISTINCT FROM f.user_pseudo_id
      AND d.sid = f.sid AND d.ts <= f.ts ORDER BY d.ts DESC, d.rule DESC LIMIT 1)], 'navigation') AS disco_action,
  {_sql_list(JOURNEY_LABELS.stages)}[f.stage] AS funnel_action, f.sku
FROM funnel f"""

FIRST_TOUCH_ATTRIBUTION_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}, {ALL_FUNNEL_CTE}
SELECT f.user_pseudo_id, f.sid AS session_id, make_timestamp(f.ts) AS hit_time,
  coalesce({_sql_list(JOURNEY_LABELS.discovery)}[(
    SELECT d.rule FROM disc d WHERE d.user_pseudo_id IS NOT DISTINCT FROM f.user_pseudo_id
      AND d.sid = f.sid ORDER BY d.ts, d.rule LIMIT 1)], 'navigation') AS disco_action,
  {_sql_list(JOURNEY_LABELS.stages)}[f.stage] AS funnel_action, f.sku
FROM funnel f"""

LINEAR_ATTRIBUTION_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE},
p AS (SELECT row_number() OVER () AS pid, user_pseudo_id, sid, ts, coalesce(ecommerce.purchase_revenue, 0.0) AS revenue
      FROM e WHERE event_name = 'purchase' AND sid IS NOT NULL),
m AS (SELECT DISTINCT p.pid, d.rule FROM p JOIN disc d
        ON d.user_pseudo_id IS NOT DISTINCT FROM p.user_pseudo_id AND d.sid = p.sid AND d.ts <= p.ts),
c AS (SELECT p.pid, p.revenue, m.rule, count(m.rule) OVER (PARTITION BY p.pid) AS n
      FROM p LEFT JOIN m USING (pid))
SELECT coalesce({_sql_list(JOURNEY_LABELS.discovery)}[rule], 'navigation') AS disco_action,
  sum(CASE WHEN n = 0 THEN 1.0 ELSE 1.0 / n END) AS purchases,
  sum(CASE WHEN n = 0 THEN revenue ELSE revenue / n END) AS revenue
FROM c GROUP BY 1"""

VALIDATE_EVENTS_SQL = """
SELECT event_timestamp, event_name, user_pseudo_id, table_suffix,
  CASE WHEN event_timestamp IS NULL THEN 'no_timestamp'
       WHEN coalesce(event_name, '') = '' THEN 'no_event_name'
       WHEN NOT coalesce(regexp_full_match(table_suffix, '[0-9]{8}'), false) THEN 'bad_suffix'
       WHEN coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id')), 0) >= 2 THEN 'multi_session_id'
  END AS reason
FROM web_events
WHERE event_timestamp IS NULL OR coalesce(event_name, '') = ''
   OR NOT coalesce(regexp_full_match(table_suffix, '[0-9]{8}'), false)
   OR coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id')), 0) >= 2"""

APPROX_TOP_ITEMS_SQL = _SESSION_ROWS + """,
v AS (SELECT unnest(items).item_id AS item_id FROM e WHERE event_name = 'view_item')
SELECT item_id, count(*) AS views FROM v WHERE item_id IS NOT NULL GROUP BY item_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM v)"""

_MERGED = """merged AS (
  SELECT * FROM web_events
  UNION ALL
  SELECT * FROM intraday_events WHERE table_suffix NOT IN (SELECT DISTINCT table_suffix FROM web_events)
)"""

JOURNEY_WITH_INTRADAY_SQL = "WITH " + _MERGED + ",\n" + journey_ctes(table="merged") + "\nSELECT * FROM journey"

INCREMENTAL_JOURNEY_REFRESH_SQL = "WITH " + journey_ctes(start="00000000") + "\nSELECT * FROM journey"

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""WITH {KEPT_ORDERS_CTE},
b AS (SELECT row_number() OVER () AS bid, list_distinct(list_filter(list_transform(items, lambda i: i.item_id),
        lambda x: x IS NOT NULL AND x <> '(not set)')) AS ids FROM kept),
bb AS (SELECT bid, unnest(ids) AS item FROM b WHERE len(ids) > 0),
nb AS (SELECT count(DISTINCT bid) AS n FROM bb),
na AS (SELECT item, count(*) AS n FROM bb GROUP BY item),
pairs AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS baskets
          FROM bb x JOIN bb y ON x.bid = y.bid AND x.item <> y.item GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.item_a, p.item_b, p.baskets, p.baskets / nb.n AS support, p.baskets / a.n AS confidence,
  (p.baskets / a.n) / (b.n / nb.n) AS lift
FROM pairs p, nb, na a, na b WHERE a.item = p.item_a AND b.item = p.item_b"""

STREAMING_HOURLY_FUNNEL_SQL = f"""
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS window_start,
  {_SANKEY_STAGE} AS stage, count(*) AS events
FROM web_events
WHERE event_name IN ('view_item_list', 'view_promotion', 'select_item', 'view_item', 'add_to_wishlist',
                     'add_to_cart', 'purchase')
GROUP BY 1, 2"""

DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM web_events"

MERGE_INTRADAY_EVENTS_SQL = "WITH " + _MERGED + "\nSELECT * FROM merged"

JOURNEY_SQL = JOURNEY_TABLE_SQL

CHANNEL_FUNNEL_REPORT_SQL = JOURNEY + """
SELECT disco_action, source_medium, campaign_name,
  count(DISTINCT impressions) AS impression_sessions, count(DISTINCT clicks) AS click_sessions,
  count(DISTINCT pdpViews) AS pdp_view_sessions, count(DISTINCT atw) AS wishlist_sessions,
  count(DISTINCT atb) AS basket_sessions, count(DISTINCT purchase) AS purchase_sessions
FROM journey GROUP BY ALL"""

SEARCH_TERM_PRODUCTS_SQL = _SESSION_ROWS + f""",
s AS (SELECT user_pseudo_id, sid, ts,
        lower(regexp_replace({_param('search_term', 'string_value')}, '^\\s+|\\s+$', '', 'g')) AS term
      FROM e WHERE event_name = 'view_search_results' AND sid IS NOT NULL),
v AS (SELECT user_pseudo_id, sid, ts, unnest(items).item_id AS item_id FROM e
      WHERE event_name = 'view_item' AND sid IS NOT NULL),
b AS (SELECT user_pseudo_id, sid, ts, unnest(items).item_id AS item_id FROM e
      WHERE event_name = 'purchase' AND sid IS NOT NULL),
credited AS (
  SELECT DISTINCT s.term, v.* FROM v JOIN s ON s.user_pseudo_id IS NOT DISTINCT FROM v.user_pseudo_id AND s.sid = v.sid
  WHERE v.item_id IS NOT NULL AND s.term IS NOT NULL AND s.ts = (
    SELECT max(o.ts) FROM s o WHERE o.user_pseudo_id IS NOT DISTINCT FROM v.user_pseudo_id AND o.sid = v.sid
      AND o.term IS NOT NULL AND o.ts <= v.ts))
SELECT term, item_id, count(DISTINCT row(user_pseudo_id, sid)) AS view_sessions,
  count(DISTINCT row(user_pseudo_id, sid)) FILTER (WHERE bought) AS buying_sessions
FROM (SELECT c.*, EXISTS (
        SELECT 1 FROM b WHERE b.user_pseudo_id IS NOT DISTINCT FROM c.user_pseudo_id AND b.sid = c.sid
          AND b.item_id = c.item_id AND b.ts >= c.ts) AS bought
      FROM credited c) x
GROUP BY term, item_id"""

BASKET_COMPOSITION_SQL = """
WITH p AS (
  SELECT ecommerce.transaction_id AS id, event_timestamp AS ts, coalesce(len(items), 0) AS lines,
    coalesce(len(list_distinct(list_transform(items, lambda i: i.item_id))), 0) AS distinct_items,
    list_sum(list_transform(items, lambda i: i.quantity))::BIGINT AS units, ecommerce.purchase_revenue AS revenue
  FROM web_events WHERE event_name = 'purchase')
SELECT id AS transaction_id, max(lines) AS lines, max(distinct_items) AS distinct_items, max(units) AS units, max(revenue) AS revenue
FROM p WHERE id <> '(not set)' AND ts = (SELECT min(o.ts) FROM p o WHERE o.id = p.id) GROUP BY id
UNION ALL
SELECT id, lines, distinct_items, units, revenue FROM p WHERE coalesce(id, '(not set)') = '(not set)'"""

OPEN_BASKETS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events WHERE table_suffix BETWEEN '20201101' AND '20210131' AND user_pseudo_id IS NOT NULL),
i AS (SELECT user_pseudo_id, event_timestamp AS ts, event_name, unnest(items) AS it FROM e
      WHERE event_name IN ('add_to_cart', 'remove_from_cart')),
b AS (SELECT user_pseudo_id, it.item_id AS item_id,
        sum(coalesce(it.quantity, 1) * CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE -1 END)::BIGINT AS units,
        make_timestamp(max(ts) FILTER (WHERE event_name = 'add_to_cart')) AS last_added
      FROM i WHERE it.item_id <> '(not set)' AND NOT EXISTS (
        SELECT 1 FROM e WHERE e.user_pseudo_id = i.user_pseudo_id AND e.event_name = 'purchase' AND e.event_timestamp >= i.ts)
      GROUP BY 1, 2)
SELECT b.*, item_name, price, is_active FROM b LEFT JOIN products USING (item_id) WHERE units > 0"""

ATTRIBUTION_MODEL_COMPARISON_SQL = f"""WITH {events_cte()}, {DISCOVERY_CTE}, {ALL_FUNNEL_CTE},
{NUMBERED_CTE}, {RANKED_CTE}, {LOOKUP_CTE}, {attributed_cte(JOURNEY_LABELS)},
p AS (SELECT user_pseudo_id, sid, ts, ecommerce.purchase_revenue AS revenue,
        CASE WHEN coalesce(ecommerce.transaction_id, '(not set)') = '(not set)' THEN 'row ' || row_number() OVER ()
             ELSE 'id ' || ecommerce.transaction_id END AS id
      FROM e WHERE event_name = 'purchase'),
o AS (SELECT id, ts, max(revenue) OVER (PARTITION BY id) AS revenue, user_pseudo_id, sid FROM p
      WHERE ts = (SELECT min(q.ts) FROM p q WHERE q.id = p.id)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY user_pseudo_id DESC NULLS LAST, sid DESC NULLS LAST) = 1),
used AS (SELECT o.id, d.rule, d.ts, d.ts <= o.ts AS before FROM o JOIN disc d
           ON d.user_pseudo_id IS NOT DISTINCT FROM o.user_pseudo_id AND d.sid = o.sid),
sets AS (
  SELECT DISTINCT 'journey' AS model, o.id, a.disco_action FROM o JOIN attributed a
    ON a.user_pseudo_id IS NOT DISTINCT FROM o.user_pseudo_id AND a.sid = o.sid
      AND a.ts = o.ts AND a.funnel_action = '6.purchase'
  UNION ALL SELECT 'first_touch', id, {_sql_list(JOURNEY_LABELS.discovery)}[arg_min(rule, (ts, rule))] FROM used GROUP BY id
  UNION ALL SELECT 'last_touch', id, {_sql_list(JOURNEY_LABELS.discovery)}[arg_max(rule, (ts, rule))] FROM used WHERE before GROUP BY id
  UNION ALL SELECT DISTINCT 'linear', id, {_sql_list(JOURNEY_LABELS.discovery)}[rule] FROM used WHERE before),
credit AS (
  SELECT m.model, coalesce(s.disco_action, 'navigation') AS disco_action, coalesce(o.revenue, 0.0) AS revenue,
    1.0 / count(*) OVER (PARTITION BY m.model, o.id) AS share
  FROM o CROSS JOIN (SELECT unnest(['journey', 'first_touch', 'last_touch', 'linear']) AS model) m
  LEFT JOIN sets s ON s.id = o.id AND s.model = m.model)
SELECT model, disco_action, sum(share)::DOUBLE AS orders, sum(revenue * share)::DOUBLE AS revenue,
  (sum(revenue * share) / nullif(sum(sum(revenue * share)) OVER (PARTITION BY model), 0))::DOUBLE AS revenue_share
FROM credit GROUP BY model, disco_action"""

PURCHASE_TIME_CURVE_SQL = _SESSION_ROWS + f""",
{DISCOVERY_CTE},
s AS (SELECT user_pseudo_id, sid, min(ts) AS first_ts, max(ts) AS last_ts, min(ts) FILTER (WHERE event_name = 'purchase') AS bought
      FROM e WHERE sid IS NOT NULL GROUP BY ALL),
t AS (SELECT coalesce({_sql_list(JOURNEY_LABELS.discovery)}[(
          SELECT d.rule FROM disc d WHERE d.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND d.sid = s.sid
          ORDER BY d.ts, d.rule LIMIT 1)], 'navigation') AS disco_action,
        ((coalesce(bought, last_ts) - first_ts) // 1000000)::BIGINT AS seconds, bought IS NOT NULL AS buys FROM s),
c AS (SELECT disco_action, seconds, count(*) FILTER (WHERE buys) AS purchases,
        (SELECT count(*) FROM t o WHERE o.disco_action = t.disco_action AND o.seconds >= t.seconds) AS at_risk
      FROM t GROUP BY disco_action, seconds HAVING count(*) FILTER (WHERE buys) > 0)
SELECT disco_action, seconds, at_risk, purchases,
  product(1 - purchases / at_risk) OVER (PARTITION BY disco_action ORDER BY seconds) AS not_bought
FROM c"""

ROLLING_REACH_SQL = ATTRIBUTE_ACTIONS_SQL.replace("WITH ", "WITH j AS (WITH ", 1) + """),
d AS (SELECT DISTINCT hit_time::DATE AS day, disco_action, funnel_action, user_pseudo_id FROM j WHERE user_pseudo_id IS NOT NULL),
ends AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS end_day FROM d)
SELECT end_day, span_days, disco_action, funnel_action, count(DISTINCT user_pseudo_id) AS browsers
FROM ends CROSS JOIN (SELECT unnest([1, 7, 28])::INTEGER AS span_days) s
JOIN d ON d.day <= end_day AND d.day > end_day - span_days
GROUP BY ALL"""

CURATED_EVENTS_SQL = "WITH " + _MERGED + """,
good AS (
  SELECT DISTINCT * FROM merged
  WHERE event_timestamp IS NOT NULL AND coalesce(event_name, '') <> ''
    AND coalesce(regexp_full_match(table_suffix, '[0-9]{8}'), false)
    AND coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id')), 0) < 2),
firsts AS (
  SELECT ecommerce.transaction_id AS id, min(event_timestamp) AS first_ts FROM good
  WHERE event_name = 'purchase' AND ecommerce.transaction_id <> '(not set)' GROUP BY 1)
SELECT event_date, make_timestamp(event_timestamp) AS hit_time, event_name, user_pseudo_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
  list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
  device.category AS device_category, ecommerce.transaction_id AS transaction_id,
  ecommerce.purchase_revenue AS revenue, coalesce(len(items), 0) AS item_count
FROM good LEFT JOIN firsts ON event_name = 'purchase' AND ecommerce.transaction_id = id
WHERE first_ts IS NULL OR event_timestamp = first_ts"""

CO_VIEWED_ITEMS_SQL = _SESSION_ROWS + """,
v AS (SELECT DISTINCT user_pseudo_id, sid, unnest(items).item_id AS item_id FROM e
      WHERE event_name = 'view_item' AND sid IS NOT NULL),
vv AS (SELECT * FROM v WHERE item_id IS NOT NULL),
n AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS sessions
      FROM vv a JOIN vv b ON a.user_pseudo_id IS NOT DISTINCT FROM b.user_pseudo_id AND a.sid = b.sid
        AND a.item_id <> b.item_id
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT item_id, rank::INTEGER AS rank, other_item_id, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sessions DESC, other_item_id) AS rank FROM n) x
WHERE rank <= 10"""

BROWSER_ORDERS_CTE = """p AS (SELECT user_pseudo_id, ecommerce.transaction_id AS tid, ts, ecommerce.purchase_revenue AS revenue
      FROM e WHERE event_name = 'purchase'),
o AS (SELECT tid, ts, max(user_pseudo_id) AS u, max(revenue) AS revenue FROM p
      WHERE tid <> '(not set)' AND ts = (SELECT min(q.ts) FROM p q WHERE q.tid = p.tid) GROUP BY tid, ts
      UNION ALL SELECT tid, ts, user_pseudo_id, revenue FROM p WHERE coalesce(tid, '(not set)') = '(not set)')"""

ORDER_JOURNEYS_SQL = _SESSION_ROWS + f""", {DISCOVERY_CTE}, {BROWSER_ORDERS_CTE},
k AS (SELECT DISTINCT u, ts AS t, coalesce((SELECT max(q.ts) FROM o q WHERE q.u = o.u AND q.ts < o.ts), 0) AS since
      FROM o WHERE u IS NOT NULL),
j AS (SELECT u, t, min(ts) AS started, count(DISTINCT sid) AS sessions
      FROM k JOIN e ON e.user_pseudo_id = u AND ts <= t AND ts > since GROUP BY u, t),
d AS (SELECT u, t, ts, rule, lag(rule) OVER (PARTITION BY u, t ORDER BY ts, rule) AS last
      FROM k JOIN disc ON disc.user_pseudo_id = u AND ts <= t AND ts > since),
w AS (SELECT u, t, string_agg({_sql_list(JOURNEY_LABELS.discovery)}[rule], ' > ' ORDER BY ts, rule) AS path
      FROM d WHERE last IS DISTINCT FROM rule GROUP BY u, t)
SELECT tid AS transaction_id, o.u AS user_pseudo_id, make_timestamp(o.ts) AS ordered_at, revenue,
  make_timestamp(started) AS started, sessions, coalesce(path, 'navigation') AS path
FROM o JOIN j ON j.u = o.u AND j.t = o.ts LEFT JOIN w ON w.u = o.u AND w.t = o.ts"""

BROWSER_PROFILES_SQL = LAST_TOUCH_ATTRIBUTION_SQL.replace("\nSELECT f.", f""", {BROWSER_ORDERS_CTE},
touched AS (SELECT f.""", 1) + """),
m AS (SELECT user_pseudo_id, disco_action, count(*) AS n FROM touched GROUP BY ALL),
v AS (SELECT user_pseudo_id, event_name, ts, unnest(items).item_id AS item_id FROM e WHERE event_name IN ('view_item', 'purchase')),
c AS (SELECT user_pseudo_id, item_category, count(*) AS n FROM v JOIN products USING (item_id)
      WHERE event_name = 'view_item' AND item_category <> '(not set)' GROUP BY ALL)
SELECT user_pseudo_id, make_timestamp(min(ts)) AS first_seen, make_timestamp(max(ts)) AS last_seen, count(DISTINCT sid) AS sessions,
  (SELECT count(*) FROM o WHERE u = e.user_pseudo_id) AS orders,
  coalesce((SELECT sum(revenue) FROM o WHERE u = e.user_pseudo_id), 0.0) AS revenue,
  (SELECT disco_action FROM m WHERE m.user_pseudo_id = e.user_pseudo_id ORDER BY n DESC, disco_action LIMIT 1) AS discovery_method,
  (SELECT item_category FROM c WHERE c.user_pseudo_id = e.user_pseudo_id ORDER BY n DESC, item_category LIMIT 1) AS favourite_category,
  (SELECT v.item_id FROM v JOIN products p USING (item_id) WHERE v.user_pseudo_id = e.user_pseudo_id AND event_name = 'view_item' AND is_active
     AND NOT EXISTS (SELECT 1 FROM v b WHERE b.user_pseudo_id = v.user_pseudo_id AND b.event_name = 'purchase' AND b.item_id = v.item_id)
   ORDER BY ts DESC, v.item_id LIMIT 1) AS reminder_item
FROM e WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id"""

REPAIRED_FUNNEL_ACTIONS_SQL = _SESSION_ROWS + f""",
f AS (SELECT user_pseudo_id, sid, ts, {STAGE_CASE} AS stage, unnest(items) AS it FROM e),
s AS (SELECT user_pseudo_id, ts, (
        SELECT n.sid FROM e n WHERE n.user_pseudo_id = g.user_pseudo_id AND n.sid IS NOT NULL AND abs(n.ts - g.ts) <= 1800000000
        ORDER BY abs(n.ts - g.ts), n.ts, n.sid DESC LIMIT 1) AS near
      FROM (SELECT DISTINCT user_pseudo_id, ts FROM f WHERE sid IS NULL AND stage IS NOT NULL) g),
named AS (SELECT item_name, min(item_id) AS id FROM products GROUP BY 1 HAVING count(*) = 1),
folded AS (SELECT lower(item_id) AS low, min(item_id) AS id FROM products GROUP BY 1 HAVING count(*) = 1),
r AS (SELECT f.*, CASE WHEN sid IS NULL THEN near END AS near, CASE
        WHEN it.item_id IN (SELECT item_id FROM products) THEN NULL
        WHEN coalesce(it.item_id, '(not set)') = '(not set)' THEN named.id ELSE folded.id END AS id
      FROM f LEFT JOIN s ON s.user_pseudo_id = f.user_pseudo_id AND s.ts = f.ts
      LEFT JOIN named ON named.item_name = it.item_name LEFT JOIN folded ON low = lower(it.item_id) WHERE stage IS NOT NULL)
SELECT user_pseudo_id, coalesce(sid, near) AS session_id, make_timestamp(ts) AS hit_time,
  {_sql_list(JOURNEY_LABELS.stages)}[stage] AS funnel_action, coalesce(id, it.item_id) AS sku,
  near IS NOT NULL AS session_repaired, id IS NOT NULL AS sku_repaired FROM r"""
