"""Reference SQL of the jobs, for checking them against an independent engine.

Each constant states one job's result in plain SQL (DuckDB dialect) over the
tables registered as views under their own names. The statements follow the
definitions in the job docstrings directly, with whole-series window
functions, and make no attempt to scale; the Spark jobs are the
implementation.
"""

from __future__ import annotations

# One row per tick.
_TICKS = """t AS (SELECT DISTINCT tick_id, symbol, ts, current_price, open, high, low, volume,
                 received_at FROM quote_ticks)"""

# Canonical quotes: previous close from the last priced tick of an earlier day.
_QUOTES = _TICKS + """,
priced AS (SELECT * FROM t WHERE current_price IS NOT NULL),
day_close AS (
  SELECT symbol, dt, current_price AS close FROM (
    SELECT symbol, CAST(ts AS DATE) AS dt, current_price,
           row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE)
                              ORDER BY ts DESC, tick_id DESC) AS rn
    FROM priced) WHERE rn = 1),
first_price AS (
  SELECT symbol, current_price AS first_price FROM (
    SELECT symbol, current_price,
           row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS rn FROM priced)
  WHERE rn = 1),
all_days AS (SELECT DISTINCT symbol, CAST(ts AS DATE) AS dt FROM t),
prev_day AS (
  SELECT a.symbol, a.dt,
         last_value(c.close IGNORE NULLS) OVER (PARTITION BY a.symbol ORDER BY a.dt
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pc
  FROM all_days a LEFT JOIN day_close c ON a.symbol = c.symbol AND a.dt = c.dt),
q AS (
  SELECT t.symbol, t.ts, t.tick_id AS seq, t.current_price, t.open AS open_price,
         t.high AS high_price, t.low AS low_price,
         coalesce(p.pc, f.first_price) AS prev_close_price, t.volume
  FROM t JOIN prev_day p ON t.symbol = p.symbol AND CAST(t.ts AS DATE) = p.dt
  LEFT JOIN first_price f ON t.symbol = f.symbol)"""

CONFORM_QUOTES_SQL = "WITH " + _QUOTES + "\nSELECT * FROM q"


def _features(source: str, ts: str, order: str, keys: str) -> str:
    w = f"PARTITION BY symbol ORDER BY {order}"
    return f"""feat AS (
  SELECT {keys}, prev_close_price, open_price, high_price, low_price, current_price, volume,
    current_price - lag(current_price) OVER ({w}) AS price_change,
    (current_price / NULLIF(lag(current_price) OVER ({w}), 0) - 1) * 100 AS price_change_pct,
    high_price - low_price AS high_low_diff,
    current_price - open_price AS close_open_diff,
    CASE WHEN count(current_price) OVER ({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
         THEN avg(current_price) OVER ({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma5,
    CASE WHEN count(current_price) OVER ({w} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
         THEN avg(current_price) OVER ({w} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS ma10,
    CASE WHEN count(current_price) OVER ({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
         THEN stddev_samp(current_price) OVER ({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
         END AS volatility5,
    current_price - lag(current_price, 5) OVER ({w}) AS momentum,
    CAST(isodow({ts}) - 1 AS INTEGER) AS day_of_week
  FROM {source}),
features AS (
  SELECT * FROM feat WHERE prev_close_price IS NOT NULL AND open_price IS NOT NULL
    AND high_price IS NOT NULL AND low_price IS NOT NULL AND current_price IS NOT NULL
    AND volume IS NOT NULL AND price_change IS NOT NULL AND price_change_pct IS NOT NULL
    AND high_low_diff IS NOT NULL AND close_open_diff IS NOT NULL AND ma5 IS NOT NULL
    AND ma10 IS NOT NULL AND volatility5 IS NOT NULL AND momentum IS NOT NULL)"""


_TICK_FEATURES = _QUOTES + ",\n" + _features("q", "ts", "ts, seq", "symbol, ts, seq")

TICK_FEATURE_TABLE_SQL = "WITH " + _TICK_FEATURES + "\nSELECT * FROM features"

_SIGNAL = """CASE WHEN pct > threshold THEN 'BUY' WHEN pct < -threshold THEN 'SELL'
            ELSE 'HOLD' END AS action,
       CASE WHEN pct > threshold OR pct < -threshold THEN
            CASE WHEN abs(pct) > 2 * threshold THEN 'STRONG' ELSE 'MODERATE' END END AS strength"""

MA5_BASELINE_SIGNALS_SQL = "WITH " + _TICK_FEATURES + """,
r AS (
  SELECT symbol, seq, current_price, ma5,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS pos,
         count(*) OVER (PARTITION BY symbol) AS n,
         lag(ma5) OVER (PARTITION BY symbol ORDER BY ts, seq) AS fc
  FROM features),
pairs AS (
  SELECT *, lag(current_price) OVER (PARTITION BY symbol ORDER BY pos) AS prev_a,
         lag(fc) OVER (PARTITION BY symbol ORDER BY pos) AS prev_f
  FROM r WHERE pos >= greatest(n - ceil(0.2 * n) + 1, 2)),
m AS (
  SELECT symbol, count(*) AS pairs, avg((current_price - fc) ^ 2) AS mse,
         var_pop(current_price) AS v, sum((current_price - fc) ^ 2) AS sse,
         avg(CASE WHEN prev_a IS NOT NULL THEN
               CASE WHEN sign(current_price - prev_a) = sign(fc - prev_f) THEN 1.0 ELSE 0.0 END
             END) AS acc
  FROM pairs GROUP BY symbol),
mm AS (
  SELECT symbol, pairs,
         CASE WHEN pairs < 2 THEN NULL WHEN v = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - mse / v END AS r2,
         CASE WHEN pairs >= 2 THEN acc END AS direction_accuracy
  FROM m),
last AS (SELECT symbol, n, current_price, ma5 AS predicted_price FROM r WHERE pos = n),
s AS (
  SELECT l.symbol, l.n, coalesce(mm.pairs, 0) AS pairs, mm.r2, mm.direction_accuracy,
         CASE WHEN mm.r2 IS NULL OR mm.direction_accuracy IS NULL OR isnan(mm.r2)
                   OR isnan(mm.direction_accuracy) THEN 0.0
              ELSE least(100.0, greatest(0.0, 50 * mm.r2 + 50 * mm.direction_accuracy)) END
           AS confidence,
         l.current_price, l.predicted_price
  FROM last l LEFT JOIN mm ON l.symbol = mm.symbol),
s2 AS (
  SELECT *, CASE WHEN current_price IS NULL OR current_price = 0 THEN NULL
                 ELSE (predicted_price - current_price) / current_price * 100 END AS pct,
         0.5 + 1.5 * (1 - confidence / 100) AS threshold
  FROM s)
SELECT symbol, n, pairs, r2, direction_accuracy, confidence, current_price, predicted_price,
       pct, threshold, """ + _SIGNAL + "\nFROM s2"

TRACKED_QUOTES_SQL = "WITH " + _QUOTES + """
SELECT q.* FROM q WHERE q.symbol IN (SELECT symbol FROM instruments WHERE tracked)"""

SYMBOL_LABELS_SQL = r"""
WITH s AS (SELECT DISTINCT symbol FROM quote_ticks),
i AS (SELECT symbol, regexp_replace(trim(name), '\s+', ' ', 'g') AS name, tracked FROM instruments)
SELECT s.symbol,
       CASE WHEN i.name IS NULL OR i.name = '' THEN s.symbol ELSE s.symbol || ' - ' || i.name END
         AS label,
       coalesce(i.tracked, false) AS tracked
FROM s LEFT JOIN i ON s.symbol = i.symbol"""

_AS_OF = "TIMESTAMP '2026-11-27 21:00:00'"

LATEST_QUOTE_SQL = "WITH " + _TICKS + f"""
SELECT symbol, tick_id, ts, current_price, open, high, low, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) AS rn
  FROM t WHERE ts <= {_AS_OF}) WHERE rn = 1"""

_PREV_CLOSE = f"""pc_rows AS (SELECT * FROM t WHERE ts <= {_AS_OF} AND current_price IS NOT NULL),
pc_e AS (SELECT symbol, current_price, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) rn
  FROM pc_rows WHERE CAST(ts AS DATE) < CAST({_AS_OF} AS DATE)) WHERE rn = 1),
pc_f AS (SELECT symbol, current_price, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) rn FROM pc_rows)
  WHERE rn = 1),
pc AS (SELECT f.symbol, coalesce(e.current_price, f.current_price) AS prev_close,
              CASE WHEN e.symbol IS NOT NULL THEN 'earlier_day' ELSE 'first_price' END AS source,
              coalesce(e.ts, f.ts) AS prev_close_ts
       FROM pc_f f LEFT JOIN pc_e e ON f.symbol = e.symbol)"""

PREVIOUS_CLOSE_SQL = "WITH " + _TICKS + ",\n" + _PREV_CLOSE + "\nSELECT * FROM pc"

DAILY_CLOSES_SQL = "WITH " + _TICKS + """,
d AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS ticks
  FROM t GROUP BY ALL),
x AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, current_price,
         row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts, tick_id) AS a,
         row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts DESC, tick_id DESC) AS b
  FROM t WHERE current_price IS NOT NULL),
oc AS (SELECT symbol, trade_date, max(CASE WHEN a = 1 THEN current_price END) AS day_open,
              max(CASE WHEN b = 1 THEN current_price END) AS day_close
       FROM x GROUP BY ALL)
SELECT d.symbol, d.trade_date, d.ticks, oc.day_open, oc.day_close,
       coalesce(lag(oc.day_close) OVER (PARTITION BY d.symbol ORDER BY d.trade_date), oc.day_open)
         AS prev_close
FROM d JOIN oc ON d.symbol = oc.symbol AND d.trade_date = oc.trade_date"""

HEADLINE_CHANGE_SQL = "WITH " + _TICKS + ",\n" + _PREV_CLOSE + f""",
l AS (SELECT symbol, current_price AS latest_price, volume AS latest_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) rn
  FROM t WHERE ts <= {_AS_OF}) WHERE rn = 1)
SELECT l.symbol, latest_price, latest_volume, pc.prev_close,
       latest_price - pc.prev_close AS change,
       (latest_price - pc.prev_close) / NULLIF(pc.prev_close, 0) * 100 AS change_pct
FROM l LEFT JOIN pc ON l.symbol = pc.symbol"""

KEY_STATISTICS_SQL = "WITH " + _QUOTES + f""",
l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) rn
  FROM q WHERE ts <= {_AS_OF}) WHERE rn = 1)
SELECT symbol, ts, current_price, current_price - prev_close_price AS daily_change,
       (current_price - prev_close_price) / NULLIF(prev_close_price, 0) * 100 AS daily_change_pct,
       (high_price - current_price) / NULLIF(high_price, 0) * 100 AS pct_from_high,
       (current_price - low_price) / NULLIF(low_price, 0) * 100 AS pct_from_low,
       open_price, low_price AS day_low, high_price AS day_high
FROM l"""

_STALENESS = f"""st_rows AS (
  SELECT symbol, ts, current_price,
         lag(current_price) OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS prev,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS rn
  FROM t WHERE ts <= {_AS_OF}),
st AS (
  SELECT symbol, count(*) AS rows,
         max(CASE WHEN rn > 1 AND current_price IS DISTINCT FROM prev THEN ts END) AS last_change_ts,
         max(ts) AS last_ts
  FROM st_rows GROUP BY symbol),
staleness AS (
  SELECT symbol, rows, last_change_ts,
         (epoch_us(last_ts) - epoch_us(last_change_ts)) / 60000000.0 AS minutes_since_change,
         rows > 1 AND last_change_ts IS NULL AS stale
  FROM st)"""

PRICE_STALENESS_SQL = "WITH " + _TICKS + ",\n" + _STALENESS + "\nSELECT * FROM staleness"

PRICE_VOLUME_SUMMARY_SQL = "WITH " + _TICKS + """
SELECT symbol, count(*) AS rows, min(current_price) AS min_price, max(current_price) AS max_price,
       avg(volume) AS mean_volume, min(ts) AS first_ts, max(ts) AS last_ts
FROM t GROUP BY symbol"""

RECENT_VOLATILITY_SQL = "WITH " + _TICKS + """,
p AS (SELECT symbol, ts, tick_id, current_price,
             row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) AS rn
      FROM t WHERE current_price > 0),
l AS (SELECT *, current_price / lag(current_price) OVER (PARTITION BY symbol ORDER BY rn DESC) - 1
                  AS ret
      FROM p WHERE rn <= 10),
a AS (SELECT symbol, count(*) AS n, stddev_pop(ret) AS sd FROM l GROUP BY symbol)
SELECT s.symbol, CASE WHEN a.n IS NULL OR a.n < 10 THEN 0.015
                      ELSE least(0.03, greatest(0.005, 0.8 * a.sd)) END AS volatility
FROM (SELECT DISTINCT symbol FROM t) s LEFT JOIN a ON s.symbol = a.symbol"""

CHART_WINDOW_SQL = "WITH " + _TICKS + f""",
b AS (SELECT * FROM t WHERE ts <= {_AS_OF}),
recent AS (SELECT symbol, tick_id, ts, current_price, 'last_24h' AS window_kind FROM b
           WHERE ts > {_AS_OF} - INTERVAL 24 HOURS),
tail AS (SELECT symbol, tick_id, ts, current_price, 'tail_30' AS window_kind FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) rn FROM b
  WHERE symbol NOT IN (SELECT symbol FROM recent)) WHERE rn <= 30)
SELECT * FROM recent UNION ALL SELECT * FROM tail"""

LAST_QUOTES_SQL = "WITH " + _TICKS + """
SELECT symbol, tick_id, ts, current_price, CAST(rn AS INTEGER) AS recency_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) rn FROM t)
WHERE rn <= 10"""

MARKET_SESSION_FLAGS_SQL = "WITH " + _TICKS + """,
l AS (SELECT tick_id, symbol, ts,
             CAST(timezone('America/New_York', timezone('UTC', ts)) AS TIMESTAMP) AS local_ts
      FROM t)
SELECT tick_id, symbol, ts, local_ts, CAST(isodow(local_ts) - 1 AS INTEGER) AS local_weekday,
       isodow(local_ts) <= 5 AND CAST(local_ts AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00'
         AS market_open
FROM l"""

QUOTE_VALIDATION_SQL = """
SELECT tick_id, symbol, ts,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN current_price IS NULL THEN 'missing_price'
            WHEN current_price <= 0 THEN 'nonpositive_price'
            WHEN high < low THEN 'high_below_low' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY tick_id) AS rn FROM quote_ticks)"""

LATE_TICKS_SQL = "WITH " + _TICKS + """,
a AS (SELECT tick_id, symbol, ts, received_at,
             max(ts) OVER (PARTITION BY symbol ORDER BY received_at, tick_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ts
      FROM t),
b AS (SELECT x.tick_id, x.symbol, x.ts, x.received_at, x.seen_ts,
             EXISTS (SELECT 1 FROM t y WHERE y.symbol = x.symbol
                     AND (y.received_at, y.tick_id) < (x.received_at, x.tick_id)
                     AND (y.ts, y.tick_id) > (x.ts, x.tick_id)) AS late
      FROM a x)
SELECT tick_id, symbol, ts, received_at, seen_ts,
       (epoch_us(seen_ts) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM b WHERE late"""

PRICE_MOVE_ALERT_SQL = "WITH " + _TICKS + """,
p AS (SELECT tick_id, symbol, ts, current_price,
             lag(current_price) OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS prev_price
      FROM t),
c AS (SELECT *, (current_price / NULLIF(prev_price, 0) - 1) * 100 AS pct FROM p)
SELECT tick_id, symbol, ts, prev_price, current_price, pct,
       CASE WHEN pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM c WHERE abs(pct) > 0.5"""

ROLLING_5MIN_STATS_SQL = "WITH " + _TICKS + """
SELECT tick_id, symbol, ts,
       count(current_price) OVER w AS n_5min, avg(current_price) OVER w AS mean_5min,
       CASE WHEN count(current_price) OVER w > 1 THEN stddev_samp(current_price) OVER w END
         AS std_5min
FROM t WHERE current_price IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY ts
             RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND CURRENT ROW)"""

DAILY_VWAP_SQL = "WITH " + _TICKS + """
SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS ticks,
       count(*) FILTER (WHERE current_price IS NOT NULL AND volume IS NOT NULL) AS used,
       sum(volume) FILTER (WHERE current_price IS NOT NULL AND volume IS NOT NULL) AS volume_sum,
       sum(current_price * volume) FILTER (WHERE current_price IS NOT NULL AND volume IS NOT NULL)
         / NULLIF(sum(volume) FILTER (WHERE current_price IS NOT NULL AND volume IS NOT NULL), 0)
         AS vwap
FROM t GROUP BY ALL"""

RSI_14_SQL = "WITH " + _TICKS + """,
c AS (SELECT tick_id, symbol, ts,
             current_price - lag(current_price) OVER (PARTITION BY symbol ORDER BY ts, tick_id)
               AS chg
      FROM t WHERE current_price IS NOT NULL),
g AS (SELECT tick_id, symbol, ts,
             count(chg) OVER w AS k,
             avg(greatest(chg, 0)) OVER w AS gain, avg(greatest(-chg, 0)) OVER w AS loss
      FROM c WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id
                          ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT tick_id, symbol, ts,
       CASE WHEN k = 14 THEN CASE WHEN gain = 0 AND loss = 0 THEN 50.0
                                  ELSE 100 * gain / (gain + loss) END END AS rsi
FROM g"""

LINEAR_TREND_SQL = "WITH " + _TICKS + """,
p AS (SELECT symbol, current_price AS y,
             (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY symbol)) / 86400000000.0 AS x
      FROM t WHERE current_price IS NOT NULL),
a AS (SELECT symbol, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM p GROUP BY symbol)
SELECT symbol, n, CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM a"""

# Merged bar history: the later file wins per symbol and day.
_BARS = r"""b AS (SELECT DISTINCT * FROM daily_bars WHERE bar_ts IS NOT NULL),
bs AS (SELECT *, upper(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1),
                                      '^(.*?)(_stock_data|_update_)', 1)) AS symbol,
              CAST(bar_ts AS DATE) AS bar_date,
              coalesce(TRY_CAST(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1),
                                               '_update_(\d+)_', 1) AS BIGINT), 0) AS file_rank
       FROM b),
merged AS (
  SELECT symbol, bar_date, bar_ts, prev_close_price, open_price, high_price, low_price,
         current_price, volume, file_path FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                 ORDER BY file_rank DESC, line_no DESC) AS rn FROM bs)
  WHERE rn = 1)"""

BAR_HISTORY_MERGE_SQL = "WITH " + _BARS + "\nSELECT * FROM merged"

_BAR_FEATURES = _BARS + ",\n" + _features("merged", "bar_ts", "bar_ts", "symbol, bar_date, bar_ts")

BAR_FEATURE_TABLE_SQL = "WITH " + _BAR_FEATURES + "\nSELECT * FROM features"

MISSING_TRADING_DAYS_SQL = "WITH " + _BARS + """,
span AS (SELECT symbol, min(bar_date) AS a, max(bar_date) AS z FROM merged
         WHERE isodow(bar_date) <= 5 GROUP BY symbol),
days AS (SELECT symbol, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS trade_date
         FROM span)
SELECT symbol, trade_date FROM days
WHERE isodow(trade_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM merged m WHERE m.symbol = days.symbol
                  AND m.bar_date = days.trade_date)"""

BAR_VALIDATION_SQL = "WITH " + _BARS + """,
p AS (SELECT *, lag(current_price) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_price
      FROM merged),
r AS (SELECT symbol, bar_date, file_path,
  CASE WHEN prev_close_price IS NULL OR open_price IS NULL OR high_price IS NULL
            OR low_price IS NULL OR current_price IS NULL OR volume IS NULL THEN 'missing_value'
       WHEN prev_close_price <= 0 OR open_price <= 0 OR high_price <= 0 OR low_price <= 0
            OR current_price <= 0 THEN 'nonpositive_price'
       WHEN high_price < greatest(open_price, current_price) THEN 'high_below_open_close'
       WHEN low_price > least(open_price, current_price) THEN 'low_above_open_close'
       WHEN prev_price IS NOT NULL AND prev_close_price <> prev_price THEN 'prev_close_mismatch'
  END AS reason FROM p)
SELECT * FROM r WHERE reason IS NOT NULL"""

TRAINING_ELIGIBILITY_SQL = "WITH " + _BAR_FEATURES + """,
c AS (SELECT m.symbol, count(*) AS bars,
             (SELECT count(*) FROM features f WHERE f.symbol = m.symbol) AS feature_rows
      FROM merged m GROUP BY m.symbol),
d AS (SELECT *, CAST(ceil(0.2 * feature_rows) AS BIGINT) AS test_rows FROM c)
SELECT symbol, bars, feature_rows, test_rows, feature_rows - test_rows AS train_rows,
       greatest(0, feature_rows - test_rows - 5) AS train_sequences,
       greatest(0, test_rows - 5) AS test_sequences,
       bars >= 30 AND test_rows - 5 >= 1 AS eligible,
       CASE WHEN bars >= 30 AND test_rows - 5 >= 1 THEN 'ok' ELSE 'insufficient_data' END AS status
FROM d"""

CHRONOLOGICAL_SPLIT_SQL = "WITH " + _BAR_FEATURES + """,
r AS (SELECT symbol, bar_date, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS row_no,
             count(*) OVER (PARTITION BY symbol) AS n FROM features)
SELECT symbol, bar_date, CAST(row_no AS INTEGER) AS row_no,
       CASE WHEN row_no > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM r"""

LATEST_VALID_MODELS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY symbol, model_type
                                        ORDER BY version DESC, saved_at DESC, model_id DESC) rn
           FROM model_registry)
SELECT symbol, model_type, model_id, version, saved_at, feature_names, scaler_mean, scaler_std,
       coefficients, intercept,
       coalesce(feature_names IS NOT NULL AND scaler_mean IS NOT NULL AND scaler_std IS NOT NULL
                AND len(feature_names) > 0 AND len(scaler_mean) = len(feature_names)
                AND len(scaler_std) = len(feature_names)
                AND (model_type <> 'linear' OR (coefficients IS NOT NULL
                     AND len(coefficients) = len(feature_names) AND intercept IS NOT NULL)),
                false) AS valid
FROM r WHERE rn = 1"""

_UNIFIED_RUNS = """u AS (
  SELECT run_id, symbol, logged_at, coalesce(model_type, 'forest') AS model_type, samples,
    CASE WHEN model_type IS NULL THEN mse ELSE test_mse END AS test_mse,
    CASE WHEN model_type IS NULL THEN r2 ELSE test_r2 END AS test_r2,
    CASE WHEN model_type IS NULL THEN prediction_accuracy ELSE test_direction_accuracy END
      AS test_direction_accuracy,
    CASE WHEN model_type IS NULL THEN NULL ELSE train_mse END AS train_mse,
    CASE WHEN model_type IS NULL THEN NULL ELSE train_r2 END AS train_r2,
    CASE WHEN model_type IS NULL THEN NULL ELSE train_direction_accuracy END
      AS train_direction_accuracy,
    CASE WHEN model_type IS NULL THEN NULL ELSE string_split(features, ',') END AS features,
    CASE WHEN model_type IS NULL THEN NULL ELSE sequence_length END AS sequence_length,
    CASE WHEN model_type IS NULL THEN NULL ELSE epochs END AS epochs
  FROM training_runs),
un AS (
  SELECT run_id, symbol, logged_at, model_type, samples,
    CASE WHEN isnan(test_mse) THEN NULL ELSE test_mse END AS test_mse,
    CASE WHEN isnan(test_r2) THEN NULL ELSE test_r2 END AS test_r2,
    CASE WHEN isnan(test_direction_accuracy) THEN NULL ELSE test_direction_accuracy END
      AS test_direction_accuracy,
    CASE WHEN isnan(train_mse) THEN NULL ELSE train_mse END AS train_mse,
    CASE WHEN isnan(train_r2) THEN NULL ELSE train_r2 END AS train_r2,
    CASE WHEN isnan(train_direction_accuracy) THEN NULL ELSE train_direction_accuracy END
      AS train_direction_accuracy,
    features, sequence_length, epochs
  FROM u)"""

METRICS_HISTORY_SQL = "WITH " + _UNIFIED_RUNS + """
SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY logged_at, run_id) AS INTEGER)
            AS run_no
FROM un"""

_LATEST_RUN = f"""lr AS (
  SELECT symbol, run_id, logged_at, model_type, test_mse AS mse, test_r2 AS r2,
         test_direction_accuracy AS accuracy, samples FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY logged_at DESC, run_id DESC) rn
    FROM un WHERE logged_at <= {_AS_OF}) WHERE rn = 1)"""

LATEST_MODEL_METRICS_SQL = "WITH " + _UNIFIED_RUNS + ",\n" + _LATEST_RUN + "\nSELECT * FROM lr"

RETRAIN_DUE_SQL = "WITH " + _TICKS + ",\n" + _UNIFIED_RUNS + ",\n" + _LATEST_RUN + f""",
s AS (SELECT DISTINCT symbol FROM t),
c AS (SELECT s.symbol, lr.run_id, lr.accuracy, lr.logged_at,
             (SELECT count(*) FROM t WHERE t.symbol = s.symbol AND t.received_at <= {_AS_OF}
                AND (lr.logged_at IS NULL OR t.received_at > lr.logged_at)) AS new_rows
      FROM s LEFT JOIN lr ON s.symbol = lr.symbol),
m AS (SELECT *, CASE WHEN run_id IS NOT NULL THEN
                  (epoch_us({_AS_OF}) - epoch_us(logged_at)) / 60000000.0 END AS minutes_since
      FROM c),
r AS (SELECT *, CASE WHEN run_id IS NULL THEN 'no_model' WHEN new_rows >= 30 THEN 'new_rows'
                     WHEN accuracy IS NULL OR accuracy < 0.95 THEN 'accuracy'
                     WHEN minutes_since >= 120 THEN 'age' END AS reason FROM m)
SELECT symbol, run_id, new_rows, accuracy, minutes_since, reason IS NOT NULL AS due, reason
FROM r"""

_CONFIDENCE = """conf AS (
  SELECT symbol, CASE WHEN r2 IS NULL OR accuracy IS NULL THEN 0.0
                      ELSE least(100.0, greatest(0.0, 50 * r2 + 50 * accuracy)) END AS confidence
  FROM (SELECT symbol, test_r2 AS r2, test_direction_accuracy AS accuracy,
               row_number() OVER (PARTITION BY symbol ORDER BY logged_at DESC, run_id DESC) rn
        FROM un) WHERE rn = 1)"""

_TEXT = """CASE WHEN pct IS NULL THEN 'HOLD - Insufficient data'
            WHEN pct > threshold THEN 'BUY - ' || CASE WHEN abs(pct) > 2 * threshold
                 THEN 'STRONG' ELSE 'MODERATE' END || ' (' || printf('%.2f', pct)
                 || '% upside predicted, ' || printf('%.1f', confidence) || '% confidence)'
            WHEN pct < -threshold THEN 'SELL - ' || CASE WHEN abs(pct) > 2 * threshold
                 THEN 'STRONG' ELSE 'MODERATE' END || ' (' || printf('%.2f', -pct)
                 || '% downside predicted, ' || printf('%.1f', confidence) || '% confidence)'
            ELSE 'HOLD - Price expected to remain stable (' || printf('%.2f', pct) || '%, '
                 || printf('%.1f', confidence) || '% confidence)' END AS signal_text"""

_FORECAST_SIGNALS = """fs0 AS (
  SELECT f.forecast_id, f.symbol, t.current_price, f.predicted_price,
         coalesce(CASE WHEN isnan(f.confidence) THEN NULL ELSE f.confidence END, 0) * 100
           AS confidence, f.made_at, t.ts AS tick_ts
  FROM forecasts f JOIN t ON f.tick_id = t.tick_id WHERE f.predicted_price IS NOT NULL),
fs1 AS (SELECT *, CASE WHEN current_price IS NULL OR current_price = 0 THEN NULL
                       ELSE (predicted_price - current_price) / current_price * 100 END AS pct,
               0.5 + 1.5 * (1 - confidence / 100) AS threshold FROM fs0),
fs AS (SELECT *, """ + _SIGNAL + ", " + _TEXT + " FROM fs1)"

FORECAST_SIGNALS_SQL = "WITH " + _TICKS + ",\n" + _FORECAST_SIGNALS + """
SELECT forecast_id, symbol, current_price, predicted_price, confidence, pct, threshold, action,
       strength, signal_text FROM fs"""

RECOMMENDATION_HISTORY_SQL = "WITH " + _TICKS + ",\n" + _FORECAST_SIGNALS + """
SELECT forecast_id, symbol, strftime(tick_ts, '%Y-%m-%d %H:%M:%S') AS ts_text, current_price,
       predicted_price, pct AS price_change_pct, signal_text AS recommendation,
       row_number() OVER (PARTITION BY symbol ORDER BY made_at DESC, forecast_id DESC) = 1
         AS is_current
FROM fs"""

CURRENT_TRADE_SIGNALS_SQL = "WITH " + _TICKS + ",\n" + _UNIFIED_RUNS + ",\n" + _CONFIDENCE + """,
nf AS (SELECT symbol, forecast_id, predicted_price FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY made_at DESC, forecast_id DESC) rn
  FROM forecasts WHERE predicted_price IS NOT NULL) WHERE rn = 1),
lp AS (SELECT symbol, current_price FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) rn
  FROM t WHERE current_price IS NOT NULL) WHERE rn = 1),
s0 AS (SELECT nf.symbol, nf.forecast_id, lp.current_price, nf.predicted_price,
              coalesce(conf.confidence, 0.0) AS confidence
       FROM nf LEFT JOIN lp ON nf.symbol = lp.symbol LEFT JOIN conf ON nf.symbol = conf.symbol),
s1 AS (SELECT *, CASE WHEN current_price IS NULL OR current_price = 0 THEN NULL
                      ELSE (predicted_price - current_price) / current_price * 100 END AS pct,
              0.5 + 1.5 * (1 - confidence / 100) AS threshold FROM s0)
SELECT symbol, forecast_id, current_price, predicted_price, pct, confidence, threshold,
       """ + _SIGNAL + ", " + _TEXT + "\nFROM s1"

ACTUAL_VS_PREDICTED_SQL = "WITH " + _TICKS + """,
nf AS (SELECT tick_id, forecast_id, predicted_price FROM (
  SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY made_at DESC, forecast_id DESC) rn
  FROM forecasts) WHERE rn = 1),
l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) rn FROM t)
  WHERE rn <= 10)
SELECT l.symbol, l.tick_id, l.ts, l.current_price AS actual_price, nf.forecast_id,
       nf.predicted_price
FROM l LEFT JOIN nf ON l.tick_id = nf.tick_id"""

_PAIRS = """pairs AS (
  SELECT f.forecast_id, f.symbol, f.model_type, f.tick_id, t.ts AS tick_ts,
         t.current_price AS actual, f.predicted_price AS predicted
  FROM forecasts f JOIN t ON f.tick_id = t.tick_id
  WHERE f.predicted_price IS NOT NULL AND t.current_price IS NOT NULL)"""

FORECAST_EVALUATION_SQL = "WITH " + _TICKS + ",\n" + _PAIRS + """,
s AS (SELECT *, lag(actual) OVER w AS pa, lag(predicted) OVER w AS pp FROM pairs
      WINDOW w AS (PARTITION BY symbol, model_type ORDER BY tick_ts, tick_id, forecast_id)),
m AS (SELECT symbol, model_type, count(*) AS n, avg((actual - predicted) ^ 2) AS mse,
             sum((actual - predicted) ^ 2) AS sse, var_pop(actual) AS v,
             avg(CASE WHEN pa IS NOT NULL THEN CASE WHEN sign(actual - pa) = sign(predicted - pp)
                 THEN 1.0 ELSE 0.0 END END) AS acc
      FROM s GROUP BY symbol, model_type)
SELECT symbol, model_type, n, mse,
       CASE WHEN n < 2 THEN NULL WHEN v = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - mse / v END AS r2,
       CASE WHEN n >= 2 THEN acc END AS direction_accuracy
FROM m"""

PREDICTION_INTERVAL_SQL = "WITH " + _TICKS + ",\n" + _PAIRS + """,
sp AS (SELECT symbol, model_type, stddev_samp(actual - predicted) AS s FROM pairs
       GROUP BY symbol, model_type)
SELECT f.forecast_id, f.symbol, f.model_type, f.predicted_price, sp.s,
       f.predicted_price - 1.96 * sp.s AS lower, f.predicted_price + 1.96 * sp.s AS upper
FROM forecasts f LEFT JOIN sp ON f.symbol = sp.symbol
  AND f.model_type IS NOT DISTINCT FROM sp.model_type
WHERE f.predicted_price IS NOT NULL"""

AVERAGE_CONFIDENCE_SQL = f"""
SELECT symbol, count(*) AS forecasts, avg(confidence) AS avg_confidence
FROM forecasts WHERE made_at <= {_AS_OF} GROUP BY symbol"""

UNPROCESSED_FILES_SQL = r"""
WITH led AS (SELECT DISTINCT regexp_replace(file_path, '^\s+|\s+$', '', 'g') AS file_path
             FROM file_ledger),
c AS (SELECT file_path, 'collector' AS layout, max(symbol) AS symbol, count(*) AS rows,
             min(ts) AS first_ts, max(ts) AS last_ts
      FROM (SELECT DISTINCT * FROM quote_ticks) GROUP BY file_path),
b AS (SELECT file_path, 'bar' AS layout,
             max(upper(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1),
                                      '^(.*?)(_stock_data|_update_)', 1))) AS symbol,
             count(*) AS rows, min(bar_ts) AS first_ts, max(bar_ts) AS last_ts
      FROM (SELECT DISTINCT * FROM daily_bars) GROUP BY file_path)
SELECT * FROM (SELECT * FROM c UNION ALL SELECT * FROM b)
WHERE file_path NOT IN (SELECT file_path FROM led)"""

INGEST_NEW_FILES_SQL = r"""
WITH led AS (SELECT DISTINCT regexp_replace(file_path, '^\s+|\s+$', '', 'g') AS file_path
             FROM file_ledger),
c AS (SELECT file_path, tick_id AS row_ref, symbol, ts, current_price, open AS open_price,
             high AS high_price, low AS low_price, CAST(NULL AS DOUBLE) AS prev_close_price, volume
      FROM (SELECT DISTINCT * FROM quote_ticks)),
b AS (SELECT file_path, CAST(line_no AS BIGINT) AS row_ref,
             upper(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1),
                                  '^(.*?)(_stock_data|_update_)', 1)) AS symbol,
             bar_ts AS ts, current_price, open_price, high_price, low_price, prev_close_price,
             volume
      FROM (SELECT DISTINCT * FROM daily_bars))
SELECT * FROM (SELECT * FROM c UNION ALL SELECT * FROM b)
WHERE file_path NOT IN (SELECT file_path FROM led)"""

SCALED_FEATURES_SQL = """
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, model_type
                                 ORDER BY version DESC, saved_at DESC, model_id DESC) rn
    FROM model_registry) WHERE rn = 1 AND model_type = 'forest'
    AND feature_names IS NOT NULL AND scaler_mean IS NOT NULL AND scaler_std IS NOT NULL
    AND len(feature_names) > 0 AND len(scaler_mean) = len(feature_names)
    AND len(scaler_std) = len(feature_names)),
t AS (SELECT DISTINCT tick_id, symbol, current_price, open, high, low, volume FROM quote_ticks)
SELECT t.tick_id, t.symbol, m.model_id,
       list_transform(range(1, len(m.feature_names) + 1), lambda i:
         (CASE m.feature_names[i] WHEN 'current_price' THEN t.current_price WHEN 'open' THEN t.open
               WHEN 'high' THEN t.high WHEN 'low' THEN t.low WHEN 'volume' THEN t.volume END
          - m.scaler_mean[i]) / CASE WHEN m.scaler_std[i] = 0 THEN 1 ELSE m.scaler_std[i] END)
         AS scaled
FROM t JOIN m ON t.symbol = m.symbol"""

STREAM_FEATURES_SQL = TICK_FEATURE_TABLE_SQL

STREAM_LATEST_QUOTE_SQL = "WITH " + _TICKS + """
SELECT symbol, tick_id, ts, current_price, open, high, low, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) AS rn
  FROM t) WHERE rn = 1"""

STREAM_BARS_5MIN_SQL = "WITH " + _TICKS + """
SELECT symbol, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, count(*) AS ticks,
       arg_min(current_price, (ts, tick_id)) AS open, max(current_price) AS high,
       min(current_price) AS low, arg_max(current_price, (ts, tick_id)) AS close,
       avg(current_price) AS mean
FROM t WHERE current_price IS NOT NULL GROUP BY ALL"""

_LAST_TICK = f"""lt AS (SELECT symbol, current_price AS latest_price, volume AS latest_volume,
                  ts AS last_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) rn
  FROM t WHERE ts <= {_AS_OF}) WHERE rn = 1),
hc AS (SELECT lt.symbol, latest_price, latest_volume, last_ts, pc.prev_close,
              latest_price - pc.prev_close AS change,
              (latest_price - pc.prev_close) / NULLIF(pc.prev_close, 0) * 100 AS change_pct
       FROM lt LEFT JOIN pc ON lt.symbol = pc.symbol)"""

QUOTE_LABELS_SQL = "WITH " + _TICKS + ",\n" + _PREV_CLOSE + ",\n" + _STALENESS + ",\n" + _LAST_TICK + """
SELECT hc.symbol, '$' || printf('%.2f', latest_price) AS price_text,
       '$' || printf('%.2f', prev_close) AS prev_close_text,
       printf('%+.2f', change_pct) || '%' AS change_text,
       format('{:,.0f}', latest_volume) AS volume_text,
       CASE WHEN minutes_since_change < 60 THEN printf('%.1f', minutes_since_change) || ' mins ago'
            ELSE printf('%.1f', minutes_since_change / 60) || ' hours ago' END AS last_change_text,
       strftime(last_ts, '%Y-%m-%d %H:%M:%S') AS ts_text
FROM hc LEFT JOIN staleness s ON hc.symbol = s.symbol"""

DASHBOARD_SNAPSHOT_SQL = ("WITH " + _QUOTES + ",\n" + _PREV_CLOSE + ",\n" + _STALENESS + ",\n"
                          + _LAST_TICK + ",\n" + _UNIFIED_RUNS + ",\n" + _LATEST_RUN + r""",
labels AS (
  SELECT s.symbol, CASE WHEN i.name IS NULL OR i.name = '' THEN s.symbol
                        ELSE s.symbol || ' - ' || i.name END AS label
  FROM (SELECT DISTINCT symbol FROM quote_ticks) s
  LEFT JOIN (SELECT symbol, regexp_replace(trim(name), '\s+', ' ', 'g') AS name
             FROM instruments) i ON s.symbol = i.symbol),
ks AS (SELECT symbol, (high_price - current_price) / NULLIF(high_price, 0) * 100 AS pct_from_high,
              (current_price - low_price) / NULLIF(low_price, 0) * 100 AS pct_from_low FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) rn
  FROM q WHERE ts <= """ + _AS_OF + """) WHERE rn = 1),
ac AS (SELECT symbol, avg(confidence) AS avg_confidence FROM forecasts
       WHERE made_at <= """ + _AS_OF + """ GROUP BY symbol)
SELECT hc.symbol, labels.label, hc.latest_price, hc.latest_volume, hc.prev_close, hc.change,
       hc.change_pct, ks.pct_from_high, ks.pct_from_low, st.minutes_since_change, st.stale,
       true AS market_open, lr.r2, lr.accuracy, lr.logged_at AS metrics_at, ac.avg_confidence
FROM hc LEFT JOIN labels ON hc.symbol = labels.symbol LEFT JOIN ks ON hc.symbol = ks.symbol
LEFT JOIN staleness st ON hc.symbol = st.symbol LEFT JOIN lr ON hc.symbol = lr.symbol
LEFT JOIN ac ON hc.symbol = ac.symbol""")

_SPLIT = _BAR_FEATURES + """,
split_rows AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY bar_ts)
                      > count(*) OVER (PARTITION BY symbol)
                        - ceil(0.2 * count(*) OVER (PARTITION BY symbol))
                 THEN 'test' ELSE 'train' END AS split
  FROM features)"""

TRAINING_SEQUENCES_SQL = "WITH " + _SPLIT + """,
v AS (SELECT *, [prev_close_price, open_price, high_price, low_price, price_change,
                 price_change_pct, high_low_diff, close_open_diff, ma5, ma10, volatility5,
                 momentum] AS vec FROM split_rows),
s AS (SELECT symbol, bar_date, bar_ts, split, current_price AS label,
             list(vec) OVER (PARTITION BY symbol, split ORDER BY bar_ts
                             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS steps
      FROM v),
k AS (SELECT *, row_number() OVER (PARTITION BY symbol, split ORDER BY bar_ts) AS i,
             count(*) OVER (PARTITION BY symbol, split) AS k
      FROM s WHERE len(steps) = 5)
SELECT symbol, bar_date,
       CASE WHEN split = 'test' THEN 'test' WHEN i > floor(0.8 * k) THEN 'validation'
            ELSE 'train' END AS sample_set, steps, label
FROM k"""

SCALER_STATISTICS_SQL = "WITH " + _SPLIT + """,
tr AS (SELECT symbol, prev_close_price, open_price, high_price, low_price, price_change,
              price_change_pct, high_low_diff, close_open_diff, ma5, ma10, volatility5, momentum
       FROM split_rows WHERE split = 'train'),
long AS (UNPIVOT tr ON prev_close_price, open_price, high_price, low_price, price_change,
                      price_change_pct, high_low_diff, close_open_diff, ma5, ma10, volatility5,
                      momentum INTO NAME feature VALUE v)
SELECT symbol, feature, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS std,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM long GROUP BY symbol, feature"""


_PAYLOAD_FIELD = """CASE WHEN json_exists(body, '$.{k}')
            THEN TRY_CAST(json_extract_string(body, '$.{k}') AS DOUBLE) ELSE 0.0 END"""

COLLECT_QUOTE_PAYLOADS_SQL = """
WITH p AS (SELECT *, body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AS ok
           FROM quote_payloads),
d AS (SELECT payload_id, symbol, fetched_at AS ts,
             TRY_CAST(json_extract_string(body, '$.t') AS DOUBLE) AS t,
             TRY_CAST(json_extract_string(body, '$.c') AS DOUBLE) AS current_price,
             """ + _PAYLOAD_FIELD.format(k="o") + """ AS open_price,
             """ + _PAYLOAD_FIELD.format(k="h") + """ AS high_price,
             """ + _PAYLOAD_FIELD.format(k="l") + """ AS low_price,
             """ + _PAYLOAD_FIELD.format(k="pc") + """ AS prev_close_price,
             """ + _PAYLOAD_FIELD.format(k="v") + """ AS volume
      FROM p WHERE ok)
SELECT payload_id, symbol, ts,
       CASE WHEN t IS NOT NULL AND t <> 0 THEN make_timestamp(CAST(t * 1000000 AS BIGINT)) END
         AS quote_time,
       current_price, open_price, high_price, low_price, prev_close_price, volume
FROM d WHERE current_price > 0"""

CONSUME_QUOTE_MESSAGES_SQL = """
WITH m AS (SELECT message_id, msg_value, broker_ts,
                  replace(msg_value, 'NaN', 'null') AS v FROM quote_messages),
d AS (SELECT message_id, msg_value, broker_ts,
             json_extract_string(v, '$.symbol') AS symbol,
             TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS ts,
             TRY_CAST(json_extract_string(v, '$.current_price') AS DOUBLE) AS current_price,
             TRY_CAST(json_extract_string(v, '$.open') AS DOUBLE) AS open_price,
             TRY_CAST(json_extract_string(v, '$.high') AS DOUBLE) AS high_price,
             TRY_CAST(json_extract_string(v, '$.low') AS DOUBLE) AS low_price,
             TRY_CAST(json_extract_string(v, '$.volume') AS DOUBLE) AS volume
      FROM m WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
a AS (SELECT *, row_number() OVER (PARTITION BY msg_value ORDER BY message_id) AS rn FROM d
      WHERE symbol IS NOT NULL AND ts IS NOT NULL AND current_price IS NOT NULL
        AND NOT isnan(current_price))
SELECT message_id, symbol, ts, current_price, open_price, high_price, low_price, volume, broker_ts
FROM a WHERE rn = 1"""


MACD_SQL = """
WITH RECURSIVE s AS (
  SELECT tick_id, symbol, ts, current_price AS p,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS i
  FROM (SELECT DISTINCT tick_id, symbol, ts, current_price FROM quote_ticks)
  WHERE current_price IS NOT NULL),
e(symbol, i, tick_id, ts, fast, slow, line, sig) AS (
  SELECT symbol, i, tick_id, ts, p, p, 0.0::DOUBLE, 0.0::DOUBLE FROM s WHERE i = 1
  UNION ALL
  SELECT s.symbol, s.i, s.tick_id, s.ts,
         (2.0::DOUBLE / 13) * s.p + (11.0::DOUBLE / 13) * e.fast,
         (2.0::DOUBLE / 27) * s.p + (25.0::DOUBLE / 27) * e.slow,
         ((2.0::DOUBLE / 13) * s.p + (11.0::DOUBLE / 13) * e.fast) - ((2.0::DOUBLE / 27) * s.p + (25.0::DOUBLE / 27) * e.slow),
         0.2::DOUBLE * (((2.0::DOUBLE / 13) * s.p + (11.0::DOUBLE / 13) * e.fast)
                - ((2.0::DOUBLE / 27) * s.p + (25.0::DOUBLE / 27) * e.slow)) + 0.8::DOUBLE * e.sig
  FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1)
SELECT tick_id, symbol, ts, line AS macd, sig AS signal, line - sig AS histogram FROM e"""


COMPLETE_BAR_HISTORY_SQL = "WITH " + _BARS + """,
k AS (SELECT DISTINCT tick_id, symbol, ts, current_price AS p, high, low, volume FROM quote_ticks),
days AS (
  SELECT symbol, ts::DATE AS bar_date, ts::DATE + INTERVAL 16 HOURS AS bar_ts,
         arg_min(p, (ts, tick_id)) FILTER (p > 0) AS open_price,
         greatest(max(p) FILTER (p > 0), max(high) FILTER (high > 0), max(low) FILTER (low > 0)) AS high_price,
         least(min(p) FILTER (p > 0), min(high) FILTER (high > 0), min(low) FILTER (low > 0)) AS low_price,
         arg_max(p, (ts, tick_id)) FILTER (p > 0) AS current_price, max(volume) AS volume
  FROM k WHERE isodow(ts) < 6 GROUP BY ALL HAVING count(*) FILTER (p > 0) > 0),
every AS (
  SELECT symbol, bar_date, bar_ts, prev_close_price, open_price, high_price, low_price, current_price,
         volume, 'file' AS source FROM merged
  UNION ALL
  SELECT symbol, bar_date, bar_ts, NULL, open_price, high_price, low_price, current_price, volume, 'quotes'
  FROM days ANTI JOIN merged USING (symbol, bar_date))
SELECT * REPLACE (CASE WHEN source = 'file' THEN prev_close_price ELSE coalesce(
    last_value(current_price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), open_price) END AS prev_close_price)
FROM every"""

FOREST_FEATURE_IMPORTANCE_SQL = "WITH m AS (" + LATEST_VALID_MODELS_SQL + """),
f AS (SELECT * FROM m WHERE model_type = 'forest' AND valid),
n AS (SELECT model_id, tree_id, unnest(nodes) AS n FROM forest_trees),
w AS (SELECT model_id, tree_id, n.node AS node, n.input AS input, n.samples * n.impurity AS w,
             n.samples AS samples FROM n),
d AS (SELECT k.model_id, k.input, (k.w - a.w - b.w) / r.samples AS decrease
      FROM w k JOIN w a ON a.tree_id = k.tree_id AND a.node = 2 * k.node
      JOIN w b ON b.tree_id = k.tree_id AND b.node = 2 * k.node + 1
      JOIN w r ON r.tree_id = k.tree_id AND r.node = 1 WHERE k.input IS NOT NULL),
c AS (SELECT model_id, count(*) AS trees FROM forest_trees GROUP BY ALL),
i AS (SELECT symbol, model_id, trees, unnest(feature_names) AS input FROM f JOIN c USING (model_id)),
s AS (SELECT symbol, i.model_id, i.input, coalesce(sum(decrease), 0) / any_value(trees) AS mean_decrease
      FROM i LEFT JOIN d ON d.model_id = i.model_id AND d.input = i.input GROUP BY ALL)
SELECT *, mean_decrease / nullif(sum(mean_decrease) OVER (PARTITION BY symbol), 0) AS share FROM s"""

SCALER_DRIFT_SQL = "WITH m AS (" + LATEST_VALID_MODELS_SQL + "),\n" + _BAR_FEATURES + """,
i AS (SELECT symbol, model_type, model_id, saved_at, unnest(feature_names) AS input,
             unnest(scaler_mean) AS mean, unnest(scaler_std) AS std
      FROM m WHERE valid AND model_type IN ('forest', 'lstm')),
k AS (SELECT DISTINCT tick_id, symbol, ts, current_price, open, high, low, volume FROM quote_ticks),
v AS (SELECT 'forest' AS model_type, symbol, ts, input, x FROM
        (UNPIVOT k ON current_price, open, high, low, volume INTO NAME input VALUE x)
      UNION ALL
      SELECT 'lstm', symbol, bar_ts, input, x FROM
        (UNPIVOT (SELECT symbol, bar_ts, COLUMNS(lambda c: c NOT IN ('symbol', 'bar_ts', 'bar_date'))::DOUBLE
                  FROM features) ON * EXCLUDE (symbol, bar_ts) INTO NAME input VALUE x))
SELECT symbol, model_type, model_id, input, count(x) AS n,
       avg((x - mean) / CASE WHEN std = 0 THEN 1 ELSE std END) AS shift,
       stddev_pop((x - mean) / CASE WHEN std = 0 THEN 1 ELSE std END) AS spread
FROM i LEFT JOIN v USING (symbol, model_type, input)
WHERE x IS NULL OR ts > saved_at GROUP BY ALL
UNION ALL
SELECT symbol, model_type, model_id, input, 0, NULL, NULL FROM i
WHERE EXISTS (FROM v WHERE v.symbol = i.symbol AND v.model_type = i.model_type AND v.input = i.input)
  AND NOT EXISTS (FROM v WHERE v.symbol = i.symbol AND v.model_type = i.model_type AND v.input = i.input
                  AND v.ts > i.saved_at)"""

SIGNAL_BACKTEST_SQL = "WITH " + _TICKS + ",\n" + _FORECAST_SIGNALS + """,
p AS (SELECT DISTINCT tick_id, symbol, ts, current_price AS p FROM quote_ticks WHERE current_price > 0),
a AS (SELECT symbol, made_at AS ts, forecast_id, action FROM fs WHERE action <> 'HOLD'),
e AS (SELECT symbol, ts, 0 AS kind, forecast_id AS id, action, NULL AS p FROM a
      UNION ALL SELECT symbol, ts, 1, tick_id, NULL, p FROM p),
h AS (SELECT *, coalesce(last_value(action IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts, kind, id)
                         = 'BUY', false) AS held FROM e),
s AS (SELECT *, lead(p) OVER w AS next, coalesce(lag(held) OVER w, false) AS was_held
      FROM h WHERE kind = 1 WINDOW w AS (PARTITION BY symbol ORDER BY ts, id))
SELECT symbol, count(*) AS ticks, count(*) FILTER (held AND NOT was_held) AS entries,
       (coalesce(product(next / p) FILTER (held AND next IS NOT NULL), 1) - 1) * 100 AS strategy_return_pct,
       (arg_max(p, (ts, id)) / arg_min(p, (ts, id)) - 1) * 100 AS buy_hold_return_pct
FROM s GROUP BY symbol"""


COLLECTION_HEALTH_SQL = "WITH " + _TICKS + """,
l AS (SELECT *, CAST(timezone('America/New_York', timezone('UTC', ts)) AS TIMESTAMP) AS local_ts FROM t),
d AS (SELECT CAST(unnest(generate_series(min(local_ts)::DATE, max(local_ts)::DATE, INTERVAL 1 DAY)) AS DATE)
        AS session_date FROM l),
g AS (SELECT DISTINCT symbol, session_date FROM instruments, d WHERE tracked AND isodow(session_date) < 6),
m AS (SELECT symbol, local_ts::DATE AS session_date, local_ts, coalesce(current_price > 0, false)
             AND NOT coalesce(high < low, false) AS ok
      FROM l WHERE local_ts::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'),
e AS (SELECT symbol, session_date, local_ts FROM m WHERE ok
      UNION ALL SELECT symbol, session_date, session_date + TIME '09:30:00' FROM g
      UNION ALL SELECT symbol, session_date, session_date + TIME '16:00:00' FROM g),
gaps AS (SELECT symbol, session_date, max(gap) AS gap FROM (
    SELECT *, epoch_us(local_ts) - lag(epoch_us(local_ts)) OVER (PARTITION BY symbol, session_date ORDER BY local_ts)
      AS gap FROM e) GROUP BY ALL)
SELECT g.symbol, g.session_date, count(m.local_ts) AS polls, count(*) FILTER (ok) AS valid,
       count(DISTINCT date_trunc('minute', m.local_ts)) FILTER (ok) AS covered_minutes,
       any_value(gap) / 6e7 AS longest_gap_minutes
FROM g JOIN gaps USING (symbol, session_date) LEFT JOIN m USING (symbol, session_date) GROUP BY ALL"""

CONFIDENCE_CALIBRATION_SQL = "WITH " + _TICKS + ",\n" + _FORECAST_SIGNALS + """,
o AS (SELECT tick_id, first_value(current_price IGNORE NULLS) OVER (
        PARTITION BY symbol ORDER BY ts, tick_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS outcome FROM t),
a AS (SELECT fs.confidence, (outcome - current_price) / current_price * CASE action WHEN 'BUY' THEN 100 ELSE -100 END
             AS move
      FROM fs JOIN forecasts USING (forecast_id) JOIN o USING (tick_id)
      WHERE action <> 'HOLD' AND outcome IS NOT NULL)
SELECT CAST(least(90, floor(confidence / 10) * 10) AS INTEGER) AS band, count(*) AS n,
       avg(confidence) AS mean_confidence, avg(CASE WHEN move > 0 THEN 1.0 ELSE 0.0 END) AS right_share,
       avg(move) AS mean_move_pct
FROM a GROUP BY band"""


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text, for every job SQL can state."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
