"""DuckDB SQL stating what each job returns, over the raw tables as views.

The SQL is written independently of the Spark plans (plain joins and
windows instead of per-edition maps) and serves as the reference the tests
compare the jobs with. Shared steps are named fragments; each job's SQL is
one top-level constant named for what it computes. Literals are cast to
DOUBLE because DuckDB reads ``1.5`` as a decimal.
"""

from __future__ import annotations


def _round(x: str, d: int) -> str:
    """SQL for half-to-even rounding on the exact binary value (see ``round_half_even``)."""
    s = f"CAST({10 ** d} AS DOUBLE)"
    p = f"(({x}) * {s})"
    split = f"(({x}) * CAST(134217729 AS DOUBLE))"
    hi = f"({split} - ({split} - ({x})))"
    lo = f"(({x}) - {hi})"
    err = f"(({hi} * {s} - {p}) + {lo} * {s})"
    near = f"round_even({p}, 0)"
    tie = f"abs({p} - {near}) = CAST(0.5 AS DOUBLE)"
    k = (
        f"CASE WHEN {tie} AND {err} > 0 THEN {p} + CAST(0.5 AS DOUBLE) "
        f"WHEN {tie} AND {err} < 0 THEN {p} - CAST(0.5 AS DOUBLE) ELSE {near} END"
    )
    return f"(({k}) / {s} + CAST(0.0 AS DOUBLE))"


PERIOD_OK = r"regexp_full_match(coalesce(trim({p}), ''), '[0-9]{{4}}-(0[1-9]|1[0-2])')"
VALUE_OK = (
    r"({v} IS NULL OR trim({v}) = '' OR "
    r"regexp_full_match(trim({v}), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))"
)


def _period_ok(p: str) -> str:
    return PERIOD_OK.format(p=p)


def _value_ok(v: str) -> str:
    return VALUE_OK.format(v=v)


def _typed(table: str) -> str:
    return f"""
    SELECT extract_id, release,
           CAST(try_strptime(trim(period), '%Y-%m') AS DATE) AS period,
           series_id, series_description,
           CASE WHEN value IS NULL OR trim(value) = '' THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END AS value,
           unit, loaded_at
    FROM {table}
    WHERE {_period_ok('period')} AND {_value_ok('value')}"""


TYPED = f"typed AS ({_typed('observations')})"
TYPED_PRICES = f"typed_prices AS ({_typed('price_records')})"

MONTHLY_FROM_TYPED = """monthly AS (
    SELECT release, series_id, period, avg(value) AS value
    FROM typed GROUP BY release, series_id, period HAVING avg(value) IS NOT NULL)"""

PRICES = """prices AS (
    SELECT release, series_id, period, avg(value) AS price
    FROM typed_prices GROUP BY release, series_id, period HAVING avg(value) IS NOT NULL)"""

# Edition members and their attached values, given a `monthly` CTE.
EDITIONS = """
yearly AS (
    SELECT release, series_id, CAST(year(period) AS INTEGER) AS year,
           list_reduce(list_sort(list(value)), lambda a, b: a + b) / count(value) AS volume
    FROM monthly WHERE value IS NOT NULL GROUP BY 1, 2, 3),
parts AS (
    SELECT c.series_id, c.area_id, c.alias, a.driver_series_id
    FROM series_catalog c JOIN areas a ON a.area_id = c.area_id WHERE c.role = 'part'),
part_members AS (
    SELECT DISTINCT p.area_id, y.release, p.series_id, p.alias, 'part' AS role, p.driver_series_id
    FROM (SELECT DISTINCT release, series_id FROM yearly) y JOIN parts p ON p.series_id = y.series_id),
editions AS (SELECT DISTINCT area_id, release FROM part_members),
members AS (
    SELECT area_id, release, series_id, alias, role, driver_series_id FROM part_members
    UNION ALL
    SELECT e.area_id, e.release, a.total_series_id, c.alias, 'total', a.driver_series_id
    FROM editions e JOIN areas a ON a.area_id = e.area_id
    LEFT JOIN series_catalog c ON c.series_id = a.total_series_id),
mv AS (
    SELECT m.area_id, m.release, m.series_id, x.period, x.value
    FROM members m JOIN monthly x ON x.release = m.release AND x.series_id = m.series_id),
yv AS (
    SELECT m.area_id, m.release, m.series_id, y.year, y.volume
    FROM members m JOIN yearly y ON y.release = m.release AND y.series_id = m.series_id)"""

YEARLY_GRID = f"""
ey AS (SELECT DISTINCT area_id, release, year FROM yv),
eyp AS (SELECT area_id, release, year,
               lag(year) OVER (PARTITION BY area_id, release ORDER BY year) AS prev_year FROM ey),
grid AS (
    SELECT e.area_id, e.release, e.year, m.series_id, m.role, m.alias, v.volume, pv.volume AS prev_volume
    FROM eyp e JOIN members m ON m.area_id = e.area_id AND m.release = e.release
    LEFT JOIN yv v ON v.area_id = e.area_id AND v.release = e.release AND v.series_id = m.series_id
                  AND v.year = e.year
    LEFT JOIN yv pv ON pv.area_id = e.area_id AND pv.release = e.release AND pv.series_id = m.series_id
                   AND pv.year = e.prev_year),
tot AS (SELECT area_id, release, year, volume AS total_volume FROM grid WHERE role = 'total'),
psum AS (
    SELECT area_id, release, year,
           CASE WHEN count(volume) = count(*) THEN sum(volume ORDER BY series_id) END AS parts_sum
    FROM grid WHERE role = 'part' GROUP BY 1, 2, 3),
g AS (
    SELECT grid.*, tot.total_volume, psum.parts_sum,
           (grid.volume / NULLIF(grid.prev_volume, 0) - 1) * 100 AS growth_pct
    FROM grid JOIN tot USING (area_id, release, year) LEFT JOIN psum USING (area_id, release, year)),
scored AS (
    SELECT *,
           CASE WHEN role = 'part' THEN volume / NULLIF(total_volume, 0) * 100 END AS share_pct,
           parts_sum / NULLIF(total_volume, 0) * 100 AS combined_pct,
           coalesce(abs(growth_pct) > avg(abs(growth_pct)) OVER w * CAST(1.5 AS DOUBLE), false) AS threshold,
           (abs(growth_pct) - avg(abs(growth_pct)) OVER w) / NULLIF(stddev_samp(abs(growth_pct)) OVER w, 0) AS zscore
    FROM g WINDOW w AS (PARTITION BY area_id, release, series_id)),
metrics AS (
    SELECT area_id, release, series_id, alias, year,
           {_round('volume', 2)} AS volume, {_round('share_pct', 2)} AS share_pct,
           {_round('combined_pct', 2)} AS combined_pct, {_round('growth_pct', 2)} AS growth_pct,
           threshold, {_round('zscore', 2)} AS zscore
    FROM scored)"""

YEARLY_BASE = f"WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS}, {YEARLY_GRID}"

YEARLY_METRICS_SQL = f"""{YEARLY_BASE}
SELECT area_id, release, series_id, year, volume, share_pct, combined_pct, growth_pct, threshold, zscore
FROM metrics"""

YEARLY_REPORT_SELECT = """
SELECT area_id, release,
       CAST(row_number() OVER (PARTITION BY area_id, release ORDER BY year, series_id) - 1 AS INTEGER) AS row_id,
       series_id, alias, year, volume, share_pct, combined_pct, growth_pct, threshold, zscore
FROM metrics"""

YEARLY_SHARE_REPORT_SQL = YEARLY_BASE + YEARLY_REPORT_SELECT

SHARE_OF_TOTAL_SQL = f"""{YEARLY_BASE}
SELECT area_id, release, series_id, year, share_pct FROM scored WHERE role = 'part'"""

COMBINED_SHARE_SQL = f"""{YEARLY_BASE}
SELECT DISTINCT area_id, release, year, combined_pct FROM scored"""

GROWTH_RATE_SQL = f"""{YEARLY_BASE}
SELECT area_id, release, series_id, year, growth_pct FROM scored"""

MEAN_ABS_GROWTH_SQL = f"""{YEARLY_BASE}
SELECT area_id, release, series_id, avg(abs(growth_pct)) AS mean_abs_growth FROM scored GROUP BY 1, 2, 3"""

STDDEV_ABS_GROWTH_SQL = f"""{YEARLY_BASE}
SELECT area_id, release, series_id, stddev_samp(abs(growth_pct)) AS stddev_abs_growth FROM scored GROUP BY 1, 2, 3"""

MEAN_THRESHOLD_FLAG_SQL = f"""{YEARLY_BASE}
SELECT area_id, release, series_id, year, threshold FROM scored"""

GROWTH_ZSCORE_SQL = f"""{YEARLY_BASE}
SELECT area_id, release, series_id, year, zscore FROM scored"""

YEARLY_MEAN_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS}
SELECT area_id, release, series_id, year, volume FROM yv"""


def _fixed(x: str, d: int, suffix: str = "") -> str:
    r = _round(x, d)
    signed = f"CASE WHEN {r} = 0 THEN ({x}) * CAST(0.0 AS DOUBLE) ELSE {r} END"
    text = f"printf('%.{d}f', {signed})"
    if suffix:
        text = f"{text} || '{suffix}'"
    return f"CASE WHEN ({x}) IS NULL THEN '' ELSE {text} END"


FORMAT_NUMBERS_SQL = f"""{YEARLY_BASE}
SELECT area_id, release, series_id, year,
       {_fixed('volume', 2)} AS volume_text, {_fixed('share_pct', 1, '%')} AS share_text,
       {_fixed('combined_pct', 1, '%')} AS combined_text, {_fixed('growth_pct', 2)} AS growth_text,
       {_fixed('zscore', 2)} AS zscore_text
FROM metrics"""

FORMAT_FLAGS_SQL = f"""{YEARLY_BASE}
SELECT area_id, release, series_id, year, CASE WHEN threshold THEN 'True' ELSE '' END AS threshold_text
FROM metrics"""

SERIES_GROWTH_SCORES_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED},
yearly AS (
    SELECT release, series_id, CAST(year(period) AS INTEGER) AS year,
           list_reduce(list_sort(list(value)), lambda a, b: a + b) / count(value) AS volume
    FROM monthly WHERE value IS NOT NULL GROUP BY 1, 2, 3),
g AS (
    SELECT *, (volume / NULLIF(lag(volume) OVER (PARTITION BY release, series_id ORDER BY year), 0) - 1) * 100
              AS growth_pct
    FROM yearly)
SELECT release, series_id, year, volume, growth_pct,
       coalesce(abs(growth_pct) > avg(abs(growth_pct)) OVER w * CAST(1.5 AS DOUBLE), false) AS threshold,
       (abs(growth_pct) - avg(abs(growth_pct)) OVER w) / NULLIF(stddev_samp(abs(growth_pct)) OVER w, 0) AS zscore
FROM g WINDOW w AS (PARTITION BY release, series_id)"""

# ------------------------------------------------------------- pivots

PIVOT_MEAN_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS}
SELECT area_id, release, period,
       map_from_entries(list(struct_pack(k := series_id, v := value) ORDER BY series_id)) AS volumes
FROM mv GROUP BY 1, 2, 3"""

PIVOT_SUM_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS},
sums AS (SELECT release, series_id, period, coalesce(sum(value), 0) AS value FROM typed GROUP BY 1, 2, 3),
sv AS (SELECT m.area_id, m.release, m.series_id, s.period, s.value
       FROM members m JOIN sums s ON s.release = m.release AND s.series_id = m.series_id)
SELECT area_id, release, period,
       map_from_entries(list(struct_pack(k := series_id, v := value) ORDER BY series_id)) AS volumes
FROM sv GROUP BY 1, 2, 3"""

RAW_YEARLY = """raw_yearly AS (
    SELECT release, series_id, CAST(year(period) AS INTEGER) AS year, avg(value) AS volume
    FROM typed WHERE value IS NOT NULL GROUP BY 1, 2, 3),
rv AS (SELECT m.area_id, m.release, m.series_id, m.role, r.year, r.volume
       FROM members m JOIN raw_yearly r ON r.release = m.release AND r.series_id = m.series_id)"""

PIVOT_YEARLY_MEAN_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS}, {RAW_YEARLY}
SELECT area_id, release, year,
       map_from_entries(list(struct_pack(k := series_id, v := volume) ORDER BY series_id)) AS volumes
FROM rv GROUP BY 1, 2, 3"""

RESHAPE_WIDE_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS}
SELECT mv.area_id, mv.release, mv.period, CAST(year(mv.period) AS INTEGER) AS year,
       map_from_entries(list(struct_pack(k := m.alias, v := mv.value) ORDER BY m.alias)) AS volumes
FROM mv JOIN members m USING (area_id, release, series_id)
GROUP BY 1, 2, 3, 4"""

VOLUME_CHART_FEED_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS},
em AS (SELECT DISTINCT area_id, release, period FROM mv)
SELECT em.area_id, em.release, m.series_id, m.alias, em.period, mv.value
FROM em JOIN members m ON m.area_id = em.area_id AND m.release = em.release
LEFT JOIN mv ON mv.area_id = em.area_id AND mv.release = em.release AND mv.series_id = m.series_id
            AND mv.period = em.period"""

LATEST_N_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS},
ranked AS (
    SELECT area_id, release, series_id, period, value,
           CAST(row_number() OVER (PARTITION BY area_id, release ORDER BY period DESC, series_id) AS INTEGER)
           AS rank
    FROM mv)
SELECT * FROM ranked WHERE rank <= 5000"""

DRIVER_MONTHLY_SQL = f"""WITH {TYPED_PRICES}, {PRICES}
SELECT release, series_id, period, price FROM prices"""

# -------------------------------------------------------- exploration

KEPT = f"""
kept AS (
    SELECT area_id, release, year FROM rv GROUP BY 1, 2, 3
    HAVING count(*) FILTER (WHERE role = 'total') > 0 AND count(*) FILTER (WHERE role = 'part') > 0),
keptp AS (SELECT *, lag(year) OVER (PARTITION BY area_id, release ORDER BY year) AS prev_year FROM kept),
xgrid AS (
    SELECT k.area_id, k.release, k.year, m.series_id, m.role, v.volume, pv.volume AS prev_volume,
           t.volume AS total_volume
    FROM keptp k JOIN members m ON m.area_id = k.area_id AND m.release = k.release
    LEFT JOIN rv v ON v.area_id = k.area_id AND v.release = k.release AND v.series_id = m.series_id
                  AND v.year = k.year
    LEFT JOIN rv pv ON pv.area_id = k.area_id AND pv.release = k.release AND pv.series_id = m.series_id
                   AND pv.year = k.prev_year
    JOIN rv t ON t.area_id = k.area_id AND t.release = k.release AND t.role = 'total' AND t.year = k.year),
xsum AS (
    SELECT area_id, release, year,
           CASE WHEN count(volume) = count(*) THEN sum(volume ORDER BY series_id) END AS parts_sum
    FROM xgrid WHERE role = 'part' GROUP BY 1, 2, 3),
xg AS (
    SELECT xgrid.*, xsum.parts_sum,
           (volume / NULLIF(prev_volume, 0) - 1) * 100 AS growth_raw
    FROM xgrid LEFT JOIN xsum USING (area_id, release, year)),
xr AS (SELECT *, {_round('growth_raw', 2)} AS growth_pct FROM xg),
xscored AS (
    SELECT area_id, release, series_id, year, growth_pct,
           coalesce(abs(growth_pct) > avg(abs(growth_pct)) OVER w * CAST(1.5 AS DOUBLE), false) AS threshold,
           {_round('(abs(growth_pct) - avg(abs(growth_pct)) OVER w) / NULLIF(stddev_samp(abs(growth_pct)) OVER w, 0)', 2)}
           AS zscore
    FROM xr WINDOW w AS (PARTITION BY area_id, release, series_id))"""

EXPLORATION_BASE = f"WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS}, {RAW_YEARLY}, {KEPT}"

JOIN_PARTS_TOTAL_SQL = f"""{EXPLORATION_BASE}
SELECT area_id, release, series_id, year, volume AS part_volume, total_volume FROM xgrid WHERE role = 'part'"""

EXPLORATION_YEARLY_SHARES_SQL = f"""{EXPLORATION_BASE}
SELECT area_id, release, series_id, year, volume AS part_volume, total_volume,
       volume / NULLIF(total_volume, 0) * 100 AS share_pct,
       parts_sum / NULLIF(total_volume, 0) * 100 AS combined_pct,
       growth_raw AS growth_pct
FROM xg WHERE role = 'part'"""

OUTLIER_REPORT_SQL = f"""{EXPLORATION_BASE}
SELECT area_id, release, series_id, year, growth_pct, threshold, zscore FROM xscored"""

SCREEN_THRESHOLD_SQL = f"""{EXPLORATION_BASE}
SELECT DISTINCT area_id, release, year FROM xscored WHERE threshold"""

SCREEN_LOOSE_SQL = f"""{EXPLORATION_BASE}
SELECT DISTINCT area_id, release, year FROM xscored WHERE threshold OR abs(zscore) > CAST(1.5 AS DOUBLE)"""

SCREEN_STRICT_SQL = f"""{EXPLORATION_BASE}
SELECT DISTINCT area_id, release, year FROM xscored WHERE abs(zscore) > CAST(2 AS DOUBLE)"""

OUTLIER_EXPLORATION_REPORT_SQL = f"""{EXPLORATION_BASE}
SELECT area_id, release, series_id,
       avg(abs(growth_pct)) AS mean_abs_growth, stddev_samp(abs(growth_pct)) AS stddev_abs_growth,
       CAST(count(*) FILTER (WHERE threshold) AS INTEGER) AS flagged_years,
       CAST(count(*) FILTER (WHERE threshold OR abs(zscore) > CAST(1.5 AS DOUBLE)) AS INTEGER) AS loose_years,
       CAST(count(*) FILTER (WHERE abs(zscore) > CAST(2 AS DOUBLE)) AS INTEGER) AS strict_years
FROM xscored GROUP BY 1, 2, 3"""

# -------------------------------------------------------- correlation


def _correlation_steps(values: str) -> str:
    """Joined months, lags and per-lag coefficients for the edition values in CTE ``values``."""
    return f"""
em AS (SELECT DISTINCT area_id, release, period FROM {values}),
ed AS (SELECT DISTINCT area_id, release, driver_series_id FROM members WHERE driver_series_id IS NOT NULL),
joined AS (
    SELECT em.area_id, em.release, em.period, ed.driver_series_id, p.price
    FROM em JOIN ed ON ed.area_id = em.area_id AND ed.release = em.release
    JOIN prices p ON p.release = em.release AND p.series_id = ed.driver_series_id AND p.period = em.period),
lagged AS (
    SELECT *,
           lag(price, 1) OVER w AS price_lag1, lag(price, 3) OVER w AS price_lag3,
           lag(price, 6) OVER w AS price_lag6, lag(price, 12) OVER w AS price_lag12
    FROM joined WINDOW w AS (PARTITION BY area_id, release ORDER BY period)),
pairs AS (
    SELECT v.area_id, v.release, v.series_id, v.value, l.price, l.price_lag1, l.price_lag3, l.price_lag6,
           l.price_lag12
    FROM {values} v JOIN lagged l ON l.area_id = v.area_id AND l.release = v.release AND l.period = v.period),
coef AS (
    SELECT area_id, release, series_id,
           regr_sxy(value, price) / NULLIF(sqrt(regr_sxx(value, price) * regr_syy(value, price)), 0) AS c0,
           regr_sxy(value, price_lag1)
             / NULLIF(sqrt(regr_sxx(value, price_lag1) * regr_syy(value, price_lag1)), 0) AS c1,
           regr_sxy(value, price_lag3)
             / NULLIF(sqrt(regr_sxx(value, price_lag3) * regr_syy(value, price_lag3)), 0) AS c3,
           regr_sxy(value, price_lag6)
             / NULLIF(sqrt(regr_sxx(value, price_lag6) * regr_syy(value, price_lag6)), 0) AS c6,
           regr_sxy(value, price_lag12)
             / NULLIF(sqrt(regr_sxx(value, price_lag12) * regr_syy(value, price_lag12)), 0) AS c12
    FROM pairs GROUP BY 1, 2, 3),
lagcorr AS (
    SELECT m.area_id, m.release, m.series_id, m.alias, m.driver_series_id, l.lag,
           CASE WHEN l.lag = 0 THEN m.driver_series_id ELSE m.driver_series_id || '_Lag' || l.lag END AS lag_label,
           CASE l.lag WHEN 0 THEN c.c0 WHEN 1 THEN c.c1 WHEN 3 THEN c.c3 WHEN 6 THEN c.c6 ELSE c.c12 END AS corr
    FROM members m
    CROSS JOIN (SELECT CAST(unnest([0, 1, 3, 6, 12]) AS INTEGER) AS lag) l
    LEFT JOIN coef c ON c.area_id = m.area_id AND c.release = m.release AND c.series_id = m.series_id
    WHERE m.driver_series_id IS NOT NULL)"""


CORRELATION_BASE = f"WITH {TYPED}, {MONTHLY_FROM_TYPED}, {TYPED_PRICES}, {PRICES}, {EDITIONS}, {_correlation_steps('mv')}"

MONTH_MAP = "(SELECT map_from_entries(list(struct_pack(k := v.series_id, v := v.value) ORDER BY v.series_id)) FROM mv v WHERE v.area_id = l.area_id AND v.release = l.release AND v.period = l.period)"

JOIN_DRIVER_SQL = f"""{CORRELATION_BASE}
SELECT l.area_id, l.release, l.period, {MONTH_MAP} AS volumes, l.price FROM lagged l"""

DRIVER_LAGS_SQL = f"""{CORRELATION_BASE}
SELECT l.area_id, l.release, l.period, {MONTH_MAP} AS volumes, l.price,
       l.price_lag1, l.price_lag3, l.price_lag6, l.price_lag12
FROM lagged l"""

LAGGED_DETAIL_SQL = DRIVER_LAGS_SQL + "\nWHERE year(l.period) >= 2020"

PEARSON_CORR_SQL = f"""{CORRELATION_BASE}
SELECT area_id, release, series_id, corr FROM lagcorr WHERE lag = 0"""

LAG_CORRELATION_SUMMARY_SQL = f"""{CORRELATION_BASE}
SELECT area_id, release, series_id, lag, lag_label, {_round('corr', 3)} AS corr FROM lagcorr"""

PRICE_CORRELATION_REPORT_SQL = f"""{CORRELATION_BASE}
SELECT area_id, release,
       CAST(row_number() OVER (PARTITION BY area_id, release ORDER BY lag, series_id) - 1 AS INTEGER) AS row_id,
       lag, lag_label, series_id, alias, {_round('corr', 3)} AS corr
FROM lagcorr"""

EXPLORATION_PRICE_CORRELATION_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED}, {TYPED_PRICES}, {PRICES}, {EDITIONS},
sums AS (SELECT release, series_id, period, coalesce(sum(value), 0) AS value FROM typed GROUP BY 1, 2, 3),
sv AS (SELECT m.area_id, m.release, m.series_id, s.period, {_round('s.value', 2)} AS value
       FROM members m JOIN sums s ON s.release = m.release AND s.series_id = m.series_id),
{_correlation_steps('sv')}
SELECT area_id, release, series_id, lag, corr FROM lagcorr"""

# ----------------------------------------------------- current values

CURRENT = """
both_feeds AS (SELECT * FROM typed UNION ALL SELECT * FROM typed_prices),
per_release AS (
    SELECT series_id, period, release, avg(value) AS value, max(loaded_at) AS loaded_at
    FROM both_feeds GROUP BY 1, 2, 3),
current_values AS (
    SELECT series_id, period, release, value, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, period ORDER BY release DESC) AS rn FROM per_release)
    WHERE rn = 1)"""

MERGE_RELEASE_UPDATES_SQL = f"""WITH {TYPED}, {TYPED_PRICES}, {CURRENT}
SELECT series_id, period, release, value, loaded_at FROM current_values"""

STREAM_OBSERVATION_UPDATES_SQL = f"""WITH {TYPED},
per_release AS (
    SELECT series_id, period, release, avg(value) AS value, max(loaded_at) AS loaded_at
    FROM typed GROUP BY 1, 2, 3)
SELECT series_id, period, release, value, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period ORDER BY release DESC) AS rn FROM per_release)
WHERE rn = 1"""

CURRENT_MONTHLY = """monthly AS (
    SELECT 'current' AS release, series_id, period, value FROM current_values WHERE value IS NOT NULL),
prices AS (SELECT release, series_id, period, value AS price FROM monthly)"""

CURRENT_YEARLY_METRICS_SQL = f"""WITH {TYPED}, {TYPED_PRICES}, {CURRENT}, {CURRENT_MONTHLY}, {EDITIONS}, {YEARLY_GRID}
SELECT area_id, series_id, year, volume, share_pct, combined_pct, growth_pct, threshold, zscore FROM metrics"""

CURRENT_PRICE_CORRELATION_SQL = f"""WITH {TYPED}, {TYPED_PRICES}, {CURRENT}, {CURRENT_MONTHLY}, {EDITIONS},
{_correlation_steps('mv')}
SELECT area_id, series_id, lag, {_round('corr', 3)} AS corr FROM lagcorr"""

# ---------------------------------------------------------- responses

ENVELOPE = (
    '{"response": {"total": "BIGINT", "data": [{"period": "VARCHAR", "seriesId": "VARCHAR", '
    '"seriesDescription": "VARCHAR", "value": "VARCHAR", "unit": "VARCHAR"}]}}'
)

RECORDS = f"""
env AS (
    SELECT response_id, release, fetched_at, from_json(body, '{ENVELOPE}') AS j
    FROM responses WHERE http_status = 200),
checked AS (
    SELECT response_id, release, fetched_at,
           CASE WHEN j.response.data IS NULL THEN error('successful response without response.data')
                ELSE j.response.data END AS data
    FROM env),
records AS (
    SELECT response_id, CAST(i AS INTEGER) AS position, release, fetched_at,
           data[i + 1].period AS period, data[i + 1].seriesId AS series_id,
           data[i + 1].seriesDescription AS series_description, data[i + 1].value AS value,
           data[i + 1].unit AS unit
    FROM checked, range(len(data)) r(i))"""

SCAN_RESPONSE_JSON_SQL = f"""WITH {RECORDS}
SELECT response_id, position, release, period, series_id, series_description, value, unit FROM records"""

CLEAN = f"""
clean AS (
    SELECT response_id, position, release, fetched_at,
           CASE WHEN NOT {_period_ok('period')} THEN error('malformed period')
                ELSE CAST(strptime(trim(period), '%Y-%m') AS DATE) END AS period,
           series_id, series_description AS description,
           CASE WHEN NOT {_value_ok('value')} THEN error('malformed value')
                WHEN value IS NULL OR trim(value) = '' THEN NULL
                ELSE TRY_CAST(trim(value) AS DOUBLE) END AS value,
           unit
    FROM records),
latest AS (
    SELECT release, series_id, period, description, value, unit, response_id, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY release, series_id, period
                                     ORDER BY fetched_at DESC, response_id DESC, position) AS rn
        FROM clean) WHERE rn = 1)"""

CLEAN_OBSERVATIONS_SQL = f"""WITH {RECORDS}, {CLEAN}
SELECT response_id, position, release, period, series_id, description, value, unit FROM clean"""

INGEST_SAVED_RESPONSES_SQL = f"""WITH {RECORDS}, {CLEAN}
SELECT * FROM latest"""

FAILED_FETCHES_SQL = """
SELECT release, http_status, count(*) AS fetches, count(DISTINCT body) AS distinct_bodies
FROM responses GROUP BY 1, 2"""

TRUNCATED_RESPONSES_SQL = f"""WITH env AS (
    SELECT response_id, release, from_json(body, '{ENVELOPE}') AS j FROM responses WHERE http_status = 200)
SELECT response_id, release, j.response.total AS reported_total, CAST(len(j.response.data) AS INTEGER) AS returned,
       j.response.total - len(j.response.data) AS missing,
       list_min(list_transform(j.response.data, lambda x: x.period)) AS oldest_period
FROM env WHERE j.response.data IS NOT NULL AND j.response.total > len(j.response.data)"""

END_TO_END_REPORT_SQL = f"""WITH {RECORDS}, {CLEAN},
monthly AS (SELECT release, series_id, period, value FROM latest WHERE value IS NOT NULL),
{EDITIONS}, {YEARLY_GRID}
{YEARLY_REPORT_SELECT}"""

STREAM_RESPONSE_INGEST_SQL = INGEST_SAVED_RESPONSES_SQL

# ------------------------------------------------------------ raw feed

LOAD_OBSERVATIONS_SQL = f"""WITH {TYPED} SELECT * FROM typed"""

QUARANTINE_OBSERVATIONS_SQL = f"""
SELECT extract_id, release, period, series_id, value, loaded_at,
       CASE WHEN NOT {_period_ok('period')} AND NOT {_value_ok('value')} THEN 'both'
            WHEN NOT {_period_ok('period')} THEN 'period' ELSE 'value' END AS bad_field
FROM observations WHERE NOT ({_period_ok('period')} AND {_value_ok('value')})"""

PARSE_PERIOD_SQL = f"""
SELECT period_text,
       CASE WHEN {_period_ok('period_text')} THEN CAST(try_strptime(trim(period_text), '%Y-%m') AS DATE) END
       AS period,
       {_period_ok('period_text')} AS well_formed
FROM (SELECT period AS period_text FROM observations UNION SELECT period FROM price_records)
WHERE period_text IS NOT NULL"""

PARSE_VALUE_SQL = f"""
SELECT value_text,
       CASE WHEN {_value_ok('value_text')} AND trim(value_text) <> '' THEN TRY_CAST(trim(value_text) AS DOUBLE) END
       AS value,
       {_value_ok('value_text')} AS well_formed
FROM (SELECT value AS value_text FROM observations UNION SELECT value FROM price_records)
WHERE value_text IS NOT NULL"""

MALFORMED_COUNTS_SQL = f"""
SELECT release, count(*) AS row_count,
       count(*) FILTER (WHERE NOT {_period_ok('period')}) AS bad_period,
       count(*) FILTER (WHERE NOT {_value_ok('value')}) AS bad_value,
       count(*) FILTER (WHERE value IS NULL OR trim(value) = '') AS missing_value
FROM observations GROUP BY release"""

DROP_REPEATED_ROWS_SQL = """
SELECT DISTINCT extract_id, release, period, series_id, series_description, value, unit, loaded_at
FROM observations"""

CONFLICTING_VALUES_SQL = f"""WITH {TYPED}
SELECT release, series_id, period, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM typed GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2"""

UNCATALOGUED_SERIES_SQL = """
SELECT series_id, count(*) AS row_count, min(release) AS first_release, max(release) AS last_release
FROM observations WHERE series_id NOT IN (SELECT series_id FROM series_catalog)
GROUP BY series_id"""

SCAN_SERIES_SELECT_SQL = """
SELECT extract_id, release, period, series_id, series_description, value, unit, loaded_at
FROM observations
WHERE series_id IN (SELECT series_id FROM series_catalog WHERE frequency = 'monthly')
  AND regexp_full_match(period, '[0-9]{4}-[0-9]{2}')"""


# ------------------------------------------------------------- revisions

ALL_MONTHLY = f"""WITH {TYPED}, {TYPED_PRICES},
both_feeds AS (
    SELECT release, series_id, period, value FROM typed
    UNION ALL SELECT release, series_id, period, value FROM typed_prices),
monthly AS (
    SELECT release, series_id, period, avg(value) AS value
    FROM both_feeds GROUP BY 1, 2, 3 HAVING avg(value) IS NOT NULL)"""

RELEASE_REVISIONS_SQL = f"""{ALL_MONTHLY},
r AS (
    SELECT series_id, period, release, value,
           lag(release) OVER w AS previous_release, lag(value) OVER w AS previous_value
    FROM monthly WINDOW w AS (PARTITION BY series_id, period ORDER BY release))
SELECT *, value - previous_value AS revision,
       (value - previous_value) / NULLIF(abs(previous_value), 0) * 100 AS revision_pct
FROM r"""

FORECASTS = f"""{ALL_MONTHLY},
tagged AS (
    SELECT *, make_date(CAST(substr(release, 1, 4) AS INTEGER), CAST(substr(release, 6, 2) AS INTEGER), 1)
              AS release_month
    FROM monthly),
actual AS (
    SELECT series_id, period, release AS actual_release, value AS actual FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, period ORDER BY release) AS n
        FROM tagged WHERE period < release_month)
    WHERE n = 1),
errors AS (
    SELECT t.release, t.series_id, t.period, CAST(datediff('month', t.release_month, t.period) AS INTEGER) AS horizon,
           t.value AS forecast, a.actual_release, a.actual, t.value - a.actual AS error,
           (t.value - a.actual) / NULLIF(abs(a.actual), 0) * 100 AS pct_error
    FROM tagged t JOIN actual a ON a.series_id = t.series_id AND a.period = t.period
    WHERE t.period >= t.release_month)"""

FORECAST_ERROR_SQL = f"""{FORECASTS}
SELECT * FROM errors"""

FORECAST_ACCURACY_SQL = f"""{FORECASTS}
SELECT series_id, horizon, count(*) AS n_forecasts, avg(abs(error)) AS mean_abs_error,
       avg(abs(pct_error)) AS mean_abs_pct_error
FROM errors GROUP BY 1, 2"""


EDITION_COVERAGE_SQL = f"""WITH {TYPED}, {MONTHLY_FROM_TYPED}, {EDITIONS},
present AS (SELECT DISTINCT release, series_id FROM yearly),
missing AS (
    SELECT e.area_id, e.release, p.series_id, p.alias
    FROM editions e JOIN parts p ON p.area_id = e.area_id
    WHERE NOT EXISTS (SELECT 1 FROM present x WHERE x.release = e.release AND x.series_id = p.series_id))
SELECT m.area_id, m.release, m.series_id, m.alias,
       (SELECT max(x.release) FROM present x WHERE x.series_id = m.series_id AND x.release < m.release)
       AS last_release
FROM missing m"""


# ------------------------------------------------------------- studies

GROWTH_CONTRIBUTIONS_SQL = f"""{YEARLY_BASE}
SELECT g.area_id, g.release, g.series_id, g.year,
       100 * (g.volume - g.prev_volume) / NULLIF(t.prev_volume, 0) AS contribution_points, t.growth_pct AS total_growth_pct
FROM g JOIN g t ON t.area_id = g.area_id AND t.release = g.release AND t.year = g.year AND t.role = 'total'
WHERE g.role = 'part'"""

LOCAL_OUTLIERS_SQL = f"""{YEARLY_BASE},
near AS (
    SELECT *, avg(abs(growth_pct)) OVER (
        PARTITION BY area_id, release, series_id ORDER BY year
        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING EXCLUDE CURRENT ROW) AS local_mean
    FROM g)
SELECT area_id, release, series_id, year, growth_pct, local_mean,
       coalesce(abs(growth_pct) > CAST(1.5 AS DOUBLE) * local_mean, false) AS local_outlier
FROM near"""

SWINGS_BY_MATURITY_SQL = f"""WITH {TYPED}, {TYPED_PRICES}, {CURRENT}, {CURRENT_MONTHLY}, {EDITIONS}, {YEARLY_GRID},
began AS (SELECT area_id, series_id, min(year) AS year FROM yv GROUP BY 1, 2)
SELECT a.commodity, CAST(g.year - b.year AS INTEGER) AS maturity, count(*) AS growth_count,
       avg(abs(g.growth_pct)) AS mean_abs_growth, median(abs(g.growth_pct)) AS median_abs_growth
FROM g JOIN began b ON b.area_id = g.area_id AND b.series_id = g.series_id JOIN areas a ON a.area_id = g.area_id
WHERE g.role = 'part' AND g.growth_pct IS NOT NULL GROUP BY 1, 2"""

SERIES_GAPS_SQL = f"""WITH {TYPED}, {TYPED_PRICES},
present AS (
    SELECT DISTINCT release, series_id, period
    FROM (SELECT * FROM typed UNION ALL SELECT * FROM typed_prices) WHERE value IS NOT NULL),
steps AS (SELECT *, lag(period) OVER (PARTITION BY release, series_id ORDER BY period) AS before FROM present)
SELECT release, series_id, CAST(before + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(period - INTERVAL 1 MONTH AS DATE) AS gap_end, CAST(datediff('month', before, period) - 1 AS INTEGER) AS months
FROM steps WHERE datediff('month', before, period) > 1"""

CATALOG_PROPOSALS_SQL = f"""WITH {TYPED},
new_rows AS (SELECT * FROM observations o WHERE NOT EXISTS (SELECT 1 FROM series_catalog c WHERE c.series_id = o.series_id)),
units AS (SELECT series_id, unit, row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, unit) AS nth
          FROM new_rows WHERE unit IS NOT NULL GROUP BY series_id, unit),
near AS (
    SELECT n.series_id, count(DISTINCT c.area_id) AS area_count, min(c.area_id) AS area_id
    FROM (SELECT DISTINCT series_id, extract_id FROM new_rows) n
    JOIN (SELECT DISTINCT extract_id, series_id FROM observations) o ON o.extract_id = n.extract_id
    JOIN series_catalog c ON c.series_id = o.series_id AND c.role = 'part' GROUP BY 1),
firsts AS (SELECT series_id, strftime(min(period), '%Y-%m') AS first_period FROM typed GROUP BY 1)
SELECT s.series_id, coalesce(n.area_count, 0) AS area_count, a.area_id, a.total_series_id, u.unit, f.first_period
FROM (SELECT DISTINCT series_id FROM new_rows) s
LEFT JOIN near n ON n.series_id = s.series_id
LEFT JOIN areas a ON a.area_id = n.area_id AND n.area_count = 1
LEFT JOIN units u ON u.series_id = s.series_id AND u.nth = 1
LEFT JOIN firsts f ON f.series_id = s.series_id"""

RECONCILE_RESPONSES_SQL = f"""WITH {TYPED}, {RECORDS}, {CLEAN},
asked AS (SELECT DISTINCT release, unnest(requested_series) AS series_id FROM responses WHERE http_status = 200),
feed AS (SELECT release, series_id, period, min(value) AS feed_min, max(value) AS feed_max
         FROM typed WHERE value IS NOT NULL GROUP BY 1, 2, 3),
sides AS (
    SELECT release, series_id, period, l.value AS response_value, feed_min, feed_max
    FROM (SELECT * FROM latest WHERE value IS NOT NULL) l FULL JOIN feed USING (release, series_id, period))
SELECT s.release, s.series_id, s.period,
       CASE WHEN feed_min IS NULL THEN 'missing_in_feed' WHEN response_value IS NULL THEN 'missing_in_response'
            ELSE 'different' END AS issue, response_value, feed_min, feed_max
FROM sides s JOIN asked USING (release, series_id)
WHERE feed_min IS NULL OR response_value IS NULL OR response_value <> feed_min OR feed_min <> feed_max"""

FINDINGS_REPORT_SQL = f"""{CORRELATION_BASE}, {YEARLY_GRID},
summary AS (SELECT area_id, release, series_id, lag, {_round('corr', 3)} AS corr FROM lagcorr),
best AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, release, series_id ORDER BY abs(corr) DESC, lag) AS nth
    FROM summary WHERE corr IS NOT NULL),
peaks AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, release, series_id ORDER BY abs(growth_pct) DESC, year) AS nth
    FROM metrics WHERE growth_pct IS NOT NULL),
ends AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, release, series_id ORDER BY year DESC) AS nth FROM metrics),
years AS (
    SELECT area_id, release, series_id, list(year ORDER BY year) AS outlier_years
    FROM metrics WHERE threshold AND abs(zscore) > 2 GROUP BY 1, 2, 3)
SELECT e.area_id, e.release, e.series_id, e.year AS last_year, e.share_pct AS last_share_pct,
       p.year AS peak_year, p.growth_pct AS peak_growth_pct, p.zscore AS peak_zscore,
       coalesce(y.outlier_years, []) AS outlier_years, b.lag AS best_lag, b.corr AS best_corr
FROM ends e
LEFT JOIN peaks p ON p.area_id = e.area_id AND p.release = e.release AND p.series_id = e.series_id AND p.nth = 1
LEFT JOIN best b ON b.area_id = e.area_id AND b.release = e.release AND b.series_id = e.series_id AND b.nth = 1
LEFT JOIN years y ON y.area_id = e.area_id AND y.release = e.release AND y.series_id = e.series_id
WHERE e.nth = 1"""

AREA_REPORT_FILES_SQL = f"""{YEARLY_BASE},
named AS (
    SELECT area_id, release, series_id, role,
           CASE WHEN coalesce(trim(alias), '') = '' OR count(*) OVER (PARTITION BY area_id, release, lower(alias)) > 1
                THEN series_id ELSE alias END AS name
    FROM members),
names AS (
    SELECT area_id, release, list(name ORDER BY role, series_id) AS every,
           list(name ORDER BY series_id) FILTER (role = 'part') AS parts
    FROM named GROUP BY 1, 2),
years AS (
    SELECT m.area_id, m.release, m.year, list(volume ORDER BY role, series_id) AS volume,
           list(share_pct ORDER BY series_id) FILTER (role = 'part') AS share_pct, max(combined_pct) AS combined_pct,
           list(growth_pct ORDER BY role, series_id) AS growth_pct, list(threshold ORDER BY role, series_id) AS threshold,
           list(zscore ORDER BY role, series_id) AS zscore
    FROM metrics m JOIN named n USING (area_id, release, series_id) GROUP BY 1, 2, 3)
SELECT area_id, release, CAST(row_number() OVER (PARTITION BY area_id, release ORDER BY year) - 1 AS INTEGER) AS row_id, year,
       ['Year'] || list_transform(every, lambda x: x || '_Vol') || list_transform(parts, lambda x: x || '_Pct')
       || ['Combined_Pct'] || list_transform(every, lambda x: x || '_GrowthRate')
       || list_transform(every, lambda x: x || '_Threshold') || list_transform(every, lambda x: x || '_Z') AS header,
       volume, share_pct, combined_pct, growth_pct, threshold, zscore
FROM years JOIN names USING (area_id, release)"""


LEADING_PARTS_SQL = f"""{YEARLY_BASE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, release, year ORDER BY volume DESC, series_id) AS nth
    FROM scored WHERE role = 'part' AND volume IS NOT NULL),
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, release ORDER BY year)
              - row_number() OVER (PARTITION BY area_id, release, series_id ORDER BY year) AS span
    FROM ranked WHERE nth = 1)
SELECT area_id, release, CAST(min(year) AS INTEGER) AS from_year, CAST(max(year) AS INTEGER) AS to_year, series_id,
       list(share_pct ORDER BY year DESC)[1] AS share_pct
FROM leaders GROUP BY area_id, release, series_id, span"""

OVERTURNED_FINDINGS_SQL = f"""WITH found AS ({FINDINGS_REPORT_SQL}),
paired AS (
    SELECT f.*, (SELECT max(e.release) FROM found e WHERE e.area_id = f.area_id AND e.release < f.release) AS previous_release
    FROM found f)
SELECT n.area_id, n.release, n.previous_release, n.series_id,
       list_filter(n.outlier_years, lambda y: NOT list_contains(o.outlier_years, y)) AS new_outlier_years,
       list_filter(o.outlier_years, lambda y: NOT list_contains(n.outlier_years, y)) AS dropped_outlier_years,
       n.peak_year, o.peak_year AS previous_peak_year, n.best_lag, o.best_lag AS previous_best_lag
FROM paired n JOIN found o ON o.area_id = n.area_id AND o.release = n.previous_release AND o.series_id = n.series_id
WHERE n.outlier_years <> o.outlier_years OR n.peak_year IS DISTINCT FROM o.peak_year OR n.best_lag IS DISTINCT FROM o.best_lag"""

POINT_IN_TIME_PANEL_SQL = f"""WITH {TYPED}, {TYPED_PRICES},
both_feeds AS (SELECT * FROM typed UNION ALL SELECT * FROM typed_prices),
seen AS (
    SELECT *, max(release) OVER (PARTITION BY series_id, period ORDER BY loaded_at) AS newest FROM both_feeds),
moments AS (SELECT DISTINCT series_id, period, release, loaded_at FROM seen WHERE release = newest),
told AS (
    SELECT m.series_id, m.period, m.release, m.loaded_at, avg(b.value) AS value
    FROM moments m JOIN both_feeds b ON b.series_id = m.series_id AND b.period = m.period AND b.release = m.release
                                     AND b.loaded_at <= m.loaded_at
    GROUP BY 1, 2, 3, 4)
SELECT series_id, period, loaded_at AS known_from,
       lead(loaded_at) OVER (PARTITION BY series_id, period ORDER BY loaded_at) AS known_to, release, value
FROM told"""

PRODUCTION_TREND_TEST_SQL = f"""WITH current_values AS ({STREAM_OBSERVATION_UPDATES_SQL}),
yearly AS (
    SELECT series_id, CAST(year(period) AS INTEGER) AS year, avg(value) AS volume
    FROM current_values WHERE value IS NOT NULL GROUP BY 1, 2),
pairs AS (
    SELECT a.series_id, (b.volume - a.volume) / (b.year - a.year) AS slope,
           CASE WHEN abs(b.volume - a.volume) <= 1e-9 * greatest(abs(a.volume), abs(b.volume)) THEN 0
                ELSE sign(b.volume - a.volume) END AS rise
    FROM yearly a JOIN yearly b ON b.series_id = a.series_id AND b.year > a.year),
scores AS (SELECT series_id, median(slope) AS slope, CAST(sum(rise) AS BIGINT) AS score FROM pairs GROUP BY 1),
tied AS (
    SELECT a.series_id, a.year, count(*) AS t FROM yearly a JOIN yearly b ON b.series_id = a.series_id
        AND abs(b.volume - a.volume) <= 1e-9 * greatest(abs(a.volume), abs(b.volume)) GROUP BY 1, 2),
sizes AS (SELECT series_id, CAST(count(*) AS INTEGER) AS n, sum((t - 1) * (2 * t + 5)) AS ties FROM tied GROUP BY 1),
tested AS (
    SELECT series_id, n AS years, slope, coalesce(score, 0) AS score,
           CASE WHEN coalesce(score, 0) = 0 THEN CAST(0 AS DOUBLE)
                ELSE (score - sign(score)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / CAST(18 AS DOUBLE)) END AS zscore
    FROM sizes LEFT JOIN scores USING (series_id))
SELECT *, CASE WHEN zscore > 1.96 THEN 'rising' WHEN zscore < -1.96 THEN 'falling' ELSE 'none' END AS trend FROM tested"""

LATE_RELEASE_ALARM_SQL = """WITH loads AS (
    SELECT c.area_id, o.release, o.loaded_at FROM observations o JOIN series_catalog c ON c.series_id = o.series_id
    WHERE c.role = 'part' AND c.area_id IS NOT NULL),
began AS (SELECT area_id, date_trunc('month', min(loaded_at)) AS first_month FROM loads GROUP BY 1),
due AS (
    SELECT area_id, unnest(generate_series(CAST(first_month AS TIMESTAMP) + INTERVAL 1 MONTH,
                                           (SELECT max(loaded_at) FROM observations), INTERVAL 1 MONTH)) AS month
    FROM began),
judged AS (
    SELECT d.area_id, strftime(d.month, '%Y-%m') AS release, d.month + INTERVAL 1 MONTH AS due_at, max(l.release) AS last_release,
           bool_or(l.release = strftime(d.month, '%Y-%m')) AS arrived
    FROM due d JOIN loads l ON l.area_id = d.area_id AND l.loaded_at < d.month + INTERVAL 1 MONTH GROUP BY 1, 2, 3)
SELECT area_id, release, due_at, last_release FROM judged
WHERE NOT arrived AND due_at <= (SELECT max(loaded_at) FROM observations)"""


def oracle_queries() -> dict[str, str]:
    """Job name to its DuckDB SQL."""
    return {
        "load_observations": LOAD_OBSERVATIONS_SQL,
        "quarantine_observations": QUARANTINE_OBSERVATIONS_SQL,
        "parse_period": PARSE_PERIOD_SQL,
        "parse_value": PARSE_VALUE_SQL,
        "malformed_counts": MALFORMED_COUNTS_SQL,
        "drop_repeated_rows": DROP_REPEATED_ROWS_SQL,
        "conflicting_values": CONFLICTING_VALUES_SQL,
        "uncatalogued_series": UNCATALOGUED_SERIES_SQL,
        "scan_series_select": SCAN_SERIES_SELECT_SQL,
        "latest_n": LATEST_N_SQL,
        "driver_monthly": DRIVER_MONTHLY_SQL,
        "scan_response_json": SCAN_RESPONSE_JSON_SQL,
        "clean_observations": CLEAN_OBSERVATIONS_SQL,
        "ingest_saved_responses": INGEST_SAVED_RESPONSES_SQL,
        "failed_fetches": FAILED_FETCHES_SQL,
        "truncated_responses": TRUNCATED_RESPONSES_SQL,
        "pivot_mean": PIVOT_MEAN_SQL,
        "pivot_sum": PIVOT_SUM_SQL,
        "pivot_yearly_mean": PIVOT_YEARLY_MEAN_SQL,
        "reshape_wide": RESHAPE_WIDE_SQL,
        "yearly_mean": YEARLY_MEAN_SQL,
        "volume_chart_feed": VOLUME_CHART_FEED_SQL,
        "share_of_total": SHARE_OF_TOTAL_SQL,
        "combined_share": COMBINED_SHARE_SQL,
        "growth_rate": GROWTH_RATE_SQL,
        "mean_abs_growth": MEAN_ABS_GROWTH_SQL,
        "stddev_abs_growth": STDDEV_ABS_GROWTH_SQL,
        "mean_threshold_flag": MEAN_THRESHOLD_FLAG_SQL,
        "growth_zscore": GROWTH_ZSCORE_SQL,
        "yearly_metrics": YEARLY_METRICS_SQL,
        "yearly_share_report": YEARLY_SHARE_REPORT_SQL,
        "series_growth_scores": SERIES_GROWTH_SCORES_SQL,
        "format_numbers": FORMAT_NUMBERS_SQL,
        "format_flags": FORMAT_FLAGS_SQL,
        "join_parts_total": JOIN_PARTS_TOTAL_SQL,
        "exploration_yearly_shares": EXPLORATION_YEARLY_SHARES_SQL,
        "outlier_report": OUTLIER_REPORT_SQL,
        "screen_threshold": SCREEN_THRESHOLD_SQL,
        "screen_loose": SCREEN_LOOSE_SQL,
        "screen_strict": SCREEN_STRICT_SQL,
        "outlier_exploration_report": OUTLIER_EXPLORATION_REPORT_SQL,
        "join_driver": JOIN_DRIVER_SQL,
        "driver_lags": DRIVER_LAGS_SQL,
        "lagged_detail": LAGGED_DETAIL_SQL,
        "pearson_corr": PEARSON_CORR_SQL,
        "lag_correlation_summary": LAG_CORRELATION_SUMMARY_SQL,
        "price_correlation_report": PRICE_CORRELATION_REPORT_SQL,
        "exploration_price_correlation": EXPLORATION_PRICE_CORRELATION_SQL,
        "merge_release_updates": MERGE_RELEASE_UPDATES_SQL,
        "current_yearly_metrics": CURRENT_YEARLY_METRICS_SQL,
        "current_price_correlation": CURRENT_PRICE_CORRELATION_SQL,
        "end_to_end_report": END_TO_END_REPORT_SQL,
        "release_revisions": RELEASE_REVISIONS_SQL,
        "forecast_error": FORECAST_ERROR_SQL,
        "forecast_accuracy": FORECAST_ACCURACY_SQL,
        "edition_coverage": EDITION_COVERAGE_SQL,
        "area_report_files": AREA_REPORT_FILES_SQL,
        "findings_report": FINDINGS_REPORT_SQL,
        "reconcile_responses": RECONCILE_RESPONSES_SQL,
        "catalog_proposals": CATALOG_PROPOSALS_SQL,
        "growth_contributions": GROWTH_CONTRIBUTIONS_SQL,
        "local_outliers": LOCAL_OUTLIERS_SQL,
        "swings_by_maturity": SWINGS_BY_MATURITY_SQL,
        "series_gaps": SERIES_GAPS_SQL,
        "leading_parts": LEADING_PARTS_SQL,
        "overturned_findings": OVERTURNED_FINDINGS_SQL,
        "point_in_time_panel": POINT_IN_TIME_PANEL_SQL,
        "production_trend_test": PRODUCTION_TREND_TEST_SQL,
    }
