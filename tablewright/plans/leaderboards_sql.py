"""DuckDB reference SQL for the ``leaderboards`` plans."""

from tablewright.functions.dates import MONTH_NAMES

_CLEAN_REGISTRATIONS_CTES = r"""
    stripped AS (
        SELECT DISTINCT * REPLACE (regexp_replace(model, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS model),
               date_trunc('month', registered_ts)::DATE AS period
        FROM registrations),
    counted AS (SELECT * FROM stripped WHERE model <> '' AND units IS NOT NULL AND period IS NOT NULL)"""


def _build_leaderboard_sql(condition: str = "true") -> str:
    return f"""
        SELECT market, period,
               row_number() OVER (PARTITION BY market, period ORDER BY sum(units) DESC, model)::INT AS pos,
               model, sum(units)::BIGINT AS sales
        FROM counted WHERE {condition} GROUP BY market, period, model HAVING sum(units) > 0 QUALIFY pos <= 20"""


_WITH_LEADERBOARDS = f"""
    WITH {_CLEAN_REGISTRATIONS_CTES},
    lists AS ({_build_leaderboard_sql()}),
    month_before AS (SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM lists)"""

TOP_N_PER_PERIOD = f"{_WITH_LEADERBOARDS} SELECT * FROM lists"

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"any_value({column}) FILTER (monthname(period) = '{name}') AS {name.lower()}_{column}"
    for name in MONTH_NAMES
    for column in ("model", "sales")
)

MONTH_PIVOT = f"{_WITH_LEADERBOARDS} SELECT market, year(period)::INT AS year, pos, {_MONTH_PIVOT_COLUMNS} FROM lists GROUP BY ALL"

RANK_MOVEMENTS = f"""{_WITH_LEADERBOARDS},
    paired AS (
        SELECT market, period, model, n.pos, b.pos AS previous_pos, n.sales, b.sales AS previous_sales
        FROM lists n FULL JOIN month_before b USING (market, period, model)),
    debuts AS (SELECT market, model, min(period) AS debut FROM lists GROUP BY ALL)
    SELECT paired.*,
           CASE WHEN pos IS NULL THEN 'dropped'
                WHEN previous_pos IS NULL THEN if(debut < period, 'returned', 'new')
                WHEN pos < previous_pos THEN 'up' WHEN pos > previous_pos THEN 'down' ELSE 'same' END AS movement
    FROM paired JOIN debuts USING (market, model) SEMI JOIN lists USING (market, period)"""

LEADERBOARD_STREAKS = f"""{_WITH_LEADERBOARDS},
    starts AS (SELECT market, model, period FROM lists ANTI JOIN month_before USING (market, period, model))
    SELECT l.market, l.model, s.period AS first_period, max(l.period) AS last_period, count(*)::INT AS n_months,
           min(pos) AS best_pos, (count(*) FILTER (pos = 1))::INT AS months_first, sum(sales)::BIGINT AS sales
    FROM lists l ASOF JOIN starts s ON l.market = s.market AND l.model = s.model AND l.period >= s.period
    GROUP BY ALL"""

TODAY_BOARD = f"""
    WITH {_CLEAN_REGISTRATIONS_CTES},
    dated AS (SELECT *, max(registered_ts) OVER ()::DATE AS as_of FROM counted)
    SELECT market, model, as_of,
           sum(if(date_diff('day', registered_ts::DATE, as_of) = 0, units, 0))::BIGINT AS today,
           sum(if(date_diff('month', period, as_of) = 0, units, 0))::BIGINT AS this_month,
           sum(if(date_diff('month', period, as_of) = 1, units, 0))::BIGINT AS last_month,
           sum(if(date_diff('year', period, as_of) = 0, units, 0))::BIGINT AS this_year,
           sum(units)::BIGINT AS all_time
    FROM dated GROUP BY ALL"""

UPSERT_PERIOD = f"""{_WITH_LEADERBOARDS},
    first_load AS ({_build_leaderboard_sql("received_ts < DATE '2025-01-01'")}),
    arrived AS (SELECT * FROM counted WHERE received_ts >= DATE '2025-01-01'),
    second_load AS (SELECT * FROM lists SEMI JOIN arrived USING (market, period))
    SELECT *, 1 AS load_no FROM first_load ANTI JOIN second_load USING (market, period)
    UNION ALL SELECT *, 2 FROM second_load"""

EXPORT_JSON_RECORDS = f"""{_WITH_LEADERBOARDS}
    SELECT market, lower(strftime(period, '%B-%Y.json')) AS file_name, n.pos AS record_no, n.pos, model, n.sales,
           b.pos AS previous_pos, 4 AS n_fields
    FROM lists n LEFT JOIN month_before b USING (market, period, model)"""
