"""DuckDB reference queries for ``houses``, using the default model."""

_PREDICTION_EXPR = (
    "(50000 + 150e0 * size_sqft + 10000e0 * bedrooms - 1000e0 * age_years)"
)
_IN_DOMAIN_CONDITION = """coalesce(size_sqft BETWEEN 500 AND 3500 AND size_sqft % 50 = 0
                       AND bedrooms BETWEEN 1 AND 5 AND age_years BETWEEN 0 AND 30, false)"""
_PRICE_TEXT_EXPR = "format('${:,.2f}', prediction_label) AS price_text"

HOUSE_PRICE_SCORING = f"""
    SELECT house_id, {_IN_DOMAIN_CONDITION} AS accepted, if(accepted, {_PREDICTION_EXPR}, NULL) AS prediction_label, {_PRICE_TEXT_EXPR}
    FROM houses"""

HOUSE_SCENARIO_GRID = f"""
    WITH sizes AS (SELECT unnest(range(500, 3501, 50))::INT AS size_sqft),
    layouts AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS bedrooms FROM sizes),
    grid AS (SELECT *, unnest(range(31))::INT AS age_years FROM layouts),
    counts AS (
        SELECT size_sqft, bedrooms, age_years, count(house_id) AS n_houses
        FROM grid LEFT JOIN houses USING (size_sqft, bedrooms, age_years) GROUP BY ALL)
    SELECT size_sqft, bedrooms, age_years, {_PREDICTION_EXPR} AS prediction_label, {_PRICE_TEXT_EXPR}, n_houses FROM counts"""

HOUSE_PRICE_ERRORS = f"""
    SELECT district, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
           avg(abs(miss) / sale_price) AS mape
    FROM (SELECT *, {_PREDICTION_EXPR} - sale_price AS miss FROM houses)
    WHERE {_IN_DOMAIN_CONDITION} AND isfinite(sale_price) AND sale_price > 0 GROUP BY district"""

PRICE_BAND_CONFUSION = f"""
    WITH banded AS (
        SELECT house_id, floor(sale_price)::BIGINT // 50000 * 50000 AS actual,
               {_PREDICTION_EXPR}::BIGINT // 50000 * 50000 AS predicted
        FROM houses WHERE {_IN_DOMAIN_CONDITION} AND sale_price > 0 AND sale_price < 1e15),
    classes AS (SELECT actual FROM banded UNION SELECT predicted FROM banded),
    grid AS (SELECT actual, unnest((SELECT list(actual) FROM classes)) AS predicted FROM classes),
    counts AS (
        SELECT actual, predicted, count(house_id) AS n
        FROM grid LEFT JOIN banded USING (actual, predicted) GROUP BY ALL)
    SELECT *, n / nullif(sum(n) OVER (PARTITION BY actual), 0) AS actual_share,
           n / nullif(sum(n) OVER (PARTITION BY predicted), 0) AS predicted_share
    FROM counts"""
