"""Convert requests to spans using per-service route and resource attribute tables.

A template's *shape* records which of its segments are parameters. A service has few shapes regardless of its route
count, so each path is masked once per shape of the same length and then matched to templates with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, isnull, size

from tablewright.operators.joins import join_summary
from tablewright.operators.ordering import top_n
from tablewright.operators.spans import INTEGER_PATTERN, VALID_DURATION_EXPR
from tablewright.workspace import materialize_as_table

ROUTE_SCHEMA = "service_name STRING, http_method STRING, template STRING, integer_params ARRAY<STRING>"
RESOURCE_SCHEMA = "service_name STRING, name STRING, value STRING"

# Parameters match only non-empty segments. Literals are prefixed with '=' so they cannot collide with the '*' wildcard.
_MASKED_PATH_EXPR = "array_join(zip_with(_segments, _shape, (text, free) -> IF(free AND text <> '', '*', '=' || text)), '/')"


class RouteTable:
    """Route and resource attribute lookups for a set of services, materialized once and reused across batches.

    ``routes`` follows ``ROUTE_SCHEMA``, with one row per template and HTTP method. A segment consisting of a name in
    braces, as in ``/items/{item_id}/{view}``, is a parameter; those listed in ``integer_params`` must be integers.
    ``resources`` follows ``RESOURCE_SCHEMA``. Duplicate rows are ignored, and if an attribute has conflicting values
    the maximum is used.
    """

    def __init__(self, routes: DataFrame, resources: DataFrame):
        handlers = expr(
            "collect_set(struct(http_method AS method, integer_params)) AS handlers"
        )
        templates = (
            routes.dropna(subset="template")
            .groupBy("service_name", "template")
            .agg(handlers)
        )
        parsed = templates.selectExpr(
            "*",
            "split(template, '/') AS _segments",
            r"transform(_segments, text -> regexp_extract(text, r'\A\{([^{}]+)\}\z')) AS names",
            "transform(names, name -> name <> '') AS _shape",
        )
        route_expr = "struct(template, names, _shape AS shape, handlers) AS _route"
        self._templates = materialize_as_table(
            parsed.selectExpr(
                "service_name", f"{_MASKED_PATH_EXPR} AS _masked", route_expr
            )
        )
        by_length = self._templates.groupBy(
            "service_name", size("_route.shape").alias("_length")
        )
        self._shapes = materialize_as_table(
            by_length.agg(collect_set("_route.shape").alias("_shapes"))
        )
        by_attribute = resources.dropna(subset=["name", "value"]).groupBy(
            "service_name", "name"
        )
        resource_map = expr(
            "map_from_entries(sort_array(collect_list(struct(name, value)))) AS resource"
        )
        by_service = by_attribute.agg(F.max("value").alias("value")).groupBy(
            "service_name"
        )
        self._resources = materialize_as_table(by_service.agg(resource_map))

    def to_spans(self, requests: DataFrame) -> DataFrame:
        """Return one row per ``request_id``, with ``route, status, params, item_id, resource, timed_ms`` added.

        Among matching templates, those that support the request's method take precedence, then literals over
        parameters from left to right. The status is 404 if no template matches, 405 if the method is unsupported,
        422 for an invalid integer parameter, and 200 otherwise. ``params`` lists ``name, value`` pairs in path order,
        and ``item_id`` is the integer value of the parameter with that name. Unknown services have no routes and an
        empty resource map.
        """
        precedence = [
            isnull("_route"),
            isnull("_handler"),
            "_route.shape",
            "_route.template",
        ]
        best_matches = top_n(self._candidates(requests), ["request_id"], precedence, 1)
        pairs_expr = "zip_with(_route.names, split(url_path, '/'), (name, value) -> struct(name AS name, value AS value))"
        is_invalid_expr = f"array_contains(_handler.integer_params, p.name) AND NOT p.value RLIKE {INTEGER_PATTERN}"
        spans = best_matches.selectExpr(
            "*", f"coalesce(filter({pairs_expr}, p -> p.name <> ''), array()) AS params"
        ).selectExpr(
            *requests.columns,
            "_route.template AS route",
            f"""CASE WHEN _route IS NULL THEN 404 WHEN _handler IS NULL THEN 405
                     WHEN exists(params, p -> {is_invalid_expr}) THEN 422 ELSE 200 END AS status""",
            "params",
            "IF(status = 200, try_cast(get(filter(params, p -> p.name = 'item_id'), 0).value AS BIGINT), NULL) item_id",
            VALID_DURATION_EXPR,
        )
        enriched = join_summary(spans, self._resources, ["service_name"])
        return enriched.selectExpr(
            *spans.columns, "coalesce(resource, map()) AS resource"
        )

    def _candidates(self, requests: DataFrame) -> DataFrame:
        """Join each request to every matching ``_route`` and its ``_handler``. Unmatched requests are kept."""
        segmented = requests.selectExpr(
            "*", "split(url_path, '/') AS _segments", "size(_segments) AS _length"
        )
        with_shapes = join_summary(segmented, self._shapes, ["service_name", "_length"])
        exploded = with_shapes.selectExpr(
            "*", "posexplode_outer(_shapes) AS (_try, _shape)"
        )
        masked = exploded.selectExpr(
            *requests.columns, "_try", f"{_MASKED_PATH_EXPR} AS _masked"
        )
        joined = join_summary(masked, self._templates, ["service_name", "_masked"])
        handler_expr = "get(filter(_route.handlers, handler -> handler.method = http_method), 0) AS _handler"
        route_expr = "IF(_route IS NULL, NULL, struct(_route.template, _route.names, _route.shape)) AS _route"
        return joined.filter("_route IS NOT NULL OR coalesce(_try, 0) = 0").selectExpr(
            *requests.columns, handler_expr, route_expr
        )
