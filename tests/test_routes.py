"""Test route tables against a brute-force search over all templates, using synthetic services and requests."""

import random
import re
from datetime import datetime

from tablewright.operators.routes import RESOURCE_SCHEMA, ROUTE_SCHEMA, RouteTable
from tablewright.operators.spans import ROUTES, SPAN_COLUMNS
from tablewright.plans import web_requests_sql
from tablewright.plans.web_requests import service_route_spans
from tablewright.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    read_stored_rows,
    write_table,
)

BASE_TS = datetime(2025, 1, 1)


def build_route_table(spark, routes, resources=()):
    return RouteTable(
        spark.createDataFrame(routes, ROUTE_SCHEMA),
        spark.createDataFrame(resources, RESOURCE_SCHEMA),
    )


def match_route_brute_force(routes, service, method, path):
    candidates = []
    for route_service, route_method, template, int_params in routes:
        pairs = list(zip(template.split("/"), path.split("/")))
        param_mask = [
            bool(re.fullmatch(r"\{[^{}]+\}", segment)) for segment, _ in pairs
        ]
        is_match = all(
            value != "" if is_param else value == segment
            for is_param, (segment, value) in zip(param_mask, pairs)
        )
        if (
            route_service == service
            and template.count("/") == path.count("/")
            and is_match
        ):
            params = [
                (segment[1:-1], value)
                for is_param, (segment, value) in zip(param_mask, pairs)
                if is_param
            ]
            candidates.append(
                (
                    (route_method != method, param_mask, template),
                    params,
                    int_params or [],
                )
            )
    if not candidates:
        return None, 404, []
    (method_mismatch, _, template), params, int_params = min(
        candidates, key=lambda candidate: candidate[0]
    )
    has_invalid_param = any(
        name in int_params and not re.fullmatch("[+-]?[0-9]+", value)
        for name, value in params
    )
    return (
        template,
        405 if method_mismatch else 422 if has_invalid_param else 200,
        list(map("=".join, params)),
    )


def test_spans_match_brute_force_search(spark, tmp_path, out):
    rng = random.Random(1)

    def generate_path(segments):
        return "/" + "/".join(rng.choices(segments, k=rng.randint(1, 3)))

    template_segments = ["a", "b", "", "*", "7", "{id}", "{id}", "{name}"]
    endpoints = {
        (
            rng.choice("xy"),
            rng.choice(["GET", "POST"]),
            generate_path(template_segments),
        )
        for _ in range(90)
    }
    routes = [
        (*route, rng.choice([["id"], ["id", "name"], None]))
        for route in sorted(endpoints)
    ]
    path_segments = [
        "a",
        "A",
        "b",
        "",
        "*",
        "=a",
        "7",
        "-07",
        "7\n",
        "٧",
        "{id}",
        "%61",
    ]
    requests = [
        (
            rng.choice("xxyyz"),
            rng.choice(["GET", "POST", "get"]),
            generate_path(path_segments),
        )
        for _ in range(3000)
    ]
    rows = [
        (idx, idx - 1, BASE_TS, service, "a:1", *method_and_path, 1.5)
        for idx, (service, *method_and_path) in enumerate(requests)
    ]
    resources = [
        ("x", "zone", "north"),
        ("x", "service.name", "shop"),
        ("x", "service", "old"),
        ("x", "service", "x"),
    ]
    attributes_by_service = {"x": ["service=x", "service.name=shop", "zone=north"]}

    table = build_route_table(spark, routes * 2, resources * 2)
    spans_df = service_route_spans(
        spark, write_table(tmp_path, "http_requests", rows + rows[:500]), table, out=out
    )
    expected = [
        (
            idx,
            request[0],
            *match_route_brute_force(routes, *request),
            attributes_by_service.get(request[0], []),
        )
        for idx, request in enumerate(requests)
    ]
    assert_same_rows(spans_df, expected)
    assert {span[3] for span in expected} == {200, 404, 405, 422} and max(
        len(span[4]) for span in expected
    ) > 1
    assert (7, 6, BASE_TS, 1.5) in read_stored_rows(
        out, "spans", "request_id", "parent_request_id", "ts", "duration_ms"
    )


def test_table_of_default_routes_matches_reference_sql(spark, data_dir):
    requests_df = read_table(spark, data_dir, "http_requests")
    services = [
        name for (name,) in requests_df.select("service_name").distinct().collect()
    ]
    table = build_route_table(
        spark,
        [(name, "GET", route, ["item_id"]) for name in services for route in ROUTES],
    )
    assert_matches_sql(
        table.to_spans(requests_df).select(*SPAN_COLUMNS),
        data_dir,
        web_requests_sql.REQUEST_SPANS,
    )


def test_large_route_table_uses_equi_joins(spark):
    routes = [
        ("s", "GET", f"/items/{name}", ["item_id"])
        for name in [*range(10_000), "{item_id}"]
    ]
    requests_df = (
        spark.range(200_000)
        .selectExpr(
            "id AS request_id",
            "left('s' || id, 1) AS service_name",
            "'GET' AS http_method",
            "'/items/' || id AS url_path",
        )
        .selectExpr("*", "1d AS duration_ms")
    )
    spans_df = build_route_table(spark, routes).to_spans(requests_df)
    totals_df = spans_df.selectExpr(
        "count_if(route = url_path)", "count_if(item_id = request_id)"
    )
    plan = get_final_plan(totals_df)
    assert totals_df.collect() == [(10_000, 190_000)]
    assert not re.search("Cartesian|NestedLoop|SortMergeJoin|Python", plan)
