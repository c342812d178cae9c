"""Small synthetic input tables covering edge cases: ties, duplicates, nulls and adversarial values."""

import random
from datetime import datetime, timedelta

from tests.made_up_files import (
    MONTH_NAMES,
    build_data_sheet,
    build_front_page,
    build_html_table,
    build_ranking_page,
    unzip_parts,
    workbook,
    zip_parts,
)

NAN, INF = float("nan"), float("inf")
EDGE_CASE_NAMES = [
    "plain",
    "Plain",
    "../up",
    "a/b",
    "",
    "_hidden",
    "50% {x}*",
    "blå 岚",
    "n" * 300,
]
MODELS = [f"Model {n}" for n in range(24)] + [
    "\ufffd",
    "\U0001f697",
    'say "hi"\\',
    "a/b",
    "model 1",
]
EDGE_CASE_TEXTS = [
    "7",
    "007",
    "+5",
    "-0",
    "4.0",
    "1e3",
    "1 234",
    "12\n",
    " 3",
    "9" * 19,
    "true",
    "x",
    "x.1",
    "",
    " pad ",
    "a&b<c>]]>",
    "line\r\nend\t",
    "bell\x07",
    "_x0041_",
    "[x]",
    "\U0001f697",
    "４２",
]

# DST starts on this day in the test session's time zone, so 02:30 does not exist.
DST_TRANSITION_TS = datetime(2024, 3, 31, 1, 50)


def generate_tables(seed):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    unique_generators = [pages, workbooks, deliveries, students, houses, order_lookups]
    duplicated_generators = [
        registrations,
        page_fetches,
        sheet_cells,
        ledger_entries,
        http_requests,
    ]
    duplicated_generators += [scrape_targets, scrape_payloads]
    tables = {
        generator.__name__: list(generator(rng))
        for generator in unique_generators + duplicated_generators
    }
    for generator in duplicated_generators:
        rows = tables[generator.__name__]
        rows += rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"site_list": list(site_list()) * 2}


def random_timestamp(rng):
    year, month = rng.choice([(2023, 12), (2024, 1), (2024, 3), (2024, 12), (2025, 1)])
    return datetime(year, month, rng.choice([1, 30, 31]), rng.choice([0, 2, 23]), 30)


def random_malformed_html(rng):
    fragments = [
        "<table>",
        "</table>",
        "<tr>",
        "</TR>",
        "<tr>",
        "<td>",
        "<TD class='a>b'>",
        "</td>",
        "<th>",
        "</th>",
        "<td/>",
        "<b>",
        "</b>",
        "</i>",
        "<br>",
        "</br>",
        "<li>",
        "</li>",
        "<a href=/x/>",
        "</a>",
        "<div>",
        "</div>",
        " one ",
        "two&nbsp;",
        "&amp;lt;",
        " 3 < 4 ",
        "&#229;\u3000",
        "<!-- <td>no</td> -->",
        "<script>'<tr><td>no'</script>",
        "<STYLE>td{}</STYLE>",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(80)))


def registrations(rng):
    for registration_id in range(1500):
        model = rng.choice(MODELS + [None, "", " \t", "\xa0Model 1\u3000", "Model 2\n"])
        ts = rng.choice([random_timestamp(rng)] * 20 + [None])
        market = rng.choice(EDGE_CASE_NAMES + EDGE_CASE_NAMES[:1] * 12)
        yield registration_id, market, model, rng.choice(
            [1, 1, 1, -1, 2**31 - 1, None]
        ), ts, random_timestamp(rng)
    june_ts = datetime(2024, 6, 1)
    yield -1, "plain", "Withdrawn", 1, june_ts, june_ts
    yield -2, "plain", "Withdrawn", -1, june_ts, datetime(2025, 1, 1)


def page_fetches(rng):
    def random_ranking_page():
        if rng.random() < 0.2:
            return build_ranking_page(
                [(pos, MODELS[pos], 50 - pos // 2) for pos in range(1, 21)]
            )
        counts = ["5", "17", "017", "0", "1&nbsp;204", "-", "9" * 17, "9" * 19]
        rows = []
        for pos in range(1, rng.choice([1, 4, 21, 24])):
            rank = rng.choice([pos, pos, f"0{pos}"])
            model = rng.choice(MODELS + ["", " <b>Model</b> 1 "])
            rows.append(
                [rank, model, rng.choice(counts), "wide"][
                    : rng.choice([3] * 60 + [0, 1, 2, 2, 4])
                ]
            )
        return build_ranking_page(rows)

    def random_front_page():
        headers = rng.choice(
            [
                [],
                ["Model", "Today"],
                ["Today", "Model"],
                ["Model", "", "Model", " A <b>b</b>"],
            ]
        )
        texts = ["1", "2.5", "", " a <i>b</i> ", "&lt;x&gt;", "_x0041_"]
        rows = [
            rng.choices(texts, k=rng.choice([0, 1, 2, 2, 2, 3]))
            for _ in range(rng.randrange(4))
        ]
        return build_front_page(headers, rows)

    container = '<body><div class="row justify-content-center">'
    for page_id in range(400):
        kind = rng.choice(["ranking"] * 5 + ["front"] * 4 + ["other"])
        site = rng.choice(EDGE_CASE_NAMES)
        invalid_pages = [
            None,
            "",
            container,
            container + random_malformed_html(rng),
            f"<body><main>{container[6:]}{build_html_table([], [[1]])}",
        ]
        html = rng.choice(
            [random_ranking_page() if kind == "ranking" else random_front_page()] * 20
            + invalid_pages
            + [container + random_malformed_html(rng)] * 3
        )
        status = rng.choice([200] * 20 + [None, 304, 400])
        yield page_id, site, kind, f"https://site.example/{kind}/{site}", random_timestamp(
            rng
        ), status, html


def pages(rng):
    for page_id in range(60):
        prefix = rng.choice(
            [
                "<body><nav>",
                "<BODY><nav></nav><nav>",
                "<body><p><nav>",
                "<body><br><nav>",
            ]
        )
        yield page_id, rng.choice(["https://site.example/", None]), rng.choice(
            [prefix + random_malformed_html(rng)] * 9 + [None]
        )


def workbooks(rng):
    values = [
        text for text in EDGE_CASE_TEXTS if text.isprintable() and "_x" not in text
    ] + [3, 2.5, True, False]
    for file_id in range(40):
        sheets = {
            "Top20": {
                (row, col): rng.choice(values)
                for row in range(63, rng.choice([70, 87]))
                for col in (2, 3)
            },
            "Today": {
                (1, 1): "n",
                (1, 2): "n",
                (2, 1): "007",
                (4, 1): -2,
                (2, 2): True,
                (2, 4): rng.choice(["1e3", 0.1]),
            },
            "Data": build_data_sheet(
                rng.choice(
                    [MONTH_NAMES] * 4
                    + [MONTH_NAMES[::-1] * 2, ["january", "March ", "December"]]
                )
            ),
            "Å & <b>": {(1, 30): "only a header"},
            "Blank": {},
        }
        valid_file = workbook(
            {name: cells for name, cells in sheets.items() if rng.random() < 0.85},
            rng.choice(["", "x:"]),
        )
        corrupt_files = [
            None,
            b"",
            b"<html>",
            valid_file[:-30],
            zip_parts(unzip_parts(valid_file) | {"xl/worksheets/sheet2.xml": "<cut"}),
        ]
        status = rng.choice([200] * 12 + [None, 404])
        yield file_id, rng.choice(EDGE_CASE_NAMES[1:] + ["no pages"]), random_timestamp(
            rng
        ), status, rng.choice([valid_file] * 20 + corrupt_files)


def sheet_cells(rng):
    column_specs = [
        ("number", EDGE_CASE_TEXTS[:4]),
        ("string", EDGE_CASE_TEXTS[:6]),
        ("boolean", ["true", "false"]),
        (None, ["true"]),
    ]
    for workbook_name in EDGE_CASE_NAMES:
        headers = MONTH_NAMES[:3] + ["february", "March ", None]
        cells = {
            ("Data", 1, col_no): rng.choice(headers)
            for col_no in range(1, rng.randrange(9))
        }
        for sheet, rows, cols in [
            ("Data", range(2, 25), range(1, 10)),
            ("Top20", range(63, 87), range(1, 5)),
        ]:
            if rng.random() < 0.8:
                cells |= {
                    (sheet, rng.choice(rows), rng.choice(cols)): rng.choice(
                        EDGE_CASE_TEXTS + [None]
                    )
                    for _ in range(70)
                }
        for (sheet, row_no, col_no), value in cells.items():
            yield workbook_name, sheet, row_no, col_no, value, rng.choice(
                ["string", "number", "boolean", None]
            )
        for col_no in (2, 3, 4, 5, 26, 27, rng.choice([28, 703])):
            cell_type, values = rng.choice(column_specs)
            yield workbook_name, 'Å & "b"', 1, col_no, rng.choice(
                ["a", "a", 'q"\\', ""]
            ), "string"
            for row_no in rng.sample(range(2, 7), rng.randrange(4)):
                yield workbook_name, 'Å & "b"', row_no, col_no, rng.choice(
                    values
                ), cell_type
    yield "blank book", "Top20", 1, 1, None, None


def deliveries(rng):
    for delivery_id in range(300):
        path = rng.choice(
            [
                "out/top20.json",
                "top20.json",
                "a.json/top20.xlsx",
                "out/DATA.JSON",
                "out/..",
                "out/",
            ]
        )
        content = rng.choice([f"version {delivery_id}".encode()] * 8 + [b"", None])
        primary_statuses = rng.choice(
            [rng.choices([200, 200, 201, 500, None], k=rng.randrange(6))] * 9 + [None]
        )
        mirror_results = rng.choice(
            [rng.choices([True, False, None], k=rng.randrange(6))] * 9 + [None]
        )
        yield delivery_id, rng.choice(EDGE_CASE_NAMES), path, random_timestamp(
            rng
        ), content, primary_statuses, mirror_results


def students(rng):
    for i in range(-200, 600):
        boundary_values = [None, -1, 0, 49, 50, 69, 70, 101, 2**31 - 1]
        values = [
            rng.choice([rng.randrange(30, 101)] * 40 + boundary_values)
            for _ in range(3)
        ]
        yield i * 7, rng.choice(
            EDGE_CASE_NAMES + [None] + EDGE_CASE_NAMES[:1] * 5
        ), random_timestamp(rng), *values
    yield 2**63 - 1, "one student", DST_TRANSITION_TS, 70, 50, 50
    yield -(2**63), "two students", DST_TRANSITION_TS, 100, 100, 100
    yield 1, "two students", DST_TRANSITION_TS, 0, 0, 0


def houses(rng):
    for house_id in range(400):
        size = rng.choice(
            [rng.randrange(500, 3501, 500)] * 20 + [None, 525, 450, 3525, -(2**31)]
        )
        bedrooms = rng.choice([1, 2, 3, 4, 5] * 5 + [None, 0, 6])
        age = rng.choice([0, 10, 30] * 8 + [None, -1, 31])
        price = rng.choice(
            [abs(size or 0) * 100.0 + rng.randrange(90_000)] * 15
            + [None, 0.0, -5.0, NAN, INF]
        )
        yield house_id, rng.choice(EDGE_CASE_NAMES + [None]), size, bedrooms, age, price


def ledger_entries(rng):
    for entry_id in range(500):
        order = rng.choice(
            [str(rng.randrange(150))] * 12
            + ["42"] * 6
            + [None, "", " 7", "007", "SO-1", " "]
        )
        invoice = rng.choice([f"F{rng.randrange(4)}"] * 4 + [None, ""])
        ts = rng.choice([random_timestamp(rng)] * 3 + [None])
        company = rng.choice(["TF", "TF", "TF", "tf", "Q9"])
        unmatched = rng.choice([True, True, False, None])
        yield entry_id, company, order, invoice, unmatched, ts


def order_lookups(rng):
    json_values = ['"A1"', '""', '"7"', "7", "-7", "9" * 45, "7.0", "1e2", "1e999"]
    json_values += ["true", '"true"', "null", "[1]", '{"a":1}', r'"å\/\"s"']
    bodies = [
        f'[{{"invoiceNumber":{value}}},{{"invoiceNumber":"later"}}]'
        for value in json_values
    ] + [
        None,
        "",
        " ",
        "null",
        "7",
        '"[]"',
        "[]",
        " [ ] \n",
        "[{}]",
        "[null]",
        '[[{"invoiceNumber":"A"}]]',
        '{"invoiceNumber":"A"}',
        '[{"invoicenumber":"A","in":{"invoiceNumber":"B"}}]',
        r'["{\"invoiceNumber\":\"A\"}"]',
        '[{"invoiceNumber":"A"}',
        '[{"invoiceNumber":"A"}] x',
        '[{"invoiceNumber":"A"}]]',
        '[{"invoiceNumber":"A"}],1',
        "[{'invoiceNumber':'A'}]",
        '[{"invoiceNumber":"A"},]',
        '[{"invoiceNumber":NaN}]',
        '[{"invoiceNumber":07}]',
        '[{"invoiceNumber":"tab\t"}]',
        '[{"invoiceNumber":"A"},3,{"invoiceNumber":"A"}]',
    ]
    for lookup_id in range(300):
        edge_case_keys = [None, "\u3000", "007", "so-1", "1' or 1 eq 1&x="]
        key = rng.choice(
            [str(rng.randrange(100, 200))] * 9 + ["\t42\xa0"] * 5 + edge_case_keys
        )
        edge_case_responses = [
            (299, None),
            (199, None),
            (300, None),
            (None, None),
            (200, ""),
            (None, "timeout"),
        ]
        status, error = rng.choice([(200, None)] * 15 + edge_case_responses)
        yield lookup_id, key, random_timestamp(rng), status, bodies[
            lookup_id % len(bodies)
        ], error


def http_requests(rng):
    paths = [
        "/",
        "/health",
        "/metrics",
        "/Health",
        "",
        "/items/",
        "/items/7/",
        "/items/{item_id}",
        "/health\n",
    ]
    paths += [
        f"/items/{item}"
        for item in (
            "7",
            "007",
            "+7",
            "-7",
            "7\n",
            " 7",
            "7.0",
            "７",
            2**63 - 1,
            2**63,
            -(2**63),
        )
    ]
    parent_ids = {request_id: request_id + 1 for request_id in range(70)} | {
        70: None,
        71: 71,
        72: 73,
        73: 74,
        74: 72,
        75: 72,
        76: -1,
    }
    for request_id in range(600):
        parent_id = parent_ids.get(
            request_id, rng.choice([None, 70, 70, 9999, rng.randrange(600)])
        )
        duration = rng.choice(
            [rng.randrange(3000) / 7] * 9 + [None, -1.0, 0.0, 5.0, 10_000.5, NAN, INF]
        )
        ts = DST_TRANSITION_TS + timedelta(
            seconds=rng.randrange(5000), microseconds=rng.choice([0, 999_999])
        )
        method = rng.choice(["GET"] * 6 + ["get", "POST"])
        service = rng.choice(EDGE_CASE_NAMES[:3])
        instance = rng.choice(["a:1", "b:1", None])
        yield request_id, parent_id, ts, service, instance, method, rng.choice(
            paths
        ), duration


def scrape_targets(rng):
    return [("a:1", "web"), ("a:1", 'odd "job"\\\n'), ("b:1", "web"), ("idle:1", "web")]


def scrape_payloads(rng):
    series = [
        "hits_total",
        "hits_total{}",
        'hits_total{a1="x",a="y"}',
        'hits_total{a="y",a1="x"}',
        'up{job="own",instance=""}',
        'up{job="x",exported_job="y"}',
        r'note{text="a,job=",Z="} 1 \"q\" \\ \n"}',
        "a:b",
    ]
    bucket_bounds = ["0.1", "1", "1.0", "+Inf", "+Inf", "NaN", "x"]
    route_labels = ['route="/",', 'route="",', 'xroute="/",', r'a="route=",route="\"",']
    malformed_lines = ["", "# c", " # c", "x 1\r", "x  1", "x 1 2", "x .5", "x inf"]
    malformed_lines += ['x{a="1",a="2"} 1', 'x{a="1",} 1', r'x{a="\t"} 1', "1x 1"]
    for scrape_id in range(250):
        buckets = [
            f'app_request_seconds_bucket{{{rng.choice(route_labels)}le="{bound}"}}'
            for bound in bucket_bounds
        ]
        values = [rng.randrange(50)] * 6 + [
            rng.randrange(50),
            "NaN",
            "+Inf",
            "-Inf",
            "-1.5e-7",
            "+3",
            "1e22",
        ]
        lines = [
            f"{name} {rng.choice(values)}"
            for name in rng.choices(series + buckets, k=8)
        ] + rng.sample(malformed_lines, 2)
        body = rng.choice(
            ["\n".join(rng.sample(lines, len(lines))) + "\n"] * 4 + [None] * 4 + [""]
        )
        ts = DST_TRANSITION_TS + timedelta(
            minutes=rng.choice([0, 1, 2, 9, 10, 40, 200]),
            seconds=rng.choice([0, 0.75, 59.25]),
        )
        yield scrape_id, rng.choice(["a:1", "a:1", "b:1", "A:1"]), ts, body


def site_list():
    for i in range(90):
        front_page_urls = [
            None,
            "no address",
            "http://[::1]:80/",
            f"https://user:a@b@Site{i % 2}.example:8443?{i}",
        ]
        yield f"s{i}", "https://one.example/top", front_page_urls[
            i % 4
        ], f"https://store.example/{i}#x"
