"""Naive reference implementations of HTML parsing, workbook reading and model fitting, used to verify the jobs."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.made_up_files import address
from tests.support import read_input_rows

NUMBER_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
COLUMN_NUMBERS = {address("", col_no): col_no for col_no in range(1, 1000)}


@dataclass(eq=False)
class Node:
    tag: str
    parent: "Node | None" = None
    classes: tuple = ()
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def all(self, tag):
        return [
            node for node in self.walk() if isinstance(node, Node) and node.tag == tag
        ]

    def pieces(self):
        return [node for node in self.walk() if isinstance(node, str)]

    def upwards(self):
        return [self, *self.parent.upwards()] if self.parent else []


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Node("document")
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, self.open, tuple((dict(attrs).get("class") or "").split()))
        self.open.children.append(node)
        if tag not in ("br", "hr", "img", "meta", "link", "input"):
            self.open = node

    def handle_endtag(self, tag):
        self.open = next(
            (node.parent for node in self.open.upwards() if node.tag == tag), self.open
        )
        self.open.children.append(None)

    def handle_comment(self, data):
        self.open.children.append(None)

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            follows_text = self.open.children and isinstance(
                self.open.children[-1], str
            )
            self.open.children.append(
                (self.open.children.pop() if follows_text else "") + data
            )


def extract_table_rows(html, tag, classes, row_tag, cell_tag):
    """Return ``(table_idx, cells)`` for each row in the first matching child of ``<body>``, or None if none matches."""
    for container in TreeBuilder(html).root.all(tag):
        if container.parent.tag == "body" and set(classes) <= set(container.classes):
            tables = container.all("table")
            return [
                (
                    next(
                        (
                            tables.index(node)
                            for node in row.upwards()
                            if node in tables
                        ),
                        None,
                    ),
                    ["".join(cell.pieces()).strip() for cell in row.all(cell_tag)],
                )
                for row in container.all(row_tag)
            ]
    return None


@cache
def parsed_fetches(data_dir):
    """Return all fetches, oldest first, with ``n_tables``, ``headers``, ``rows``, ``width`` and ``outcome`` added."""
    fetches = sorted(
        read_input_rows(data_dir, "page_fetches"),
        key=lambda page: (page["snapshot_ts"], page["page_id"]),
    )
    for page in fetches:
        tables, status = TreeBuilder(page["html"]).root.all("table"), page["status"]
        headers = rows = None
        if page["page_kind"] == "ranking":
            page["located"] = extract_table_rows(
                page["html"], "div", ["row", "justify-content-center"], "tr", "td"
            )
            rows = page["located"] and [cells for _, cells in page["located"]]
        elif len(tables) > 2:
            headers, *rows = (
                ["".join(map(str.strip, cell.pieces())) for cell in cells]
                for cells in [
                    tables[2].all("th"),
                    *(row.all("td") for row in tables[2].all("tr")),
                ]
            )
        width = max(map(len, (rows or [])[1:]), default=None)
        if page["page_kind"] == "ranking":
            error_flags = {
                "fetch_failed": status is None or status >= 400,
                "no_container": rows is None,
            }
            error_flags["bad_width"] = width not in (None, 3)
        else:
            error_flags = {"fetch_failed": status != 200, "few_tables": rows is None}
            error_flags["bad_width"] = headers and (width or 0) > len(headers)
        outcome = next(
            (name for name, failed in error_flags.items() if failed), "usable"
        )
        page.update(
            n_tables=len(tables),
            headers=headers,
            rows=rows,
            width=width or 0,
            outcome=outcome,
        )
    return fetches


def read_workbook(content):
    """Parse XLSX bytes into ``{sheet: {(row, col): (value, type)}}``, or return None if they are missing or corrupt."""

    def find_elements(node, tag):
        return node.getElementsByTagNameNS("*", tag)

    def extract_text(node, tag):
        raw_text = "".join(
            child.data
            for element in find_elements(node, tag)
            for child in element.childNodes
        )
        return re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw_text
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        relationships = find_elements(
            minidom.parseString(archive.read("xl/_rels/workbook.xml.rels")),
            "Relationship",
        )
        parts = {
            rel.getAttribute("Id"): minidom.parseString(
                archive.read("xl/" + rel.getAttribute("Target").removeprefix("/xl/"))
            )
            for rel in relationships
        }
    except (zipfile.BadZipFile, ExpatError):
        return None
    shared_strings = [
        extract_text(item, "t")
        for part in parts.values()
        for item in find_elements(part, "si")
    ]
    sheets = {}
    for sheet in find_elements(
        minidom.parseString(archive.read("xl/workbook.xml")), "sheet"
    ):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(parts[sheet.getAttribute("r:id")], "c"):
            col_letters, row_digits = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            cell_type = cell.getAttribute("t") or "n"
            value = extract_text(cell, "v") + extract_text(cell, "t")
            if cell_type in ("s", "b"):
                value = (shared_strings if cell_type == "s" else ["false", "true"])[
                    int(value)
                ]
            if value:
                cells[int(row_digits), COLUMN_NUMBERS[col_letters]] = value, {
                    "n": "number",
                    "b": "boolean",
                }.get(cell_type, "string")
    return sheets


@cache
def opened_downloads(data_dir):
    """Return all downloads, oldest first, with ``book`` set to the parsed workbook or None."""
    files = sorted(
        read_input_rows(data_dir, "workbooks"),
        key=lambda file: (file["saved_ts"], file["file_id"]),
    )
    return [
        file
        | {"book": read_workbook(file["file_bytes"]) if file["status"] == 200 else None}
        for file in files
    ]


def sheet_records(cells):
    """Convert a sheet's cells to records, each a list of (field name, typed value) pairs."""
    last_row, last_col = (
        max((position[axis] for position in cells), default=0) for axis in (0, 1)
    )
    seen_names, columns = [], []
    for col_no in range(1, last_col + 1):
        name = cells.get((1, col_no), [f"Unnamed: {col_no - 1}"])[0]
        field_name = f"{name}.{seen_names.count(name)}" if name in seen_names else name
        seen_names.append(name)
        column = [cells.get((row_no, col_no)) for row_no in range(2, last_row + 1)]
        if all(NUMBER_PATTERN.fullmatch(value) for value, _ in filter(None, column)):
            convert = float
        else:
            convert = (
                "true".__eq__
                if all(cell_type == "boolean" for _, cell_type in filter(None, column))
                else str
            )
        columns.append([(field_name, cell and convert(cell[0])) for cell in column])
    return [list(record) for record in zip(*columns)]


def predict_pass_probability(weights, features):
    return 0.5 + 0.5 * np.tanh(
        (weights[0] + np.asarray(features, float) @ weights[1:]) / 2
    )


def logistic_objective(weights, features, labels):
    logit = weights[0] + features @ weights[1:]
    return (
        np.sum(np.logaddexp(0, logit) - labels * logit) + np.sum(weights[1:] ** 2) / 2
    )


def fit_logistic_regression(features, labels):
    """Fit the intercept and L2-regularized weights with damped Newton steps on the raw rows, and assert convergence."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([0.0, 1, 1, 1])
    weights = np.zeros(4)
    for _ in range(300):
        probs = predict_pass_probability(weights, features)
        gradient = design_matrix.T @ (probs - labels) + penalty @ weights
        weights -= 0.25 * np.linalg.solve(
            design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
            + penalty,
            gradient,
        )
    assert np.abs(gradient).max() < 1e-6
    return weights
