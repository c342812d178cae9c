"""Builders for synthetic web pages and workbooks. They share no code with the library's readers and writers."""

import calendar
import io
import itertools
import zipfile
from xml.sax.saxutils import escape, quoteattr

MONTH_NAMES = list(calendar.month_name)[1:]
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"


def build_html_table(headers, rows):
    header_html = "".join(f"<th>{header}</th>" for header in headers)
    body_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table><tr>{header_html}</tr>{body_html}</table>"


def build_ranking_page(month_rows):
    """Build a ranking page with three full filler tables followed by the monthly table."""
    filler = [(pos, f"Filler {pos}", 100 - pos) for pos in range(1, 21)]
    tables = "".join(
        build_html_table(["#", "Model", "Count"], rows)
        for rows in (filler, filler, filler, month_rows)
    )
    return f'<html><body><div class="justify-content-center wide row">{tables}</div></body></html>'


def build_front_page(headers, rows):
    return f"<body>{build_html_table([], [])}{build_html_table(['x'], [[1]])}{build_html_table(headers, rows)}</body>"


def address(row_no, col_no):
    letters = ""
    while col_no:
        col_no, remainder = divmod(col_no - 1, 26)
        letters = chr(65 + remainder) + letters
    return f"{letters}{row_no}"


def build_data_sheet(months=MONTH_NAMES):
    """Build a sheet with month headers in every second column from B and existing entries at each month's top and bottom."""
    cells = {}
    for i, month in enumerate(months):
        col_no = 2 + 2 * i
        cells |= {
            (1, col_no): month,
            (3, col_no): "Old",
            (3, col_no + 1): i,
            (22, col_no): "Last",
        }
        cells[23, col_no + 1] = (
            f"SUM({address(3, col_no + 1)}:{address(22, col_no + 1)})",
            i,
        )
    return cells


def workbook(sheets, prefix=""):
    """Build an xlsx file from ``{sheet: {(row, col): value}}`` with shared strings, styles and merged cells.

    A tuple value is a formula and its cached result. ``prefix`` is an optional namespace prefix for tags, such as ``x:``.
    """
    shared_strings = []

    def build_cell(position, value):
        open_tag = f'<c r="{address(*position)}" s="1"'
        if isinstance(value, tuple):
            return f"{open_tag}><f>{value[0]}</f><v>{value[1]}</v></c>"
        if isinstance(value, bool):
            return f'{open_tag} t="b"><v>{int(value)}</v></c>'
        if isinstance(value, str):
            shared_strings.append(
                f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
            )
            return f'{open_tag} t="s"><v>{len(shared_strings) - 1}</v></c>'
        return f"{open_tag}><v>{value}</v></c>"

    def build_document(tag, content):
        text = f'<{tag} xmlns{":" * bool(prefix)}{prefix[:-1]}="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{content}</{tag}>'
        return text.replace("<", f"<{prefix}").replace(f"<{prefix}/", f"</{prefix}")

    def build_relationships(rels):
        entries = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(rels)
        )
        return f'<Relationships xmlns="{PACKAGE_NS}/relationships">{"".join(entries)}</Relationships>'

    parts, workbook_rels = {}, []
    for i, cells in enumerate(sheets.values()):
        rows = "".join(
            f'<row r="{row_no}">{"".join(build_cell(position, cells[position]) for position in positions)}</row>'
            for row_no, positions in itertools.groupby(
                sorted(cells), lambda position: position[0]
            )
        )
        part_name = f"xl/worksheets/sheet{len(sheets) + 1 - i}.xml"
        parts[part_name] = build_document(
            "worksheet",
            f'<sheetData>{rows}</sheetData><mergeCells><mergeCell ref="B1:C1"/></mergeCells>',
        )
        workbook_rels.append(("worksheet", f"/{part_name}"))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    workbook_rels += [
        ("sharedStrings", "strings.xml"),
        ("styles", "styles.xml"),
        ("calcChain", "calcChain.xml"),
    ]
    parts |= {
        "[Content_Types].xml": f'<Types xmlns="{PACKAGE_NS}/content-types"/>',
        "_rels/.rels": build_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": build_document(
            "workbook", f'<sheets>{sheets_xml}</sheets><calcPr calcId="1"/>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(workbook_rels),
        "xl/strings.xml": build_document("sst", "".join(shared_strings)),
        "xl/styles.xml": build_document("styleSheet", "<cellXfs><xf/><xf/></cellXfs>"),
        "xl/calcChain.xml": build_document("calcChain", '<c r="C23" i="1"/>'),
    }
    return zip_parts(parts)


def zip_parts(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def unzip_parts(content):
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        return {name: package.read(name) for name in package.namelist()}
