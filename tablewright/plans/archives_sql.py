"""DuckDB reference queries for ``archives``."""

_NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"

_WITH_CELLS = """
    WITH cells AS (SELECT DISTINCT * FROM sheet_cells),
    filled AS (SELECT * FROM cells WHERE cell_value <> ''),
    top20 AS (SELECT * FROM cells WHERE sheet = 'Top20'),
    history AS (SELECT * FROM cells WHERE sheet = 'Data'),
    months AS (
        SELECT book, month_no::INT AS month_no, monthname(make_date(2000, month_no, 1)) AS month_name
        FROM (SELECT book, unnest(range(1, 13)) AS month_no FROM cells GROUP BY book)),
    located AS (
        SELECT m.*, min(col_no) AS month_col, count(col_no)::INT AS n_matches
        FROM months m LEFT JOIN history h ON h.book = m.book AND row_no = 1 AND cell_value = month_name
        GROUP BY ALL),
    month_list AS (
        SELECT p.book, pos::INT AS pos, m.cell_value AS model, s.cell_value AS sales_text
        FROM (SELECT book, unnest(range(1, 21)) AS pos FROM top20 GROUP BY book) p
        LEFT JOIN top20 m ON m.book = p.book AND m.row_no = pos + 64 AND m.col_no = 2
        LEFT JOIN top20 s ON s.book = p.book AND s.row_no = pos + 64 AND s.col_no = 3)"""

SHEET_TABLES = f"""{_WITH_CELLS},
    grid AS (
        SELECT book, sheet, max(row_no)::BIGINT - 1 AS n_records, unnest(range(1, max(col_no) + 1))::INT AS col_no
        FROM filled GROUP BY book, sheet),
    profiled AS (
        SELECT book, sheet, col_no, n_records,
               coalesce(max(cell_value) FILTER (row_no = 1), 'Unnamed: ' || (col_no - 1)) AS name,
               CASE WHEN bool_and(cell_value SIMILAR TO '[+-]?[0-9]{{1,18}}') FILTER (row_no > 1) THEN 'bigint'
                    WHEN bool_and(cell_value SIMILAR TO {_NUMBER_PATTERN}) FILTER (row_no > 1) THEN 'double'
                    WHEN bool_and(coalesce(cell_kind, '') = 'boolean') FILTER (row_no > 1) THEN 'boolean'
                    ELSE 'string' END AS field_type,
               n_records - count(*) FILTER (row_no > 1) AS n_nulls,
               list(try_cast(cell_value AS DOUBLE)) FILTER (row_no > 1) AS numbers
        FROM grid LEFT JOIN filled USING (book, sheet, col_no) GROUP BY book, sheet, col_no, n_records)
    SELECT book, sheet, col_no,
           concat(name, '.' || nullif(row_number() OVER (PARTITION BY book, sheet, name ORDER BY col_no) - 1, 0))
               AS field,
           field_type, n_records, n_nulls,
           if(field_type IN ('bigint', 'double'), list_min(numbers), NULL) AS min_number,
           if(field_type IN ('bigint', 'double'), list_max(numbers), NULL) AS max_number
    FROM profiled"""

TYPED_SHEET_CELLS = f"""
    WITH grid AS (SELECT *, unnest(range(2, n_records + 2)) AS row_no FROM ({SHEET_TABLES}))
    SELECT book, sheet, (row_no - 1)::INT AS record_no, col_no, field, field_type,
           if(field_type = 'bigint', cell_value, NULL)::BIGINT AS bigint_value,
           if(field_type = 'double', cell_value, NULL)::DOUBLE AS double_value,
           if(field_type = 'boolean' AND cell_value IN ('true', 'false'), cell_value = 'true', NULL) AS boolean_value,
           if(field_type = 'string', cell_value, NULL) AS string_value
    FROM grid LEFT JOIN (SELECT DISTINCT * FROM sheet_cells WHERE cell_value <> '') USING (book, sheet, row_no, col_no)
    """

SLICE_CELL_RANGE = f"{_WITH_CELLS} SELECT * FROM month_list"

LOCATE_PERIOD_COLUMN = f"{_WITH_CELLS} SELECT book, month_name, month_col AS col_no, n_matches FROM located"

OVERLAY_CELLS = f"""{_WITH_CELLS},
    writes AS (
        SELECT book, pos + 2 AS row_no, unnest([month_col, month_col + 1]) AS col_no,
               unnest([nullif(model, ''), nullif(sales_text, '')]) AS cell_value
        FROM month_list JOIN located USING (book) WHERE month_name = 'February' AND n_matches > 0)
    SELECT *, true AS written FROM writes
    UNION ALL
    SELECT book, row_no, col_no, cell_value, false
    FROM history ANTI JOIN writes USING (book, row_no, col_no) WHERE cell_value <> ''"""

EXPORT_WORKBOOKS = f"""{_WITH_CELLS},
    stored AS (
        SELECT * REPLACE (CASE WHEN cell_kind = 'number' AND cell_value SIMILAR TO {_NUMBER_PATTERN} THEN 'number'
                               WHEN cell_kind = 'boolean' AND cell_value IN ('true', 'false') THEN 'boolean'
                               ELSE 'string' END AS cell_kind)
        FROM filled)
    SELECT book, sheet, row_no, col_no, cell_kind, if(cell_kind = 'number', NULL, cell_value) AS text_value,
           if(cell_kind = 'number', try_cast(cell_value AS DOUBLE), NULL) AS number_value
    FROM stored"""

WORKBOOK_HISTORY_IMPORT = f"""{_WITH_CELLS}
    SELECT l.book, month_no, m.row_no - 2 AS pos, m.cell_value AS model, s.cell_value AS sales_text,
           if(s.cell_value SIMILAR TO '[0-9]{{1,18}}', try_cast(s.cell_value AS BIGINT), NULL) AS sales
    FROM located l
    JOIN history m ON m.book = l.book AND m.col_no = month_col AND m.row_no BETWEEN 3 AND 22
    LEFT JOIN history s ON s.book = l.book AND s.col_no = month_col + 1 AND s.row_no = m.row_no
    WHERE m.cell_value <> ''"""
