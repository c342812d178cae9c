"""DuckDB reference queries for the non-random results of ``students``."""

WITH_LABELS = """
    WITH labelled AS (
        SELECT *, if(attendance >= 70 AND assignment_scores >= 50 AND midterm_scores >= 50, 1, 0) AS pass_fail
        FROM students)"""

_COLUMN_NAMES_EXPR = "unnest(['attendance', 'assignment_scores', 'midterm_scores', 'pass_fail']) AS column_name"

_WITH_VALUES = f"""{WITH_LABELS},
    stacked AS (
        SELECT {_COLUMN_NAMES_EXPR}, unnest([attendance, assignment_scores, midterm_scores, pass_fail]) AS value
        FROM labelled)"""

THRESHOLD_LABEL = f"""{WITH_LABELS}
    SELECT student_id, attendance, assignment_scores, midterm_scores, pass_fail FROM labelled"""

HEAD_ROWS = """
    SELECT row_number() OVER (ORDER BY student_id)::INT AS pos, * EXCLUDE (recorded_ts)
    FROM students QUALIFY pos <= 5"""

DESCRIBE_NUMERIC = f"""{_WITH_VALUES}
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
           min(value)::DOUBLE AS min_value, quantile_cont(value::DOUBLE, 0.25) AS q25,
           quantile_cont(value::DOUBLE, 0.5) AS q50, quantile_cont(value::DOUBLE, 0.75) AS q75,
           max(value)::DOUBLE AS max_value
    FROM (SELECT {_COLUMN_NAMES_EXPR}) LEFT JOIN stacked USING (column_name) GROUP BY column_name"""

VALUE_COUNTS = f"""{_WITH_VALUES}
    SELECT column_name, value, count(*) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS pos
    FROM stacked WHERE value IS NOT NULL GROUP BY column_name, value"""

TABLE_SHAPE = """
    WITH sizes AS (
        SELECT unnest(['train', 'test']) AS split,
               unnest([count(*) - (count(*) + 4) // 5, (count(*) + 4) // 5]) AS n_rows, 3 AS n_cols
        FROM students
        WHERE attendance BETWEEN 0 AND 100 AND assignment_scores BETWEEN 0 AND 100
              AND midterm_scores BETWEEN 0 AND 100)
    SELECT * FROM sizes WHERE n_rows > 0"""
