"""DuckDB reference queries for ``student_scoring`` with the default model."""

from tablewright.plans.students_sql import WITH_LABELS

# The logit is scaled by 100 so that it stays an integer.
WITH_SCORES = f"""{WITH_LABELS},
    filled AS (
        SELECT student_id, school, recorded_ts, pass_fail, coalesce(attendance, 50)::BIGINT AS a,
               coalesce(assignment_scores, 50)::BIGINT AS b, coalesce(midterm_scores, 50)::BIGINT AS c,
               list_count([attendance, assignment_scores, midterm_scores]) = 3 AS complete
        FROM labelled),
    accepted AS (
        SELECT *, 14 * a + 8 * b + 8 * c - 2241 AS logit, 1 / (1 + exp(-logit / 100)) AS probability,
               (logit > 0)::INT AS prediction
        FROM filled WHERE least(a, b, c) >= 0 AND greatest(a, b, c) <= 100),
    judged AS (SELECT * FROM accepted WHERE complete)"""

STUDENT_WHAT_IF = f"""{WITH_SCORES}
    SELECT student_id,
           [k FOR k IN range(101 - a) IF logit + 14 * k > 0][1]::INT AS attendance_raise,
           [k FOR k IN range(101 - b) IF logit + 8 * k > 0][1]::INT AS assignment_raise,
           [k FOR k IN range(101 - c) IF logit + 8 * k > 0][1]::INT AS midterm_raise,
           CASE least(attendance_raise, assignment_raise, midterm_raise)
                WHEN attendance_raise THEN 'attendance' WHEN assignment_raise THEN 'assignment_scores'
                WHEN midterm_raise THEN 'midterm_scores' END AS best_feature
    FROM accepted WHERE prediction = 0"""

STUDENT_PREDICTIONS = f"{WITH_SCORES} SELECT student_id, school, pass_fail, probability, prediction FROM judged"

CONFUSION_MATRIX = f"""{WITH_SCORES},
    seen AS (SELECT list_distinct(list(pass_fail) || list(prediction)) AS classes FROM judged),
    cells AS (SELECT actual, unnest(classes) AS predicted FROM (SELECT unnest(classes) AS actual, * FROM seen))
    SELECT actual, predicted, count(student_id) AS n
    FROM cells LEFT JOIN judged ON pass_fail = actual AND prediction = predicted GROUP BY ALL"""

ACCURACY_BY_SCHOOL = f"""{WITH_SCORES}
    SELECT if(grouping(school) = 1, 'all', 'school') AS scope, school, count(*) AS n,
           count(*) FILTER (prediction = pass_fail) AS n_correct, avg((prediction = pass_fail)::INT) AS accuracy
    FROM judged GROUP BY ROLLUP (school)"""

DECISION_THRESHOLD_CURVE = f"""{WITH_SCORES},
    counts AS (
        SELECT range::INT AS cutoff_percent,
               count(*) FILTER (pass_fail = 1) AS tp, count(*) FILTER (pass_fail = 0) AS fp
        FROM range(1, 100) LEFT JOIN judged ON probability > range / 100 GROUP BY range),
    cells AS (
        SELECT *, (SELECT count(*) FROM judged WHERE pass_fail = 1) - tp AS fn,
               (SELECT count(*) FROM judged WHERE pass_fail = 0) - fp AS tn
        FROM counts)
    SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
           tp / nullif(tp + fp, 0) AS pass_precision, tp / nullif(tp + fn, 0) AS pass_recall
    FROM cells"""
