"""DuckDB reference SQL for the ``input_checks`` plans."""

VALIDATE_DOMAIN = """
    WITH inputs AS (
        SELECT 'houses' AS source, house_id AS row_id, unnest(['size_sqft', 'bedrooms', 'age_years']) AS feature,
               unnest([size_sqft, bedrooms, age_years]) AS given_value,
               unnest([500, 1, 0]) AS lowest, unnest([3500, 5, 30]) AS highest
        FROM houses
        UNION ALL
        SELECT 'students', student_id, unnest(['attendance', 'assignment_scores', 'midterm_scores']),
               unnest([attendance, assignment_scores, midterm_scores]), 0, 100
        FROM students)
    SELECT source, row_id, feature, given_value,
           CASE WHEN given_value IS NULL AND source = 'houses' THEN 'missing'
                WHEN given_value NOT BETWEEN lowest AND highest THEN if(feature = 'bedrooms', 'list', 'range')
                WHEN feature = 'size_sqft' AND given_value % 50 <> 0 THEN 'step' END AS violation
    FROM inputs WHERE violation IS NOT NULL"""
