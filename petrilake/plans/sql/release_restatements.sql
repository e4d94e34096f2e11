WITH earlier AS (${headline_figures}),
updated AS (${updated_landing}),
later AS (
    WITH landing_lines AS (SELECT * FROM updated) SELECT * FROM (${headline_figures})
)
SELECT report_year, raw_infection_type, measure,
    earlier.figure AS earlier, later.figure AS later,
    round(
        if(ends_with(measure, '_rows'), coalesce(later.figure, 0) - coalesce(earlier.figure, 0),
            later.figure - earlier.figure), 4
    ) AS change
FROM earlier FULL JOIN later USING (report_year, raw_infection_type, measure)
