-- uses: sheet_lines, white_space
WITH grid AS (
    SELECT file_name, (line.n - 1)::INT AS line_no, (k - 1)::INT AS column_no,
           head.cells[1] = 'Period' AS by_period, line.cells[1] AS line_label,
           head.cells[k] AS column_label,
           trim(regexp_replace(line.cells[k], '[,$%]', '', 'g'), spaces) AS text
    FROM sheet_lines head JOIN sheet_lines line USING (feed, file_name),
         generate_series(2, len(head.cells)) AS positions(k), white_space
    WHERE feed = 'wide_report' AND head.n = 1 AND line.n > 1
), amounts AS (
    SELECT file_name, if(by_period, column_no, line_no) AS metric_no,
           if(by_period, line_no, column_no) AS period_no,
           if(by_period, column_label, line_label) AS metric,
           if(by_period, line_label, column_label) AS period, text::DOUBLE AS amount
    FROM grid WHERE regexp_full_match(text, '[+-]?(\d+(\.\d*)?|\.\d+)')
)
SELECT *, coalesce(100 * amount / nullif(arg_min(amount, period_no) OVER metric_rows, 0), amount)
              AS rebased
FROM amounts
WINDOW metric_rows AS (PARTITION BY file_name, metric_no)
