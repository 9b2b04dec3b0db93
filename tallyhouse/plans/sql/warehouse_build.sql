WITH tested AS (
    SELECT node, row_count, count(*) FILTER (NOT passed) AS failed
    FROM table_profiles LEFT JOIN data_test_report USING (node)
    GROUP BY ALL
), judged AS (
    SELECT *, node IN ('silver_budget_targets', 'gold_budget')
              AND (SELECT failed > 0 FROM tested WHERE node = 'budget_plan') AS is_skipped
    FROM tested
)
SELECT node,
       CASE WHEN is_skipped THEN 'skipped' WHEN failed > 0 THEN 'test_failed' ELSE 'ok' END
           AS status,
       if(is_skipped, NULL, row_count) AS row_count, if(is_skipped, NULL, failed) AS failed_tests
FROM judged
