SELECT
    gate,
    count(*) AS checks_total,
    count(*) FILTER (passed) AS checks_passed,
    count(*) FILTER (NOT passed) AS checks_failed,
    string_agg(detail, '; ' ORDER BY check_no) FILTER (is_error) AS errors,
    string_agg(detail, '; ' ORDER BY check_no) FILTER (NOT passed AND severity = 'warn') AS warnings,
    checks_passed || '/' || checks_total || ' checks passed' AS summary,
    count(*) FILTER (is_error) || ' data quality check(s) failed:'
        || string_agg(chr(10) || '  - [' || check_type || '] ' || detail, '' ORDER BY check_no) FILTER (is_error)
        AS failure_message
FROM (SELECT *, NOT passed AND severity = 'error' AS is_error FROM {{gate_results}})
GROUP BY gate
