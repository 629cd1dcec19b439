"""Reference SQL (DuckDB dialect) for the routing jobs, used to test them."""

# Source before the first '>>>', target after it up to any next '>>>'; untrimmed.
ROUTE_RULE_TABLE = r"""
SELECT rule_no,
       CASE WHEN strpos(rule, '>>>') > 0 THEN substr(rule, 1, strpos(rule, '>>>') - 1) END AS source_topic,
       CASE WHEN strpos(rule, '>>>') > 0
            THEN split_part(substr(rule, strpos(rule, '>>>') + 3), '>>>', 1) END AS target_topic
FROM route_rules
"""
