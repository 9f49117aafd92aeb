SELECT count(*) AS tables_processed,
       coalesce(sum(total_rules), 0)::BIGINT AS rules_executed,
       coalesce(sum(successful_rules), 0)::BIGINT AS rules_passed,
       coalesce(sum(failed_rules), 0)::BIGINT AS rules_failed
FROM $execution_summary
