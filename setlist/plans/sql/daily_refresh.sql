-- with: _first_landed_day, _upserted_tables, _quality_checks
select table_name, column_name, check_name, failures, failures = 0 as passed from checks
