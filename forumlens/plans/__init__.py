"""Jobs: functions of (spark, tables_dir) that read the tables, run the operators and return or write results."""
