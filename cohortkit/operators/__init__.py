"""Table operators: cleaning, missing values, profiling, aggregates, chart tables and integrity reports."""
