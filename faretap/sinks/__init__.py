"""Report writers: CSV files, stored tables with audit columns, day layout."""
