"""Transform raw records into the clean table, with data quality reports and validation checks."""
