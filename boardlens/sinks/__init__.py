"""Writers: JSON-lines records and single-file JSON reports."""
