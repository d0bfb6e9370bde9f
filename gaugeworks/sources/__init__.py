"""Admission checks and readers for uploaded files: CSV, data-logger text and workbooks."""
