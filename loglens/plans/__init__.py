"""End-to-end jobs and reports that read a folder of tables."""
