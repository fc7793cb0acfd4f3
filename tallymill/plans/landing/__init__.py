"""Validate and ingest landed text files, and quarantine their malformed lines.

This package operates on a DataFrame of lines (`file_name`, `line_no`, `line_text`), which
`tallymill.sources.text_files.read_lines` builds from a folder of files. Lines are validated
individually and never grouped by file, so one huge file costs no more than many small ones.
"""
