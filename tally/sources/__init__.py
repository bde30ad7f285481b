"""Readers for the registrar exports and the register landing log; CSV sinks for reports."""

from tally.sources.csv_files import (
    read_courses_csv, read_csv_report, read_grades_csv, read_students_csv,
    publish_single_csv, stage_single_csv, write_csv, write_single_csv,
)
from tally.sources.registers import (
    current_files, is_data_file, parse_documents, read_register_files, read_register_folder,
)

__all__ = [
    "read_courses_csv", "read_csv_report", "read_grades_csv", "read_students_csv",
    "publish_single_csv", "stage_single_csv", "write_csv", "write_single_csv",
    "current_files", "is_data_file", "parse_documents", "read_register_files", "read_register_folder",
]
