"""Incremental jobs: register files and grades that keep arriving, and batches merged by hand.
Each batch is reduced to small rows and stored as a partition of its own, so a batch that runs
again replaces itself; reading combines the partitions."""

from tally.streaming.grades_stream import run_top_students_stream, top_students_so_far
from tally.streaming.merges import merge_deliveries, merge_grade_batch, stored_latest_deliveries, stored_student_totals
from tally.streaming.register_stream import lines_so_far, malformed_so_far, run_register_sales_stream

__all__ = ["lines_so_far", "malformed_so_far", "merge_deliveries", "merge_grade_batch", "run_register_sales_stream",
           "run_top_students_stream", "stored_latest_deliveries", "stored_student_totals", "top_students_so_far"]
