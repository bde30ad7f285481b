"""SQL statements (DuckDB dialect) stating what each report returns, keyed by report name.

The statements read tables named students, courses, grades and register_files. Approximate
reports have no single exact answer and no entry here. Streams and merges, once every
row is processed, equal the batch answer, so they share its statement.
"""

from tally.plans import academic_sql as a
from tally.plans import sales_sql as s


def report_statements() -> dict[str, str]:
    return {
        "scan_students_csv": a.STUDENTS_AS_READ,
        "scan_courses_csv": a.COURSES_AS_READ,
        "scan_grades_csv": a.GRADES_AS_READ,
        "join_grades_courses": a.GRADES_WITH_COURSES,
        "join_transcript": a.TRANSCRIPT,
        "grade_points": a.GRADE_POINTS,
        "student_totals": a.STUDENT_TOTALS,
        "weighted_average": a.WEIGHTED_AVERAGES,
        "top_students_per_program": a.TOP_TWO_PER_PROGRAM,
        "best_student_per_program": a.BEST_PER_PROGRAM,
        "student_leaderboard": a.LEADERBOARD_TOP_20,
        "student_rank_all": a.RANK_ALL,
        "program_average_percentiles": a.AVERAGE_QUARTILE_POSITIONS,
        "unmatched_grades": a.UNMATCHED_GRADES,
        "duplicate_student_ids": a.DUPLICATE_STUDENT_IDS,
        "retaken_courses": a.RETAKEN_COURSES,
        "course_grade_stats": a.COURSE_GRADE_STATS,
        "grade_histogram": a.GRADE_HISTOGRAM,
        "program_summary": a.PROGRAM_SUMMARY,
        "program_name_variants": a.PROGRAM_NAME_VARIANTS,
        "cross_program_credits": a.CROSS_PROGRAM_CREDITS,
        "academic_ranking_job": a.TOP_TWO_PER_PROGRAM,
        "transcript_table_job": a.TRANSCRIPT,
        "scan_register_json": s.DOCUMENT_SIZES,
        "malformed_register_files": s.MALFORMED_FILES,
        "explode_purchases": s.PURCHASES,
        "flatten_items": s.ITEMS,
        "line_totals": s.LINE_TOTALS,
        "invalid_register_items": s.INVALID_ITEMS,
        "purchase_totals": s.PURCHASE_TOTALS,
        "basket_size_histogram": s.BASKET_SIZES,
        "union_register_batches": s.BATCHES_APRIL_OVERLAP,
        "register_count": s.REGISTER_COUNT,
        "product_units": s.PRODUCT_UNITS,
        "product_revenue": s.PRODUCT_REVENUE,
        "register_totals": s.REGISTER_TOTALS,
        "top_register": s.TOP_REGISTER,
        "bottom_register": s.BOTTOM_REGISTER,
        "top_product_by_units": s.TOP_PRODUCT_BY_UNITS,
        "top_product_by_revenue": s.TOP_PRODUCT_BY_REVENUE,
        "register_percentiles": s.REGISTER_QUARTILE_POSITIONS,
        "sales_metrics": s.HEADLINE_METRICS,
        "export_csv": s.PRODUCT_UNITS,
        "export_single_csv": s.REGISTER_REPORT_LINES,
        "product_leaderboard": s.PRODUCT_LEADERBOARD_TOP_10,
        "register_product_totals": s.REGISTER_PRODUCT_TOTALS,
        "top_products_per_register": s.TOP_THREE_PRODUCTS_PER_REGISTER,
        "daily_register_sales": s.DAILY_REGISTER_SALES,
        "late_register_files": s.LATE_FILES,
        "product_name_variants": s.PRODUCT_NAME_VARIANTS,
        "register_sales_job": s.HEADLINE_METRICS,
        "register_files_ingest": s.ITEMS,
        "strict_register_load_job": s.HOURLY_LOADS,
        "register_sales_stream": s.REGISTER_TOTALS,
        "product_totals_stream": s.PRODUCT_TOTALS,
        "sales_metrics_stream": s.HEADLINE_METRICS,
        "top_students_stream": a.TOP_TWO_PER_PROGRAM,
        "student_totals_merge": a.WEIGHTED_AVERAGES,
        "register_files_latest": s.LATEST_DELIVERIES,
        "register_basket_stats": s.REGISTER_BASKET_STATS,
        "product_price_points": s.PRODUCT_PRICE_POINTS,
        "redelivered_files": s.REDELIVERED_FILES,
        "average_bands": a.AVERAGE_BANDS_OF_TEN,
        "cross_listed_courses": a.CROSS_LISTED_COURSES,
        "register_arrival_delays": s.REGISTER_ARRIVAL_DELAYS,
        "products_bought_together": s.PRODUCTS_BOUGHT_TOGETHER,
        "product_master_job": s.PRODUCT_MASTER,
        "price_history_job": s.PRICE_HISTORY,
        "refund_audit_job": s.REFUND_AUDIT,
        "ranking_correction_job": a.RANKING_CORRECTION,
        "course_recommendation_job": a.COURSE_RECOMMENDATIONS,
        "grade_statistics_release_job": a.GRADE_STATISTICS_OF_FIVE,
    }
