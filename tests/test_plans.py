"""Physical plan properties the reports rely on at scale."""

from tally import reports
from tally.plans import academic, sales


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_n_limits_groups_before_the_shuffle(spark, sf001):
    p = optimized(reports.top_students_per_program(spark, sf001))
    assert "WindowGroupLimit" in p


def test_single_winners_use_a_distributed_top_k(spark, sf001):
    lines = sales.valued_lines(sales.documents(reports.table(spark, sf001, "register_files")))
    for df in (sales.top_register(sales.register_totals(lines)),
               sales.top_product(sales.product_totals(lines), "units")):
        assert "TakeOrderedAndProject" in plan(df)


def test_reports_run_without_python_rows(spark, sf001):
    for df in (reports.student_totals(spark, sf001), reports.line_totals(spark, sf001),
               reports.purchase_totals(spark, sf001), reports.register_totals(spark, sf001)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_each_body_is_parsed_once(spark, sf001):
    p = plan(reports.line_totals(spark, sf001))
    assert p.count("from_json(") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    # Superseded deliveries are chosen (and checkpointed) before this plan runs, so the only
    # scan of the landing log reads the id, the name for the data-file filter, and the body.
    p = plan(reports.register_totals(spark, sf001))
    assert p.count("FileScan parquet") == 1
    assert "ReadSchema: struct<file_id:bigint,file_name:string,body:string>" in p
    g = plan(reports.retaken_courses(spark, sf001))
    assert "struct<student_id:bigint,course_id:bigint,grade:int>" in g


def test_grades_are_combined_per_student_before_joining_students(spark, sf001):
    p = optimized(academic.student_totals(*[reports.table(spark, sf001, t)
                                            for t in ("grades", "courses", "students")]))
    join_at = p.find("Join Inner")
    assert join_at != -1 and p.find("Aggregate [student_id", join_at) != -1


def test_bodies_are_not_shuffled_to_drop_superseded_deliveries(spark, sf001):
    p = plan(reports.register_totals(spark, sf001))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p
    scan_to_first_exchange = p[p.find("FileScan parquet"):]
    assert "body" in scan_to_first_exchange.split("\n")[0]
    assert "SortMergeJoin" not in p
