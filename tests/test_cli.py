"""Command-line entry points on small inputs written here (names are made up)."""

import json
import os

from tally.cli import main


def test_academic_ranking_command(spark, tmp_path, capsys):
    (tmp_path / "s.csv").write_text("1,Ana,Math\n2,Bo,Math\n", encoding="utf-8")
    (tmp_path / "c.csv").write_text("10,3,Math\n", encoding="utf-8")
    (tmp_path / "g.csv").write_text("1,10,90\n2,10,80\n", encoding="utf-8")
    out = str(tmp_path / "ranking")
    assert main(["academic-ranking", str(tmp_path / "s.csv"), str(tmp_path / "c.csv"),
                 str(tmp_path / "g.csv"), "--output", out, "--top", "1"], spark=spark) == 0
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("Math", 1, "Ana", 90.0, 1)]
    assert "Ana" in capsys.readouterr().out


def test_sales_reports_command(spark, tmp_path, capsys):
    folder = tmp_path / "cajas"
    folder.mkdir()
    doc = {"numero_caja": "4", "compras": [[{"nombre": "tea", "cantidad": "2", "precio_unitario": "5"}]]}
    (folder / "caja4.json").write_text(json.dumps(doc), encoding="utf-8")
    out = str(tmp_path / "reports")
    assert main(["sales-reports", str(folder), "--output", out], spark=spark) == 0
    assert sorted(os.listdir(out)) == ["_malformed_files", "metricas.csv", "total_cajas.csv", "total_productos.csv"]
    assert "caja_mas_ventas" in capsys.readouterr().out


def test_report_command(spark, sf001, capsys):
    assert main(["report", "register_totals", "--tables", sf001], spark=spark) == 0
    assert "register_id" in capsys.readouterr().out
    assert main(["report", "no_such_report", "--tables", sf001], spark=spark) == 2


def test_report_list_holds_reports_only():
    from tally.cli import available_reports
    names = available_reports()
    assert "sales_metrics" in names and "top_students_per_program" in names
    assert "table" not in names and "read_numbered_report" not in names


def test_readme_lists_every_report():
    from tally.cli import available_reports
    readme = open(os.path.join(os.path.dirname(os.path.dirname(__file__)), "README.md"), encoding="utf-8").read()
    listed = {line.split("`")[1] for line in readme.splitlines() if line.startswith("| `")}
    assert set(available_reports()) <= listed
