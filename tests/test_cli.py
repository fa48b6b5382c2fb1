"""The command line lists reports and writes one as Parquet."""

from __future__ import annotations

from canvaslake.__main__ import main
from tests.conftest import sf_dir


def test_cli_lists_and_writes_a_report(spark, tmp_dir, capsys):
    assert main(["reports"]) == 0
    names = capsys.readouterr().out.split()
    assert "final_canvas" in names and "fact_table" in names
    out = f"{tmp_dir}/summary"
    assert main(["report", "edition_summary", sf_dir("sf0.001"), out]) == 0
    assert sorted(r.edition for r in spark.read.parquet(out).collect()) == ["2017", "2022"]
