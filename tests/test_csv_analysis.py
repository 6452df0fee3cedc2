"""Folders of CSV exports analysed in one call.  The exports are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from liftframe.plans.csv_analysis import analyze_csv_folder
from liftframe.sources.csv_folder import kept_csv_lines, read_csv_lines
from liftframe.sources.snapshots import read_snapshot

PERIODS = ("7/1/25", "7/10/25"), ("7/11/25", "7/20/25")


def made_export(shift=0, header="Day,Notes,Control,Test"):
    lines = [f'7/{d}/25,"a, b",{100 + d * 7 % 5},{103 + d * 3 % 4 + shift * (d > 10)}' for d in range(1, 21)]
    return [header, *lines, "Grand Total,,1,2", ""]


def write_folder(folder, line_end, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes(line_end.join(lines).encode("utf-8-sig" if line_end != "\n" else "utf-8"))
    return str(folder)


def test_either_line_end_gives_the_same_results(spark, tmp_path):
    files = {
        "flat.csv": made_export(),
        "lift.csv": made_export(9),
        "arms.csv": made_export(header="Day,Notes,control_sales,Test"),
        "none.csv": made_export(header="Day,Notes,Other,Test"),
        "early.csv": [line.replace("/25,", "/24,") for line in made_export()],
    }
    found = {}
    for name, end in (("unix", "\n"), ("windows", "\r\n")):
        folder = write_folder(tmp_path / name, end, files)
        assert read_csv_lines(spark, folder).filter(F.col("line").rlike("[\r\ufeff]")).count() == 0
        table = analyze_csv_folder(spark, folder, str(tmp_path / f"{name}-results"), *PERIODS, control="Control_Sales")
        found[name] = sorted(map(tuple, table.collect()), key=str)
        assert sorted(map(tuple, read_snapshot(spark, str(tmp_path / f"{name}-results")).collect()), key=str) == found[name]
    assert found["unix"] == found["windows"] and len(found["unix"]) == 20
    rows = {(r[0], r[1]): r for r in found["unix"]}
    assert {r[0]: r[2:4] for r in found["unix"]} == {
        "flat.csv": ("ok", 1), "lift.csv": ("ok", 1), "arms.csv": ("ok", 1),
        "none.csv": ("missing column", None), "early.csv": ("empty pre-period", 1),
    }
    assert abs(rows["lift.csv", "did"][4] - rows["flat.csv", "did"][4] - 9) < 1e-9
    assert rows["lift.csv", "did"][10] and rows["none.csv", "did"][4:] == (*[None] * 6, False, None, None, None)


def test_strict_mode_fails_on_an_unreadable_date(spark, tmp_path):
    folder = write_folder(tmp_path / "exports", "\r\n", {"a.csv": made_export()})
    with pytest.raises(Exception, match="Could not parse date in a.csv: Grand Total"):
        analyze_csv_folder(spark, folder, str(tmp_path / "results"), *PERIODS, strict=True)


def test_kept_lines_are_not_read_from_the_files_again(spark, tmp_path):
    folder = write_folder(tmp_path / "exports", "\n", {"a.csv": made_export(), "b.csv": made_export(1)})
    lines, kept = read_csv_lines(spark, folder), kept_csv_lines(spark, folder)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, lines.collect()))
    assert [("FileScan text" in df._jdf.queryExecution().executedPlan().toString()) for df in (lines, kept)] == [True, False]
