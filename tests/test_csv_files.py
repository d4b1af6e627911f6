"""Tests for reading CSV files from disk."""

import gzip

from riskloom.sources.csv_files import read_csv, read_lines
from riskloom.sources.csv_lines import find_files_missing_columns, parse_named_csv


def test_infers_schema_unless_provided(spark, tmp_path):
    (tmp_path / "a.csv").write_text("y,a,b,c\n1.0,1,x,\n0.0,2,3,4\n")
    inferred_df = read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [
        ("y", "double"),
        ("a", "int"),
        ("b", "string"),
        ("c", "int"),
    ]
    explicit_schema_df = read_csv(
        spark, str(tmp_path), "y double, a double, b double, c double"
    )
    assert explicit_schema_df.collect() == [(1, 1, None, None), (0, 2, 3, 4)]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 400)
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "a.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    rows = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.line_id for row in rows] == list(range(1, 2 * len(lines) + 1))
    assert [(row.line_no, row.line_text) for row in rows] == 2 * list(
        enumerate(lines, start=1)
    )


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    # The malformed lines are synthetic test data.
    expected_by_line = {
        '"say ""hi"", twice"," 2.5 ",1,x': (1, 2.5, None),
        ',-1e1,"0",': (0, -10, None),
        '"","1,5",1,x': (1, None, "not_numeric"),
        ",1e999,1,x": (1, None, "not_numeric"),
        ",2,7,x": (7, 2, "bad_label"),
        ",2,1": (1, 2, "field_count"),
        'a"b,2,1,x': (None, None, "malformed"),
        '"open,2,1,x': (None, None, "malformed"),
        ' "late",2,1,x': (None, None, "malformed"),
        '"' + 'long, ""' * 20_000 + '",3,0,x': (0, 3, None),
    }
    header = '\ufeff"note, free", A ,"Y",a'
    (tmp_path / "a.csv").write_text("\n".join([header, *expected_by_line]), "utf-8")
    (tmp_path / "b.csv").write_text("y,b\n1,2\n")
    lines_df = read_lines(spark, str(tmp_path))
    parsed_df = (
        parse_named_csv(lines_df, ["y", "a"])
        .orderBy("line_id")
        .select("y", "a", "reason")
    )
    assert parsed_df.collect() == [
        *expected_by_line.values(),
        (None, None, "lacks_column"),
    ]
    ((file_name, missing_columns),) = find_files_missing_columns(
        lines_df, ["y", "a"]
    ).collect()
    assert file_name.endswith("b.csv") and missing_columns == ["a"]
