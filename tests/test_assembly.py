from docmill.operators import assembly


def test_docx(spark):
    rows = [
        (1, 0, "paragraph", 0, 0, 0, "Title", None),
        (1, 1, "paragraph", 0, 0, 0, "", None),
        (1, 2, "table", 0, 1, 0, "b", None),
        (1, 2, "table", 0, 0, 0, "a", None),
        (1, 2, "table", 0, 1, 1, "c", None),
        (2, None, None, None, None, None, None, "cannot open legacy .doc"),
    ]
    df = spark.createDataFrame(rows, "version_id bigint, block_no int, kind string, row_no int, cell_no int, para_no int, text string, error string")
    out = [(r.version_id, r.text) for r in assembly.assemble_docx_text(df.repartition(3)).collect()]
    assert out == [(1, "Title\n\na|b|c\n")]


def test_slides(spark):
    rows = [(1, 0, 1, False, 0, 0, None, None), (1, 0, 0, True, 0, 1, "lo", None), (1, 0, 0, True, 0, 0, "Hel", None)]
    df = spark.createDataFrame(rows, "version_id bigint, slide_no int, shape_no int, has_text_frame boolean, para_no int, run_no int, text string, error string")
    assert assembly.assemble_slide_text(df).first().text == "Hel\r\nlo\r\n"


def test_hwp_sections_sort_numerically_and_keep_empty_sections(spark):
    rows = [
        (1, 10, 0, 67, "끝", None),
        (1, 2, 0, 66, None, None),
        (1, 0, 0, 67, "정책政策\r", None),
    ]
    df = spark.createDataFrame(rows, "version_id bigint, section_no int, record_no int, tag int, text string, error string")
    assert assembly.assemble_hwp_text(df).first().text == "정책\n\n\n끝\n\n"


def test_workbook_grid_and_markdown(spark):
    rows = [
        (1, 0, "S", 0, 0, "k", None),
        (1, 0, "S", 0, 2, "v", None),
        (1, 0, "S", 3, 1, "x|y", None),
        (1, 0, "S", 1, 0, "2024-01-01 00:00:00", None),
        (1, 1, "T", 0, 0, "other sheet", None),
        (2, None, None, None, None, None, "legacy .xls"),
    ]
    df = spark.createDataFrame(rows, "version_id bigint, sheet_no int, sheet_name string, row_no int, col_no int, value string, error string")
    grid = {(r.version_id, r.row_no): (r.cells, r.error) for r in assembly.workbook_rows(df).collect()}
    assert grid[(1, 0)] == (["k", None, "v"], None)
    assert grid[(1, 3)] == ([None, "x|y", None], None)
    assert grid[(2, None)] == (None, "legacy .xls")
    md = assembly.workbook_markdown(df).collect()
    assert [(r.version_id, r.markdown) for r in md] == [
        (1, "|  | k |  | v |\n|---|---|---|---|\n| 0 | 2024-01-01 00:00:00 |  |  |\n| 1 |  | x\\|y |  |")
    ]
