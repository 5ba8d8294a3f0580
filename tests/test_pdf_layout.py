"""Page layout cases: a y collision, a marker hiding a sentence end, two tables
with text after the last one, and a line touching a table edge."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docmill.operators import pdf_layout

SCHEMA = (
    "version_id bigint, page_no int, kind string, seq int, x0 double, top double, x1 double, bottom double, "
    "text string, grid array<array<string>>, error string"
)
ROWS = [
    (0, "text", 0, 10, 10.2, 200, 20, "Alpha"),
    (0, "text", 1, 10, 30, 200, 40, "beta."),
    (0, "text", 2, 10, 50.1, 90, 60, "Lost"),
    (0, "text", 3, 100, 50.9, 200, 60, "Kept.(cid:3)"),
    (1, "table", 0, 5, 100, 300, 150, "T0"),
    (1, "table", 1, 5, 200, 300, 250, "T1"),
    (1, "text", 0, 10, 10, 200, 20, "Intro."),
    (1, "text", 1, 10, 110, 200, 120, "in0"),
    (1, "text", 2, 10, 160, 200, 170, "Mid"),
    (1, "text", 3, 10, 210, 200, 220, "in1"),
    (1, "text", 4, 10, 260, 200, 270, "Tail."),
    (2, "table", 0, 5, 100, 300, 150, "T2"),
    (2, "text", 0, 5, 100.5, 200, 110, "Edge."),
]


def elements(spark, rows=ROWS, version_id=1):
    out = []
    for page, kind, seq, x0, top, x1, bottom, value in rows:
        # A one-cell grid whose Markdown is recognisable in the assembled text.
        grid = [[value]] if kind == "table" else None
        out.append((version_id, page, kind, seq, float(x0), float(top), float(x1), float(bottom), value if kind == "text" else None, grid, None))
    return spark.createDataFrame(out, SCHEMA)


def md(name):
    return f"|  | {name} |\n|---|---|"


EXPECTED = {
    ("drop", False): "Alpha beta.\nLost Kept. Intro.\nMid Tail.\nEdge.\n",
    ("keep", False): f"Alpha beta.\nLost Kept. Intro.\n\n{md('T0')}\nMid \n{md('T1')}\nTail.\n\n{md('T2')}\nEdge.\n",
    ("drop", True): "Alpha beta.\nKept. Edge.\n",
    ("keep", True): f"Alpha beta.\nKept. Intro.\n\n{md('T0')}\nMid \n{md('T1')}\nEdge.\n",
}


@pytest.mark.parametrize("tables,compat", list(EXPECTED))
def test_policies(spark, tables, compat):
    out = pdf_layout.assemble_pdf_text(elements(spark), tables=tables, compat=compat).collect()
    assert [(r.version_id, r.text) for r in out] == [(1, EXPECTED[(tables, compat)])]


def test_masking_first_table_only_with_compat(spark):
    fixed = {r.text for r in pdf_layout.exclude_table_text(elements(spark)).collect()}
    compat = {r.text for r in pdf_layout.exclude_table_text(elements(spark), compat=True).collect()}
    assert "in1" not in fixed and "in1" in compat
    assert "in0" not in fixed and "in0" not in compat
    assert "Edge." in fixed


def test_order_does_not_depend_on_input_order(spark):
    shuffled = list(reversed(ROWS))
    a = pdf_layout.assemble_pdf_text(elements(spark, shuffled).repartition(5), tables="keep").first().text
    assert a == EXPECTED[("keep", False)]


def test_error_rows_exclude_the_document(spark):
    bad = spark.createDataFrame([(2, None, None, None, None, None, None, None, None, None, "broken file")], SCHEMA)
    out = pdf_layout.assemble_pdf_text(elements(spark).unionByName(bad)).collect()
    assert [r.version_id for r in out] == [1]


def test_block_numbers_are_dense(spark):
    blocks = pdf_layout.order_page_blocks(pdf_layout.valid_elements(elements(spark))).collect()
    per_page = {}
    for r in blocks:
        per_page.setdefault(r.page_no, []).append(r.block_no)
    assert all(sorted(v) == list(range(len(v))) for v in per_page.values())
    page2 = sorted((r.block_no, r.kind) for r in blocks if r.page_no == 2)
    assert page2 == [(0, "table"), (1, "text")]


def test_clean_cells_and_markdown(spark):
    grid = [["k", "v"], ["Ÿ", "Ÿ x"], ["\u0000", None], ["a|b", "c\nd"]]
    df = spark.createDataFrame([(1, 0, "table", 0, 0.0, 0.0, 1.0, 1.0, None, grid, None)], SCHEMA)
    rows = {r.row_no: r.cells for r in pdf_layout.clean_table_cells(df).collect()}
    assert rows[1] == ["*", "* x"] and rows[2] == ["", None]
    compat = {r.row_no: r.cells for r in pdf_layout.clean_table_cells(df, compat=True).collect()}
    assert compat[1] == ["*", "Ÿ x"]
    out = pdf_layout.render_markdown_tables(df).first().markdown
    assert out == "|  | k | v |\n|---|---|---|\n| 0 | * | * x |\n| 1 |  |  |\n| 2 | a\\|b | c d |"


def test_markdown_example(spark):
    grid = [["k", "v"], ["a", "1"], ["b", None]]
    df = spark.createDataFrame([(1, 0, "table", 0, 0.0, 0.0, 1.0, 1.0, None, grid, None)], SCHEMA)
    assert pdf_layout.render_markdown_tables(df).first().markdown == "|  | k | v |\n|---|---|---|\n| 0 | a | 1 |\n| 1 | b |  |"


def spark_lt(a, b):
    """a < b as Spark compares doubles: NULL never compares, NaN is the greatest value."""
    if a is None or b is None:
        return False
    a_nan, b_nan = math.isnan(a), math.isnan(b)
    if a_nan:
        return False
    if b_nan:
        return True
    return a < b


coordinate = st.one_of(
    st.none(),
    st.sampled_from([float("nan"), float("inf"), float("-inf"), 1e7, -1e7, 1e300, -1e300]),
    st.floats(min_value=-50, max_value=900, allow_nan=False).map(lambda v: round(v, 1)),
)
box = st.tuples(coordinate, coordinate, coordinate, coordinate)


@settings(max_examples=25, deadline=None)
@given(st.lists(box, min_size=1, max_size=12), st.lists(box, min_size=0, max_size=5))
def test_masking_matches_brute_force(spark, line_boxes, table_boxes):
    rows = [(1, 0, "text", i, *b, f"l{i}", None, None) for i, b in enumerate(line_boxes)]
    rows += [(1, 0, "table", i, *b, None, [["h"]], None) for i, b in enumerate(table_boxes)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(r.seq for r in pdf_layout.exclude_table_text(df).collect())

    def inside(line, table):
        lx0, ltop, lx1, lbottom = line
        tx0, ttop, tx1, tbottom = table
        return spark_lt(tx0, lx0) and spark_lt(ttop, ltop) and spark_lt(lx1, tx1) and spark_lt(lbottom, tbottom)

    want = [i for i, b in enumerate(line_boxes) if not any(inside(b, t) for t in table_boxes)]
    assert got == want
