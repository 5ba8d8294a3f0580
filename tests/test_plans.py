"""Plan checks: steps built from column expressions stay in the JVM, and no step
compares every row with every other row."""

import os

import pytest

from docmill.plans import corpus, layout, replies

JVM_ONLY = [
    corpus.route_formats,
    corpus.derive_output_paths,
    corpus.resolve_output_collisions,
    corpus.extract_text_files,
    corpus.split_lines,
    corpus.drop_table_lines,
    corpus.render_prompts,
    corpus.attach_source,
    corpus.manifest_coverage,
    corpus.extraction_status,
    corpus.extraction_summary,
    layout.exclude_table_text,
    layout.merge_page_elements_compat,
    layout.order_page_blocks,
    layout.apply_table_policy_compat,
    layout.keep_tables_policy_compat,
    layout.clean_table_cells,
    layout.render_markdown_tables,
    layout.assemble_pdf_text,
    layout.assemble_pdf_text_keep_tables,
    layout.assemble_docx_text,
    layout.assemble_slide_text,
    layout.assemble_hwp_text,
    layout.workbook_markdown,
    layout.scan_workbook_tables,
    replies.parse_responses,
    replies.to_qa_records,
    replies.select_final_reply,
    replies.reply_outcome_summary,
    replies.qa_yield_per_document,
    replies.split_dataset,
]
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_stays_in_jvm_without_all_pairs(spark, data_dir, job, capsys):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert not any(op in text for op in PYTHON_OPERATORS)
    assert not any(op in text for op in ALL_PAIRS)


def test_listing_scan_reads_only_needed_columns(spark, data_dir, capsys):
    text = plan_text(corpus.route_formats(spark, os.path.join(data_dir, "sf0.001")), capsys)
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("content" not in line for line in scans)


def test_error_filter_reaches_the_scan(spark, data_dir, capsys):
    text = plan_text(layout.exclude_table_text(spark, os.path.join(data_dir, "sf0.001")), capsys)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("IsNull(error)" in line for line in pushed)


def test_python_operators_are_detected(spark, data_dir, capsys):
    # The byte decoders do run Python; the check above would see it.
    text = plan_text(layout.scan_csv_tables(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert any(op in text for op in PYTHON_OPERATORS)
