"""End-to-end pipeline test on a synthetic corpus that exercises all five stages."""

import corpus_pipeline
from tests.llm.support import documents, generate_text
from tests.llm.test_packing import encode_text


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    shared_passage = generate_text(100, 60)
    duplicate_text = generate_text(101, 100)
    regular_rows = [(n, generate_text(n, 100), "big") for n in range(10, 21)]
    rows = [
        *[(1, duplicate_text, "a")] * 2,
        (2, duplicate_text.replace(" ", "  "), "big"),
        (3, f"{generate_text(102, 40)}\n{shared_passage}", "a"),
        (4, f"{shared_passage}\n{generate_text(103, 100)}", "a"),
        (5, duplicate_text, None),
        (6, None, "big"),
        (None, "too short", "big"),
    ]
    docs_df = documents(spark, [*rows, *regular_rows]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.dtypes for df in stage_dfs] == [docs_df.dtypes] * 4
    stage_rows = [sorted(df.collect()) for df in (*stage_dfs, packed_df)]

    filtered, trimmed, deduplicated, mixed, pieces = stage_rows
    edge_case_ids = [
        [row.doc_id for row in output if row.doc_id < 10] for output in stage_rows[:4]
    ]
    assert edge_case_ids == [
        [1, 1, 2, 3, 4, 5],
        [1, 1, 2, 3, 4],
        [1, 3, 4],
        [1, 1, 1, 3, 3, 3, 4, 4, 4],
    ]
    assert filtered[-11:] == trimmed[-11:] == deduplicated[-11:]
    assert (deduplicated[2].text, deduplicated[2].n_chars) == (
        generate_text(103, 100),
        len(generate_text(103, 100)),
    )
    assert sum(row.source == "big" for row in mixed) == 5
    assert [(row.doc_id, row.ids) for row in pieces] == [
        (row.doc_id, [*encode_text(row.text), 0]) for row in mixed
    ]
