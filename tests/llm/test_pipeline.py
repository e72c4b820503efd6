import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    LANGUAGES,
    make_edge_case_rows,
    make_document_table,
    documents,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    banner = generate_prose(rng, 36)
    article = generate_prose(rng, 200, per_line=200)
    rows = make_edge_case_rows()
    rows += [
        (n, generate_prose(rng, 90, lang), lang, "web")
        for n, lang in enumerate(LANGUAGES * 9, 300)
    ]
    injected_texts = {
        1001: "Ελληνικά γράμματα " * 40,
        1002: f"{banner}\n{generate_prose(rng, 80)}",
        1003: f"{banner}\n{generate_prose(rng, 80)}",
        1004: article,
        1005: f"{article} Sten.",
    }
    rows += [(n, text, None, "web") for n, text in injected_texts.items()]
    docs_df = input_df = with_clashing_columns(documents(spark, rows))

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs[name] = docs_df.select("doc_id", "text", "n_chars").collect()
    id_counts = {
        name: Counter(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }

    assert not {100, 101, 105, 1001} & set(id_counts["language_id"])
    texts = {row.doc_id: row.text for row in stage_outputs["line_dedup"]}
    assert (
        texts[1002] == injected_texts[1002]
        and texts[1003] == injected_texts[1003][len(banner) + 1 :]
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert id_counts["line_dedup"] - id_counts["near_duplicates"] == Counter(
        [0, 0, 1005]
    )
    assert set(range(300, 327)) <= set(id_counts["near_duplicates"])
    assert (
        set(id_counts["mixing"]) <= set(id_counts["near_duplicates"])
        and max(id_counts["mixing"].values()) > 1
    )
    word_counts = {
        name: sum(len(split_words(row.text)) for row in output)
        for name, output in stage_outputs.items()
    }
    assert word_counts["mixing"] <= word_counts["near_duplicates"]

    first_pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused").filter(
        "start = 0"
    )
    assert (
        Counter(row.doc_id for row in first_pieces_df.collect()) == id_counts["mixing"]
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
