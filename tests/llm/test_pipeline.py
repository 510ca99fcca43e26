"""Tests that each stage's output feeds the next stage and that the pipeline can be resumed."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from footfall.llm.__main__ import parse_arguments
from footfall.llm.queries import minhash_dedup
from footfall.sources.tables import create_local_table, table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def write_tables(spark, data_dir, rows, labels) -> str:
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "removed", "length"
    )
    labels_df = create_local_table(spark, labels, "doc_id long, toxic int")
    for name, df in {"documents": documents_df, "labels": labels_df}.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def test_pipeline_runs_end_to_end_and_resumes(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    vocabulary = make_vocabulary(rng, 1000)
    texts = {doc_id: " ".join(rng.choices(vocabulary, k=200)) for doc_id in range(200)}
    # The insult is synthetic test data.
    toxic_ids = set(range(0, 200, 10))
    texts |= {doc_id: f"{texts[doc_id]} you numbskull" for doc_id in toxic_ids}
    passage = " ".join(rng.choices(vocabulary, k=51))
    texts |= {301: texts[1], 302: f"{texts[2]} almost", 303: f"before {passage}"}
    texts |= {
        304: f"{texts.pop(4)} {passage} after",
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
    }
    texts[305] = " ".join(texts[5].split()[20:90])
    rows = [
        (doc_id, text, "en", [None, "a", "b"][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(150)]
    data_dir = write_tables(spark, tmp_path, [*rows, rows[3]], labels)
    output_dir = str(tmp_path / "output")

    packed_df = corpus_pipeline.run(spark, data_dir, output_dir)

    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted(tmp_path.glob("output/[1-4]_*"))
    ]
    input_df = spark.read.parquet(table_path(data_dir, "documents"))
    assert [df.dtypes for df in stage_dfs] == [input_df.dtypes] * 4
    non_toxic, deduplicated, trimmed, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs
    )
    assert dict(non_toxic) == {
        doc_id: text for doc_id, text in texts.items() if doc_id not in toxic_ids
    }
    assert sorted(row[0] for row in deduplicated) == sorted(
        dict(non_toxic).keys() - {301, 302}
    )
    changed = {304: texts[304].replace(f"{passage} ", "")}
    assert (
        dict(trimmed)
        == {doc_id: text for doc_id, text in deduplicated if doc_id != 305} | changed
    )
    word_counts = [
        sum(len((text or "").encode().split()) for _, text in stage_rows)
        for stage_rows in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()
    first_pieces = collect_rows(packed_df.filter("piece = 0").select("doc_id"))
    assert Counter(first_pieces) == Counter(row[:1] for row in mixed)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir, output_dir), collect_rows(packed_df)
    )


EDGE_CASE_ROWS = [(None, None), (None, "no id"), (1, ""), (2, "twice"), (2, "twice")]
EDGE_CASE_ROWS.append((3, " ".join(f"w{i}" for i in range(100_000))))
EXPECTED_COUNTS_BY_ID = {
    "toxicity": {None: 2, 1: 1, 2: 2, 3: 1},
    "minhash_dedup": {None: 2, 1: 1, 2: 1, 3: 1},
    "substring_dedup": {None: 2, 1: 1, 2: 2, 3: 1},
    "source_mixing": {None: 2, 2: 4, 3: 2},
    "best_fit_packing": {None: 2, 1: 1, 2: 2, 3: 1},
}


@pytest.mark.parametrize("name", EXPECTED_COUNTS_BY_ID)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, side_by_side, name):
    def check(name):
        rows = [(*row, None, "long" if row[0] == 3 else None) for row in EDGE_CASE_ROWS]
        data_dir = write_tables(spark, tmp_path / name, rows, [(2, 0), (None, None)])
        documents_df = spark.read.parquet(table_path(data_dir, "documents"))
        result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, data_dir)
        per_document_df = (
            result_df.filter("piece = 0") if name == "best_fit_packing" else result_df
        )
        assert (
            Counter(row[0] for row in collect_rows(per_document_df))
            == EXPECTED_COUNTS_BY_ID[name]
        )

    side_by_side(check)


def test_handles_empty_corpus(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])), []
    )


def test_cli_parses_single_operator_arguments():
    args = parse_arguments(["minhash_dedup", "data", "out"])
    assert (args.query, args.data, args.output) == (minhash_dedup, "data", "out")
    with pytest.raises(SystemExit):
        parse_arguments(["standard_mixture", "data", "out"])
