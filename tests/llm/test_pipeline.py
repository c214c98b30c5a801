from collections import Counter
from dataclasses import replace
from random import Random

import pytest

import corpus_pipeline
from salesloom.llm.bpe import decode_documents
from tests.llm.corpus import (
    make_documents,
    random_text,
    random_words,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key


def write_tables(data_dir, docs_df, labels=(), items=()):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(enumerate(items), "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path, tokenizer):
    rng = Random(0)
    vocabulary = random_words(rng, 300)
    benchmark_item = random_text(rng, 20)

    def make_text(n_words=120):
        return " ".join(rng.choices(vocabulary, k=n_words))

    texts = {n: make_text() for n in range(100)} | {
        n: make_text().replace(" ", " $$$ ") for n in range(100, 130)
    }
    unique_line = make_text()
    texts |= {200: texts[0], 201: f"{texts[1]}\n{unique_line}"}
    texts |= {
        202: f"{texts[2]} {vocabulary[0]}",
        203: f"{make_text()} {benchmark_item}",
    }
    # After line dedup, 208 is no longer a near-duplicate of 207, and 210 no longer contains the second benchmark item.
    shared_lines = [make_text(40) for _ in range(9)]
    instruction = make_text(14)
    quoted_item = f"{instruction}\n{make_text(40)}\n{make_text(3)}"
    texts |= {
        207: "\n".join(shared_lines),
        208: "\n".join([*shared_lines, make_text(20)]),
    }
    texts |= {
        209: f"{make_text()}\n{quoted_item}",
        210: f"{make_text()}\n{quoted_item}",
        211: f"{make_text()} {instruction}",
    }
    texts |= {204: None, 205: "", 206: make_text(30_000), None: make_text()}
    docs_df = with_conflicting_columns(
        make_documents([*texts.values(), texts[3]], [*texts, 3])
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    write_tables(
        tmp_path,
        docs_df,
        [(n, int(n < 100), 0) for n in range(130)],
        [benchmark_item, quoted_item],
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    ids_before, removed_by_stage = collect_multiset(docs_df, "doc_id"), {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert (
            stage_df.dtypes == docs_df.dtypes
            and stage_df.filter("n_chars != length(text) OR kept != 'theirs'").isEmpty()
        )
        ids_after = collect_multiset(stage_df, "doc_id")
        removed_by_stage[name], ids_before = {
            doc_id for (doc_id,) in ids_before - ids_after
        }, ids_after
    assert removed_by_stage == {
        "quality_classifier": set(range(100, 130)),
        "line_dedup": {200, 204, 205},
        "minhash_near_dedup": {3, 202, 208},
        "benchmark_decontamination": {203, 209, 210},
    }
    expected = {
        doc_id: texts[doc_id] for doc_id in [*range(100), 206, 207, 211, None]
    } | {201: unique_line}
    assert (
        collect_by_key(decode_documents(encoded_df, tokenizer), "doc_id", "text")
        == expected
    )


@pytest.mark.parametrize(
    ("stage", "removed"),
    [
        ("quality_classifier", []),
        ("line_dedup", [0, 1, 4]),
        ("minhash_near_dedup", [2, 4]),
        ("benchmark_decontamination", [5]),
        ("bpe_encoding", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, removed
):
    rng = Random(1)
    benchmark_item = random_text(rng, 20)
    repeated = random_text(rng, 30)
    tied = random_text(rng, 30)
    texts = [
        None,
        "",
        repeated,
        repeated,
        tied,
        tied,
        f"{random_text(rng, 50_000)} {benchmark_item}",
        random_text(rng, 30),
    ]
    docs_df = with_conflicting_columns(
        make_documents(texts, [0, 1, 2, 2, 4, 3, 5, None])
    ).selectExpr("*", "0 AS mark")
    # The documents on disk share IDs with docs_df but are not its source, so the stage must ignore them.
    write_tables(tmp_path, make_documents([benchmark_item] * 6), items=[benchmark_item])
    stage_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
    assert collect_multiset(stage_df, "doc_id") == collect_multiset(
        docs_df, "doc_id"
    ) - Counter(zip(removed))
    assert stage == "bpe_encoding" or stage_df.dtypes == docs_df.dtypes


def test_interrupted_run_resumes_after_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch, tokenizer
):
    stage_calls, output_dir = [], f"{tmp_path}/out"

    def run_filters(*conditions):
        def make_filter_stage(condition):
            def run_stage(spark, docs_df, data_dir):
                stage_calls.append(condition)
                return docs_df.filter(condition)

            return run_stage

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            list(zip("ab", map(make_filter_stage, conditions), strict=True)),
        )
        return collect_by_key(
            corpus_pipeline.run(spark, str(tmp_path), output_dir), "doc_id", "text"
        )

    write_tables(tmp_path, make_documents(["x", "y", "z"]))
    failing_condition = "assert_true(doc_id < 0, 'stopped by the test') IS NULL"
    with pytest.raises(Exception, match="stopped by the test"):
        run_filters("doc_id > 0", failing_condition)
    assert (
        run_filters("doc_id > 0", "doc_id < 2")
        == run_filters("doc_id > 0", "doc_id < 2")
        == {1: "y"}
    )
    assert stage_calls == ["doc_id > 0", failing_condition, "doc_id < 2"]

    with monkeypatch.context() as patch, pytest.raises(
        FileExistsError, match="another tokenizer"
    ):
        patch.setattr(
            corpus_pipeline,
            "load_tokenizer",
            lambda: replace(tokenizer, tokens=tokenizer.tokens[:-1]),
        )
        run_filters("doc_id > 0", "doc_id < 2")
    make_documents(["late"], [3]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    with pytest.raises(FileExistsError, match="other input files"):
        run_filters("doc_id > 0", "doc_id < 2")


def test_rejects_existing_stage_output_with_unknown_provenance(spark, tmp_path):
    write_tables(tmp_path, make_documents(["x"]))
    make_documents(["theirs"]).write.parquet(f"{tmp_path}/out/line_dedup")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(tmp_path, make_documents([]))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
