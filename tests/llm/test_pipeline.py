"""Tests for the corpus pipeline and its operators' query plans and serialization."""

import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from spokehouse.llm import (
    archive,
    bpe,
    convnet,
    decontamination,
    main_text,
    simhash,
    vantage,
)
from spokehouse.llm.corpus import read_table
from spokehouse.llm.licenses import scan_licenses
from spokehouse.llm.merkle import fingerprint_documents
from spokehouse.llm.queries import default_vocabulary
from spokehouse.llm.sharding import assign_shards
from spokehouse.scratch import materialize
from spokehouse.session import get_shared_dir
from spokehouse.sources.catalog import raw_path
from tests.builders import values
from tests.llm.builders import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)

# Synthetic toxic words, a synthetic benchmark item, and the source text for duplicate documents.
TOXIC_TEXT = " grumblewort snarkpox fuzzbrain "
ITEM = generate_text(1, 30)
ORIGINAL = generate_text(2, 3000)

LABELLED_DOCS = [
    (
        n,
        generate_text(n, 40)
        + (TOXIC_TEXT if n % 4 == 0 else " ")
        + generate_text(n + 500, 40),
    )
    for n in range(1000, 1120)
]
INJECTED_DOCS = [
    (10, ORIGINAL + TOXIC_TEXT * 4),
    (11, ORIGINAL),
    (12, ORIGINAL),
    (13, ORIGINAL + " again"),
    (14, f"{generate_text(3, 100)} {ITEM}"),
]
EXPECTED_DROPPED_IDS = {
    "toxicity": [10, *(n for n, text in LABELLED_DOCS if TOXIC_TEXT in text)],
    "near_dedup": [2, 3, 6, 12, 13],
    "decontamination": [14],
    "bpe": [],
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": make_documents(
            spark, [*make_edge_case_documents(), *INJECTED_DOCS, *LABELLED_DOCS]
        ),
        "labels": table(
            spark,
            [(n, int(TOXIC_TEXT in text)) for n, text in LABELLED_DOCS],
            "doc_id bigint, toxic int",
        ),
        "benchmark": table(spark, [(0, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(raw_path(data_dir, name))
    return data_dir


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, corpus))
        assert (
            values(docs_df.select("doc_id").exceptAll(result_df.select("doc_id")))
            == EXPECTED_DROPPED_IDS[name]
        )
        assert name == "bpe" or result_df.schema == docs_df.schema
        docs_df = result_df


def test_run_cleans_up_intermediate_outputs(spark, corpus):
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.glob("*"))
    result_df = corpus_pipeline.run(spark, corpus)
    assert len(set(shared_dir.glob("*")) - existing_paths) == 1
    dropped_df = (
        read_table(spark, corpus, "documents")
        .select("doc_id")
        .exceptAll(result_df.select("doc_id"))
    )
    assert values(dropped_df) == sorted(
        doc_id for ids in EXPECTED_DROPPED_IDS.values() for doc_id in ids
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    calls = []
    error_expr = F.raise_error("The cluster went away.")

    def select_injected_docs(spark, docs_df, data_dir):
        calls.append("first")
        return docs_df.filter("doc_id BETWEEN 10 AND 14")

    def fail_once(spark, docs_df, data_dir):
        calls.append("second")
        return docs_df.filter("doc_id > 11").withColumn(
            "lang", error_expr.cast("string") if len(calls) == 2 else F.lit("xx")
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", select_injected_docs), ("second", fail_once)],
    )
    argv = ["--data", corpus, "--target", str(tmp_path)]
    with pytest.raises(Exception, match="went away"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    stage_dirs = corpus_pipeline.write_stages(spark, corpus, str(tmp_path))
    assert calls == ["first", "second", "second"]
    assert capsys.readouterr().out.endswith(
        "first\t5\t{first}\nsecond\t3\t{second}\n".format(**stage_dirs)
    )
    assert values(spark.read.parquet(stage_dirs["second"]), "doc_id") == [12, 13, 14]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, corpus, stage):
    assert stage(spark, make_documents(spark, []), corpus).isEmpty()


@pytest.mark.parametrize(
    "operator", [fingerprint_documents, scan_licenses, lambda df: assign_shards(df, 40)]
)
def test_native_operators_use_no_python_udfs(spark, corpus, capsys, operator):
    operator(read_table(spark, corpus, "documents")).explain()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", capsys.readouterr().out
    )


def test_bpe_encoding_prunes_columns_and_avoids_shuffle(spark, corpus, capsys):
    bpe.encode(read_table(spark, corpus, "documents"), default_vocabulary()).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<doc_id:bigint,text:string>" in plan
        and "Exchange" not in plan
    )


def test_task_code_unpickles_without_library_installed():
    task_code = [
        archive._decompress_payloads,
        bpe._encode_texts,
        convnet.ConvClassifier,
        convnet.hashed_words,
        decontamination._ItemIndex,
        main_text.main_text,
        simhash.simhash,
        vantage._iter_shards_and_queries,
    ]
    script = "import pickle, sys; sys.modules['spokehouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_code),
        check=True,
        timeout=60,
    )
