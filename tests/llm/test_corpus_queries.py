"""Tests for the built-in corpus queries and the pipeline on generated tables."""

import html
import math
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repcadence.crosscheck import load_crosscheck_sql
from repcadence.llm import queries
from repcadence.llm.packing import pack_documents
from repcadence.llm.steps import materialize
from repcadence.session import run_concurrently
from tests.comparing import assert_matches_sql
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.near_duplicate_documents]
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), load_crosscheck_sql(query), folder)


def test_page_texts_extracts_article_text(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rows_by_page_id = {
        row.page_id: row for row in queries.page_texts(spark, folder).collect()
    }
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_page_id[page.page_id] == (
            page.page_id,
            page.url,
            expected,
            len(expected),
        )


def test_quality_predictions_are_accurate_on_held_out_labels(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = queries.quality_scores(spark, folder).where("held_out")
    labeled_rows = held_out.join(labels, "doc_id").collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in labeled_rows)
    assert (
        sum(row.predicted == row.quality for row in labeled_rows)
        >= 0.95 * len(labeled_rows)
        > 0
    )


def test_language_model_is_fit_on_training_fold_only(spark, folder):
    scores = queries.language_model_scores(spark, folder).toPandas()
    held_out = scores[scores.held_out]
    training = scores[~scores.held_out]
    assert set(scores.train_tokens) == {training.n_tokens.sum()}
    assert (
        math.isfinite(held_out.score.sum())
        and training.score.sum() > training.base_score.sum()
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [(n, generate_text(n, 200), "ab"[n % 2]) for n in range(10, 40)]
    near_duplicate = rows[1][1].replace("\n", " ") + " more"
    rows += [(50, "too short", "a"), (51, rows[1][1], "b"), (52, near_duplicate, "b")]
    rows += [(53, f"{rows[3][1]}\nown words", "b"), (54, None, None)]
    rows += [
        (n, f"{rows[3][1]}\n{generate_text(n, num_words)}", "b")
        for n, num_words in ((55, 60), (56, 40))
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    first_chunks = (
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    )

    copy_counts = Counter(row.doc_id for row in first_chunks)
    assert not copy_counts.keys() & {50, 51, 52, 53, 54, 56}
    unique_chunk = pack_documents(documents(spark, [generate_text(55, 60)])).first()
    assert {row.doc_tokens for row in first_chunks if row.doc_id == 55} == {
        unique_chunk.doc_tokens
    }
    assert sum(copy_counts[n] for n in range(10, 40, 2)) == pytest.approx(10, abs=1)
    assert sum(copy_counts[n] for n in range(11, 40, 2)) == pytest.approx(20, abs=1)
    assert all(row.ids_crc32 == zlib.crc32(row.token_ids) for row in first_chunks)


def test_windows_ordered_by_sequence_id_preserve_source_mix(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = "aaaabbc"
    docs = documents(
        spark,
        [(n, generate_text(n, 300 + n % 300), sources[n % 7]) for n in range(420)],
    )
    mixed_docs = corpus_pipeline.mix_sources(spark, docs, "")
    chunks = (
        corpus_pipeline.pack_windows(spark, materialize(mixed_docs), "")
        .orderBy("sequence_id")
        .collect()
    )

    packed_order = sorted({(chunk.doc_number, chunk.doc_id) for chunk in chunks})
    assert [doc_id for _, doc_id in packed_order] == [
        row.doc_id for row in mixed_docs.collect()
    ]
    for segment in np.array_split(
        np.array([(chunk.doc_id % 7, chunk.length) for chunk in chunks]), 12
    ):
        tokens_by_source = np.add.reduceat(np.bincount(*segment.T), [0, 4, 6])
        assert tokens_by_source / tokens_by_source.sum() == pytest.approx(
            [4 / 21, 8 / 21, 9 / 21], abs=0.08
        )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_each_stage_runs_independently(spark, is_empty):
    rows = [
        *EDGE_CASE_TEXTS,
        *[(8, generate_text(8, 30_000), None)] * 2,
        (None, generate_text(9, 90), None),
    ]
    docs = documents(spark, [] if is_empty else rows).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    results = run_concurrently(
        spark,
        lambda stage: materialize(stage[1](spark, docs, "")),
        corpus_pipeline.STAGES,
    )
    assert [result.isEmpty() for result in results] == [is_empty] * 5
    assert all(result.dtypes == docs.dtypes for result in results[:-1])


def test_guide_example_runs(spark, tmp_path):
    guide = (Path(__file__).parents[2] / "docs/corpus.md").read_text()
    example = re.search(r"```python\n(.*?)```", guide, re.DOTALL)[1]
    documents(spark, ["short", generate_text(1, 99)]).write.parquet(
        f"{tmp_path}/tables/documents.parquet"
    )
    exec(example.replace("/data", str(tmp_path)), {})
    assert spark.read.parquet(f"{tmp_path}/corpus/windows").count() == 1
