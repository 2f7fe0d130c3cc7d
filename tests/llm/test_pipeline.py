"""Each stage must process the previous stage's output and leave clean documents unchanged."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from leadtrail.llm import queries
from leadtrail.session import materialize_to_parquet
from tests.comparison import records
from tests.llm.corpora import generate_text, sha256, write_corpus


def make_toxic_text(seed):
    """Generate a synthetic toxic text."""
    words = generate_text(seed, 80).split() + ["nitwit"] * 4
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_pipeline_drops_toxic_duplicate_and_contaminated_documents_and_masks_pii(
    spark, tmp_path
):
    benchmark_text = generate_text(999, 40)
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(100)}
    toxic = {doc_id: make_toxic_text(doc_id) for doc_id in range(100, 140)}
    injected = {
        200: clean[5].upper(),
        201: f"{generate_text(201, 80)} {benchmark_text}",
        202: "write to jo@mail.test",
    }
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(20, 130)]
    docs = list((clean | toxic | injected).items())
    rows = records(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, docs, labels, [(1, benchmark_text)])
        )
    )

    token_ids = pa.array([row["token_ids"] for row in rows], pa.list_(pa.int32()))
    texts = (
        queries.load_multilingual_tokenizer()
        .decode(token_ids)
        .cast(pa.string())
        .to_pylist()
    )
    expected = clean | {202: "write to [EMAIL]"}
    assert sorted(zip([row["doc_id"] for row in rows], texts)) == sorted(
        expected.items()
    )
    assert [row["decoded_sha256"] for row in rows] == list(map(sha256, texts))


@pytest.mark.parametrize("folder", ["odd_rows", "no_rows"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_and_empty_tables(
    spark, request, folder, name, stage
):
    folder = request.getfixturevalue(folder)
    docs_df = queries.read_table(spark, folder)
    result_df = materialize_to_parquet(stage(spark, docs_df, folder))
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs_df.dtypes
    if stage in (corpus_pipeline.mask_personal_data, corpus_pipeline.tokenize):
        assert result_df.count() == docs_df.count()
    else:
        assert (
            result_df.exceptAll(docs_df).isEmpty()
            and result_df.isEmpty() == docs_df.isEmpty()
        )
