"""Test models and indexes whose shared folder is accessible only through Spark, as on an object store."""

from __future__ import annotations

from uuid import uuid4

import pytest

from studylake.llm.decontamination import BenchmarkIndex, MatchSettings
from studylake.llm.perplexity import WordModel
from studylake.storage import scratch
from studylake.storage.location import Location
from tests.llm.corpus import make_dataframe, text


@pytest.fixture
def go_remote(spark, tmp_path, monkeypatch):
    """Return a callable that switches the shared folder to a Hadoop ViewFs path that Python cannot open directly."""
    mount_table = uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    remote_location = Location(spark, f"viewfs://{mount_table}/shared")
    return lambda: monkeypatch.setattr(
        scratch, "shared_folder", lambda _: remote_location
    )


def test_word_model_scores_match_on_remote_and_mounted_storage(spark, go_remote):
    docs_df = make_dataframe(
        spark, [(doc_id, text(doc_id, 80, "ab")) for doc_id in range(30)] + [(30, None)]
    )

    def collect_scores(model):
        return sorted(
            model.score(docs_df)
            .select("doc_id", "n_known", "log10_probability")
            .collect()
        )

    expected = collect_scores(WordModel.fit(docs_df.filter("doc_id < 20"), order=2))
    go_remote()
    model = WordModel.fit(docs_df.filter("doc_id < 20"), order=2)
    assert model.vocabulary.files.uri.startswith("viewfs:")
    assert collect_scores(model) == expected


@pytest.mark.parametrize("n_items", [0, 12])
def test_benchmark_index_detects_contamination_on_remote_storage(
    spark, go_remote, n_items
):
    go_remote()
    items_df = make_dataframe(
        spark,
        [(item_id, text(item_id, 30)) for item_id in range(n_items)],
        "item_id text",
    )
    docs_df = make_dataframe(
        spark,
        [(doc_id, f"{text('before', 40)} {text(doc_id, 30)}") for doc_id in range(20)],
    )
    index = BenchmarkIndex.build(items_df, MatchSettings(part_bytes=4000))
    assert sorted(
        row.doc_id for row in index.drop_contaminated(docs_df).collect()
    ) == list(range(n_items, 20))
