"""Round-trip tests for saving and loading models. All texts, languages and labels are synthetic."""

from __future__ import annotations

from uuid import uuid4

import pytest

from studylake.llm.decontamination import BenchmarkIndex
from studylake.llm.language_id import LanguageModels
from studylake.llm.perplexity import WordModel
from studylake.llm.saved import load_model, save_model
from studylake.llm.toxicity import ToxicityModel
from tests.llm.corpus import make_dataframe, text

MODELS = {
    "words": (lambda docs: WordModel.fit(docs, order=1), WordModel.score),
    "languages": (
        lambda docs: LanguageModels.fit(docs, order=1),
        LanguageModels.identify,
    ),
    "toxicity": (ToxicityModel.fit, ToxicityModel.score),
    "benchmark": (
        lambda docs: BenchmarkIndex.build(docs.filter("toxic = 1")),
        BenchmarkIndex.mark,
    ),
}


@pytest.fixture
def docs(spark):
    rows = [
        (n, text(n, 40, "abcde" if n % 2 else "vwxyz") + " grblx" * (n % 3 == 0))
        for n in range(60)
    ]
    label_exprs = [
        "string(doc_id % 2) AS lang",
        "int(doc_id % 3 = 0) AS toxic",
        "doc_id AS item_id",
    ]
    return make_dataframe(spark, [*rows, (61, None)]).selectExpr(
        "doc_id", "text", *label_exprs
    )


@pytest.mark.parametrize("name", MODELS)
def test_model_loaded_from_local_or_viewfs_path_matches_original(
    spark, docs, tmp_path, name
):
    fit, apply = MODELS[name]
    save_model(spark, model := fit(docs), str(tmp_path / "model"))
    mount_table = uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./kept", tmp_path.as_uri()
    )
    expected = sorted(apply(model, docs).collect())
    for path in (str(tmp_path / "model"), f"viewfs://{mount_table}/kept/model"):
        assert sorted(apply(load_model(spark, path), docs).collect()) == expected


@pytest.mark.parametrize("name", ["toxicity", "benchmark"])
def test_empty_model_round_trips_and_cannot_be_overwritten(spark, docs, tmp_path, name):
    fit, apply = MODELS[name]
    with pytest.raises(FileNotFoundError, match="no finished model"):
        load_model(spark, str(tmp_path))
    save_model(spark, model := fit(docs.limit(0)), str(tmp_path))
    assert sorted(apply(load_model(spark, str(tmp_path)), docs).collect()) == sorted(
        apply(model, docs).collect()
    )
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path))
