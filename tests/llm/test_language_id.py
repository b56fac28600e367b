from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import byte_cnn, language_id
from shelfcast.llm.arrays import from_binary
from shelfcast.llm.language_id import fit_language_model, identify_language
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    make_docs_df,
    random_text,
)

# Three synthetic languages. The first two share an alphabet and differ only in their character bigrams.
SYLLABLES = {
    "ka": ["ka", "to", "mi"],
    "ko": ["ko", "ti", "ma"],
    "zh": ["жи", "ло", "на"],
}


def random_language_text(lang: str, seed: int, n_words: int) -> str:
    return random_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    counts = {"ka": 400, "ko": 30, "zh": 3}
    rows = [
        (random_language_text(lang, seed, 200), lang)
        for lang, count in counts.items()
        for seed in range(count)
    ]
    rows += [*[rows[0]] * 200, (None, "xx"), ("123", "xx"), ("unlabelled", None)]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_rows=40, steps=100)


def test_classifies_unseen_texts_using_all_windows(spark, model):
    docs = [
        *enumerate(random_language_text(lang, 999, 3) for lang in SYLLABLES),
        (
            3,
            f"{random_language_text('ka', 998, 3_000)} {random_language_text('ko', 997, 9_000)}",
        ),
        *EDGE_CASE_DOCS,
    ]
    result = identify_language(make_docs_df(spark, docs), model)
    assert_extra_columns_preserved(result, "language")
    rows = result.select("doc_id", "language.*").collect()
    assert [(row.doc_id, row.lang) for row in rows[:4]] == list(
        enumerate(["ka", "ko", "zh", "ko"])
    )
    assert rows[3].score == pytest.approx(0.75, abs=0.03)
    assert [row.doc_id for row in rows if (row.lang, row.score) == ("und", 0)] == [
        900,
        901,
        902,
        903,
        None,
    ]
    assert len(rows) == len(docs) and all(
        1 / 3 <= row.score <= 1 for row in rows if row.lang != "und"
    )


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(
    labelled, model, monkeypatch
):
    def train_spy(data, bounds, labels, *args):
        assert len(labels) == 40 and np.diff(bounds).max() <= 2_000
        assert np.bincount(labels)[2] == 3 and np.bincount(labels)[1] > 10
        return byte_cnn.train(data, bounds, labels, *args)

    monkeypatch.setattr(language_id, "train", train_spy)
    retrained_model = fit_language_model(
        labelled.repartition(5), sample_rows=40, steps=100
    )
    assert retrained_model.languages == model.languages == ("ka", "ko", "zh")
    assert all(map(np.array_equal, retrained_model.network, model.network))
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(labelled, sample_rows=2)


def test_language_is_undetermined_without_labels(spark):
    docs = make_docs_df(spark, EDGE_CASE_DOCS).withColumn("lang", lit(None))
    predictions = (
        identify_language(docs, fit_language_model(docs)).select("language.*").collect()
    )
    assert predictions == [("und", 0)] * len(EDGE_CASE_DOCS)


def test_gradients_match_finite_differences():
    data, bounds = from_binary(pa.array([random_text(seed, 30) for seed in range(6)]))
    labels = np.arange(6) % 3
    rng = np.random.default_rng(0)
    network = byte_cnn.ByteCnn(
        *(
            weights.astype(float)
            for weights in byte_cnn.train(data, bounds, labels, 4, 3, seed=0)
        )
    )
    windows = byte_cnn.byte_windows(data, bounds[:-1], bounds[1:])
    loss, gradients = network.gradients(windows, labels)
    for name, gradient in gradients._asdict().items():
        # The zero padding of narrow filters is not trainable, so leave it unperturbed.
        perturbation = (
            1e-7 * rng.normal(size=gradient.shape) * (getattr(network, name) != 0)
        )
        perturbed_loss, _ = network._replace(
            **{name: getattr(network, name) + perturbation}
        ).gradients(windows, labels)
        assert perturbed_loss - loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name
