"""Tests for toxicity training, scoring and filtering. The toxic terms are made-up words."""

import random

import numpy as np
import pytest

from shelfcast.llm.toxicity import (
    TrainingLimits,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.building import collect_by_key, create_df, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_tuples,
)


def generate_story(doc_id: int) -> tuple[str, str | None]:
    """Return a text and its toxic sentence, if any. Every fourth document contains a fixed or inflected toxic term."""
    rng = random.Random(doc_id)
    sentences = [
        generate_text((doc_id, i), rng.randint(3, 12))
        for i in range(rng.randint(2, 25))
    ]
    if doc_id % 4:
        return ". ".join(sentences), None
    toxic_term = rng.choice(["Blorg", "snarg" + "".join(rng.sample(SYLLABLES, 2))])
    toxic_index = rng.randrange(len(sentences))
    sentences[toxic_index] += f" {toxic_term} {generate_text(doc_id, 2)}"
    return ". ".join(sentences), sentences[toxic_index]


STORIES = {doc_id: generate_story(doc_id) for doc_id in range(500)}
ROWS = [(doc_id, text) for doc_id, (text, _) in STORIES.items()]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
EDGE_CASE_LABELS = [
    (None, 1),
    (9004, None),
    (77777, 1),
    LABELS[0],
    (9001, 1),
    (9007, 0),
]


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int, text string, size string", rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        create_documents_df(spark, ROWS + EDGE_CASE_ROWS),
        labels(spark, LABELS + EDGE_CASE_LABELS),
    )


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    for doc_id, row in collect_by_key(
        score_toxicity(create_documents_df(spark, ROWS[400:]), model), "doc_id"
    ).items():
        text, toxic_sentence = STORIES[doc_id]
        assert (row["score"] >= 0.5) == bool(toxic_sentence)
        assert [text[span["start"] : span["end"]] for span in row["sentences"]] == (
            [toxic_sentence] if toxic_sentence else []
        )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    weak_model = type(model)(model.features, model.weights * 0.6, model.bias)
    rows = enumerate(
        [
            "so blorg",
            "tu snargba de",
            "harmless",
            "So blorg! Tu snargba de.\nHarmless",
            "so blorg",
        ],
        1,
    )
    scores = dict(
        collect_tuples(
            score_toxicity(create_documents_df(spark, rows), weak_model),
            "doc_id",
            "score",
        )
    )
    assert scores[4] == pytest.approx(
        1 - (1 - scores[1]) * (1 - scores[2]) * (1 - scores[3])
    )
    assert scores[3] < scores[1] == scores[5] < scores[4]


def test_keeps_edge_case_rows_and_drops_rows_ending_in_toxic_term(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, f"{LONG_TEXT}. Blorg"),
            (None, "blorg"),
            (9008, "you blorg"),
        ],
    )
    clean_df = drop_toxic(docs_df, model)
    assert (
        collect_tuples(clean_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
        and clean_df.columns == docs_df.columns
    )
    blank_rows = records(
        score_toxicity(create_documents_df(spark, EDGE_CASE_ROWS[:3]), model)
    )
    assert [(row["score"], row["sentences"]) for row in blank_rows] == [(0.0, [])] * 3


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train_toxicity(
        create_documents_df(spark, (ROWS + EDGE_CASE_ROWS)[::-1]).repartition(3),
        labels(spark, EDGE_CASE_LABELS + LABELS),
    )
    assert np.array_equal(retrained_model.features, model.features) and np.array_equal(
        retrained_model.weights, model.weights
    )


@pytest.mark.parametrize(
    ("rows", "known", "limits"),
    [
        ([], [], TrainingLimits()),
        (ROWS, LABELS[::4], TrainingLimits()),
        (ROWS, LABELS, TrainingLimits(max_examples=3)),
    ],
    ids=["empty", "one class", "tiny sample"],
)
def test_keeps_all_rows_when_training_data_is_insufficient(spark, rows, known, limits):
    docs_df = create_documents_df(spark, rows)
    assert drop_toxic(
        docs_df, train_toxicity(docs_df, labels(spark, known), limits)
    ).count() == len(rows)


def test_detects_toxic_term_that_only_cooccurred_with_another_in_training(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 9)
            + ("" if doc_id % 4 else ". Blorg")
            + ("" if doc_id % 8 else ". Quux"),
        )
        for doc_id in range(400)
    ]
    trained_model = train_toxicity(
        create_documents_df(spark, rows), labels(spark, LABELS)
    )
    (result,) = records(
        score_toxicity(
            create_documents_df(spark, [(1, "Good day. You quux. Farewell")]),
            trained_model,
        )
    )
    assert result["score"] >= 0.5 and [
        (span["start"], span["end"]) for span in result["sentences"]
    ] == [(10, 18)]
