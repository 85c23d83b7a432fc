"""Row-level filters must not shuffle the corpus. The toxic term is a made-up word."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import LeakSearchConfig, drop_contaminated
from shelfcast.llm.toxicity import ToxicityModel, drop_toxic
from shelfcast.llm.words import WordBatch, letters_and_digits
from tests.building import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_tuples,
)
from tests.test_scaling import get_final_plan

ITEMS = [(item_id, generate_text(("item", item_id), 20)) for item_id in range(4)]
CONTAMINATED_ROWS = [
    (item_id, f"{generate_text(item_id, 40)} {text}") for item_id, text in ITEMS
]
MODEL = ToxicityModel(
    WordBatch(["blorg"], letters_and_digits()).hashes, np.array([20.0]), -12.0
)


def test_chained_filters_run_without_join_or_shuffle(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *CONTAMINATED_ROWS, (50, "you blorg")]
    ).withColumn("extra", F.expr("parse_json('[1]')"))
    clean_df = drop_contaminated(
        drop_toxic(docs_df, MODEL),
        create_df(spark, "item_id bigint, text string", ITEMS),
    )
    plan = get_final_plan(clean_df.select("doc_id", "text"))
    assert "Exchange" not in plan and "Join" not in plan
    assert (
        collect_tuples(clean_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
        and clean_df.schema == docs_df.schema
    )


@pytest.mark.parametrize("block_bytes", [400, 2**20])
def test_decontamination_is_independent_of_benchmark_block_size(spark, block_bytes):
    benchmark_df = create_df(spark, "item_id bigint, text string", ITEMS)
    clean_df = drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS + CONTAMINATED_ROWS),
        benchmark_df,
        LeakSearchConfig(block_bytes=block_bytes),
    )
    assert collect_tuples(clean_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
