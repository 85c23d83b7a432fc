"""Small synthetic text corpora and helpers for the tests."""

import itertools
import os
import random
from collections.abc import Callable, Hashable, Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import create_df

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key row count size score fingerprint digest lines removed_lines emptied position length spans toxic".split(),
    *"component keeper shard slot rank rule leaks copy_no _serial a.b".split(),
)
SYLLABLES = "ba de fi go hu ké lo mü na pe ri so tu va wo za".split()


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_word_edits(text: str, seed: object, n_edits: int = 1) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "solo"),
    (9005, "ÀÉ ßİ 青菜 😀 no\N{NO-BREAK SPACE}break\x00nul\x1cend"),
    (9006, LONG_TEXT),
    (9007, generate_text("repeated row", 30)),
    (9007, generate_text("repeated row", 30)),
    (9008, generate_text("one id", 30)),
    (9008, generate_text("two texts", 30)),
    (None, generate_text("no id", 30)),
    (None, "solo"),
    (None, None),
    (-(2**63), generate_text("extreme ids", 30)),
    (2**63 - 1, generate_text("extreme ids", 30)),
]


def create_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding a null `lang` and all `CONFLICTING_COLUMN_NAMES`."""
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_df(spark, "doc_id bigint, text string, lang string", rows).select(
        "*", *extra_columns
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.select(*columns).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def brute_force_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to its connected component by checking every pair of nodes."""
    components = {node: {node} for node in nodes}
    for node, other in itertools.combinations(components, 2):
        if components[node] is not components[other] and has_edge(node, other):
            components.update(
                dict.fromkeys(merged := components[node] | components[other], merged)
            )
    return components


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
