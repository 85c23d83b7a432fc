import random
import re

import pytest

from shelfcast.llm.license_scan import scan_licenses
from shelfcast.llm.license_templates import (
    BASE_PHRASES,
    NOTICES,
    OTHER_PHRASES,
    Template,
)
from shelfcast.storage import scratch
from tests.building import collect_by_key, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

PHRASES = (
    *BASE_PHRASES,
    *OTHER_PHRASES,
    Template("one word", "Unlicense", verbatim=True),
)


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_expected_matches(text: str | None, templates) -> list[tuple[int, str]]:
    words = tokenize(text)
    phrases = [(tokenize(template.text), template.label) for template in templates]
    first_words = {phrase[0] for phrase, _ in phrases}
    starts = (i for i, word in enumerate(words) if word in first_words)
    return [
        (start, label)
        for start in starts
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("broadcast_bytes", [scratch.MAX_BROADCAST_BYTES, -1])
def test_finds_all_phrase_occurrences(spark, settings, monkeypatch, broadcast_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(9)
    fragments = [
        "GNU General",
        "Public License",
        "public",
        "CC",
        "by",
        "NC",
        "MIT",
        "license",
        "Apache",
        "unlicense",
        "é",
    ]
    texts = [
        "".join(
            word + rng.choice(" \n-_.\xa0") for word in rng.choices(fragments, k=40)
        )
        for _ in range(60)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "cc by cc by")]
    rows += [(100, "MIT License"), (100, "MIT License"), (100, "MIT"), (101, "license")]
    rows.append((102, f"{LONG_TEXT} Apache License"))
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            [(finding["start_word"], finding["label"]) for finding in row["findings"]],
        )
        for row in records(scan_licenses(create_documents_df(spark, rows), PHRASES))
    ]
    expected = [
        (doc_id, len(tokenize(text)), compute_expected_matches(text, PHRASES))
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_merged_diagonals_match_edited_notices_but_not_partial_or_scrambled_ones(spark):
    notice = NOTICES[0].text
    words = notice.split()
    # Insert a word after every fifth word so that no single diagonal reaches the vote threshold.
    padded = " ".join(
        f"{word} 😀" if i % 5 == 4 and i < len(words) - 1 else word
        for i, word in enumerate(words)
    )
    shortened = "\n * ".join(words[:10] + words[14:])
    scrambled = " ".join(
        " ".join(words[i : i + 6]) for i in reversed(range(0, len(words), 6))
    )
    variants = [
        notice,
        padded,
        shortened,
        f"{notice} {notice}",
        " ".join(words[:20]),
        scrambled,
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 50)}\n{variant}. {generate_text('after', 20)}",
        )
        for doc_id, variant in enumerate(variants)
    ]
    results_by_id = collect_by_key(
        scan_licenses(create_documents_df(spark, rows)), "doc_id"
    )
    spans = [
        [
            text[span["start_char"] : span["end_char"]]
            for span in results_by_id[doc_id]["findings"]
        ]
        for doc_id, text in rows
    ]
    assert spans == [[notice], [padded], [shortened], [notice, notice], [], []]
    n_words = len(tokenize(notice))
    assert results_by_id[2]["findings"][0]["similarity"] == pytest.approx(
        2 * (n_words - 4) / (2 * n_words - 4)
    )


def test_empty_corpus_or_template_list_produces_no_findings(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    assert scan_licenses(
        create_documents_df(spark, [(1, "MIT License")]), []
    ).collect() == [(1, 2, [])]
