import random
import textwrap

import pytest

from aforo.llm import jobs
from aforo.llm.license_templates import TEMPLATES
from aforo.llm.licenses import with_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    write_corpus_dir,
    make_documents_from_texts,
    plain_words,
    prose,
    with_conflicting_columns,
)
from tests.support import values


def reference_license_blocks(
    text: str | None, templates: dict, min_percent: int
) -> list[tuple]:
    words, matches = plain_words(text), []
    for label, [template] in templates.items():
        stride = next(
            2**power for power in range(9) if 2**power >= len(plain_words(template))
        )
        template_words = set(plain_words(template))
        for start in range(0, max(1, len(words) - stride), stride):
            block = words[start : start + 2 * stride]
            if 100 * len(template_words & set(block)) >= min_percent * len(
                template_words
            ):
                score = len(template_words & set(block)) / len(template_words)
                matches.append((label, start, start + len(block), score))
    return sorted(matches, key=lambda match: (*match[1:3], match[0]))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, percent):
    rng = random.Random(percent)

    def make_sentence(length: int) -> str:
        return " ".join(rng.choices("abcdefghijklmn", range(1, 15), k=length))

    templates = {
        f"t{length}": [make_sentence(length)] for length in (1, 2, 3, 5, 8, 9, 20)
    }
    texts = [
        *EDGE_CASE_TEXTS,
        make_sentence(5000),
        *[make_sentence(length) for length in range(70)],
    ]
    result_df = with_licenses(
        make_documents_from_texts(spark, texts), templates, {}, percent / 100
    )
    assert [
        list(map(tuple, blocks)) for _, blocks in values(result_df, "doc_id", "blocks")
    ] == [reference_license_blocks(text, templates, percent) for text in texts]


def test_detects_wrapped_and_reworded_notices_but_not_scattered_words(spark, tmp_path):
    rng, (_, grant, _) = random.Random(0), TEMPLATES["mit"]
    reworded = textwrap.indent(
        textwrap.fill(grant.replace("any person", "anyone"), 30), "# "
    )
    texts = [
        f"{prose(rng, 50_000)}\n{reworded}\n{prose(rng, 7)}",
        "Licensed under CC BY-NC 4.0. All rights, reserved!",
        "Licensed under the Apache License, Version 2.0.",
        f" {prose(rng, 9)} ".join("released under the MIT license".split()),
    ]
    result_df = jobs.license_scan(
        spark, write_corpus_dir(tmp_path, documents=enumerate(texts))
    )
    assert values(result_df, "doc_id", "base_labels", "labels", "score") == [
        (0, "", "mit", 22 / 24),
        (1, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1),
        (2, "", "apache-2.0", 1),
        (3, "", "", 0),
    ]


def test_phrases_do_not_span_documents_and_other_columns_are_preserved(spark):
    texts = ["all rights", "reserved cc", "by cc x by", "CC-BY cc by"]
    result_df = with_licenses(
        with_conflicting_columns(
            make_documents_from_texts(spark, texts).coalesce(1), "phrases", "_result"
        )
    )
    assert values(result_df, "doc_id", "phrases.start", "_result") == [
        (0, [], "mine"),
        (1, [], "mine"),
        (2, [], "mine"),
        (3, [0, 2], "mine"),
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="at least one word"):
        with_licenses(make_documents_from_texts(spark, []), {"odd": ["..."]})


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_reference_sql(
        jobs.license_scan(spark, data_dir), "license_phrases", data_dir
    )
