import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_rows,
)
from tripstrata.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from tripstrata.llm.licenses import ScanSettings, with_licenses
from tripstrata.llm.queries import document_licenses


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_matches(text):
    text_shingles, best_scores = shingles(text), {}
    for name, notice in DEFAULT_TEMPLATES:
        n_shared = len(text_shingles & shingles(notice))
        template_size = len(shingles(notice))
        if 5 * n_shared >= 4 * template_size:
            best_scores[name] = max(best_scores.get(name, 0), n_shared / template_size)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def test_detects_intact_and_corrupted_notices_at_every_offset(spark):
    # Intentionally corrupt the notices at odd offsets by replacing one word.
    rng, texts = random.Random(0), []
    for offset in range(12):
        for _, notice in DEFAULT_TEMPLATES:
            words = notice.split()
            if offset % 2:
                words[rng.randrange(len(words))] = "altered"
            texts.append(
                f"{generate_text(notice, offset)} {' # '.join(words)}\n{generate_text(0, offset % 4)}"
            )
    texts.append("“All Rights Reserved.” Parts are under the MIT license")
    rows = (
        with_licenses(make_documents_df(spark, texts))
        .select("text", "licenses")
        .collect()
    )
    assert [matches for _, matches in rows] == [
        brute_force_matches(text) for text, _ in rows
    ]
    assert any(0.8 <= match.containment < 1 for _, matches in rows for match in matches)


def test_matches_brute_force_on_sample_data(spark, medium_data):
    docs_by_id = read_rows(medium_data)
    rows = document_licenses(spark, medium_data).collect()
    for row in rows:
        assert row.all_licenses == ",".join(
            dict(brute_force_matches(docs_by_id[row.doc_id]["text"]))
        )
    assert len(rows) == len(docs_by_id) and any(row.license for row in rows)


def test_banding_false_negative_rate_is_within_miss_probability(spark):
    notices = [generate_text(seed, 3) for seed in range(100)]
    texts = [
        f"{generate_text(-n, 9 + n % 6)} {notices[n % 100]} {generate_text(n / 2, 9)}"
        for n in range(1, 601)
    ]
    templates = [LicenseTemplate(notice, notice) for notice in notices]
    result_df = with_licenses(
        make_documents_df(spark, texts), templates, ScanSettings(miss_probability=0.3)
    )
    assert 0 < result_df.where(F.size("licenses") == 0).count() <= 0.3 * len(texts)


def test_handles_edge_case_rows(odd_documents):
    with_notice_df = odd_documents.withColumn(
        "text", F.concat("text", F.lit(" All rights reserved."))
    )
    rows = with_licenses(odd_documents.union(with_notice_df)).collect()
    assert len(rows) == 2 * odd_documents.count()
    assert [row.licenses for row in rows] == [
        brute_force_matches(row.text) for row in rows
    ]
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(no_documents):
    assert with_licenses(no_documents).collect() == []


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("X", "too short")]])
def test_rejects_missing_or_too_short_templates(no_documents, templates):
    with pytest.raises(ValueError, match="at least 3 words"):
        with_licenses(no_documents, templates)
