"""Tests that the license scan matches a brute-force comparison of every template with every text."""

import random
import re

import pytest

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import get_query_plan
from tillroll.llm.license_templates import TEMPLATES
from tillroll.llm.licenses import ScanSettings, scan_licenses


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_each_template_matches_only_its_license_at_every_offset(spark):
    cases = [
        (name, template, offset) for name, template in TEMPLATES for offset in range(6)
    ]
    texts = [
        f"{random_text(seed, offset)} /* {template.upper()} */ {random_text(seed + 1, offset * 3)}"
        for seed, (_, template, offset) in enumerate(cases)
    ]
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        name, _, offset = cases[row.doc_id]
        assert row.licenses == [name], texts[row.doc_id]
        assert (row.matches[0].first_word, row.matches[0].containment) == (offset, 1.0)


def test_scan_matches_brute_force_on_edited_templates(spark):
    rng = random.Random(1)
    templates = [
        (f"made-up-{n_words}", random_text(f"t{n_words}", n_words))
        for n_words in (3, 5, 9, 12, 25, 60, 200)
    ]
    texts = []
    for i in range(350):
        words = templates[i % 7][1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 12)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_words(pos, rng.randint(0, 1))
        texts.append(
            " ".join(
                [
                    *random_words(i, rng.randint(0, 900)),
                    *words,
                    *random_words(f"{i}+", 20),
                ]
            )
        )

    containment_scores = {
        (doc_id, name): len(shingles(template) & shingles(text))
        / len(shingles(template))
        for doc_id, text in enumerate(texts)
        for name, template in templates
    }
    rows = scan_licenses(documents(spark, enumerate(texts)), templates).collect()
    actual = {
        (row.doc_id, match.license): match.containment
        for row in rows
        for match in row.matches
    }
    assert actual == {
        key: score for key, score in containment_scores.items() if score >= 0.85
    }
    assert 30 < sum(score < 1 for score in actual.values()) < len(actual) < len(texts)


def test_shorter_templates_use_more_bands():
    settings = ScanSettings()
    assert (settings.worst_similarity(1, 1), settings.bands_for(1, 1)) == (1 / 8, 69)
    for size in range(1, 300):
        assert (1 - settings.worst_similarity(size, size)) ** settings.bands_for(
            size, size
        ) <= 1e-4
    assert settings.bands_for(150, 150) < 20


def test_handles_edge_case_rows_and_widely_separated_notices(spark):
    positives = [
        (9, f"All rights reserved. {LONG_TEXT} Under the MIT License"),
        (6, "CC BY 4.0"),
        (None, "CC0 1.0"),
    ]
    near_misses = [
        (10, "All rights"),
        (11, "the GNU General Public License, version 7"),
        (12, "rights reserved all"),
    ]
    rows = scan_licenses(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS + positives + near_misses)
        )
    ).collect()
    assert len(rows) == 11
    assert {row.doc_id: row.licenses for row in rows if row.licenses} == {
        9: ["All-Rights-Reserved", "MIT"],
        6: ["CC-BY-4.0"],
        None: ["CC0-1.0"],
    }
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_scan_avoids_python_udfs_and_explodes_windows_with_codegen(spark, sample_dir):
    result_df = scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert any(row.licenses for row in result_df.collect())
    final_plan = get_query_plan(result_df).partition("Initial Plan")[0]
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
        get_query_plan(result_df),
    )
    assert final_plan.count("* Generate") == final_plan.count("Generate") > 0


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("MIT", "MIT License")])
