"""Tests for license detection, using synthetic notices and copyright holders."""

import random
import re
from itertools import pairwise, product

import pytest

from pricebook.llm.license_templates import TEMPLATES, Template
from pricebook.llm.licenses import scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, by_id, documents, make_prose


def get_license_text(name):
    return max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )


def test_detects_notices_and_license_texts_at_any_position(spark):
    license_comment = "\n".join(
        f" * {line}" for line in get_license_text("BSD-3-Clause").splitlines()
    )
    cases = {
        f"{LONG_TEXT} Released under the MIT licence. {make_prose(1, 30)}": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Distributed under the terms of the GNU General Public License v2": ["GPL-2.0"],
        "Licensed under CC BY-NC 4.0\nAll rights reserved ALL RIGHTS RESERVED": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
        ],
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": [
            "CC-BY-SA-3.0"
        ],
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License.": [
            "CC-BY-NC-ND-2.5"
        ],
        "Terms: https://creativecommons.org/licenses/by-nc-sa/4.0/": [
            "CC-BY-NC-SA-4.0"
        ],
        "// Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "# SPDX-License-Identifier: Apache-2.0\nimport this": ["Apache-2.0"],
        f"/* (c) Example Cellars\n{license_comment.replace('the copyright holder', 'Example')} */ {make_prose(2, 99)}": [
            "BSD-3-Clause"
        ],
        f"{make_prose(3, 200)}\n\nLeave {get_license_text('MIT').partition(' ')[2]}\n\n{make_prose(4, 200)}": [
            "MIT"
        ],
        "Licensed under the Example License, Version 2.0.": [],
        "The shop is licensed under the law, and all the rights are reserved for MIT.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    actual = by_id(scan_licenses(documents(spark, dict(enumerate(cases)))))
    for doc_id, expected in enumerate(cases.values()):
        assert [
            match["license"] for match in actual[doc_id]["matches"]
        ] == expected, doc_id
        assert actual[doc_id]["license"] == next(iter(expected), None)


def test_each_template_matches_only_its_own_license(spark):
    texts = {
        doc_id: f"{make_prose(1, 9)} {template.text} {make_prose(2, 9)}"
        for doc_id, template in enumerate(TEMPLATES)
    }
    actual = by_id(scan_licenses(documents(spark, texts)), "matches")
    expected = {
        doc_id: [{"license": template.license, "dice": 1.0}]
        for doc_id, template in enumerate(TEMPLATES)
    }
    assert actual == expected


def test_detects_embedded_licenses_regardless_of_prefix(spark):
    modified_bsd = get_license_text("BSD-3-Clause").replace(
        "the copyright holder", "Example"
    )
    cases = {
        get_license_text("GPL-3.0").replace("you can", "you may"): {"GPL-3.0"},
        get_license_text("MIT").replace("Permission is", "Leave has now been"): {"MIT"},
        f"All rights reserved. {modified_bsd}": {"All-Rights-Reserved", "BSD-3-Clause"},
        f"{get_license_text('BSD-3-Clause')} {get_license_text('BSD-2-Clause')}": {
            "BSD-2-Clause",
            "BSD-3-Clause",
        },
    }
    texts = {
        doc_id: f"{make_prose(1, 200)} {terms} {make_prose(2, 200)}"
        for doc_id, terms in enumerate(cases)
    }
    actual = by_id(scan_licenses(documents(spark, texts)), "matches")
    assert [{match["license"] for match in actual[doc_id]} for doc_id in texts] == list(
        cases.values()
    )


def best_dice(text, templates, threshold):
    def score_best_match(candidates):
        bigram_sets = [
            (set(pairwise(passage)), set(pairwise(template_words)))
            for passage, template_words in candidates
        ]
        scores = [
            (len(left & right), 2 * len(left & right) / (len(left) + len(right)))
            for left, right in bigram_sets
        ]
        return max(
            (score for score in scores if score[1] >= threshold), default=(0, 0)
        )[1]

    words = text.split()
    tokenized_templates = [template.text.split() for template in templates]
    section_candidates = [
        [(section.split(), template_words) for template_words in tokenized_templates]
        for section in [text, *text.split("\n\n")]
    ]
    windows = []
    for start, (template, template_words) in product(
        range(len(words)), zip(templates, tokenized_templates)
    ):
        window, template_bigrams = list(
            pairwise(words[start : start + len(template_words)])
        ), set(pairwise(template_words))
        overlap = len(template_bigrams.intersection(window))
        if (
            dice := 2 * overlap / (len(set(window)) + len(template_bigrams))
        ) >= threshold:
            positions = [
                position
                for position, bigram in enumerate(window, start)
                if bigram in template_bigrams
            ]
            windows.append((-overlap, -dice, template.license, positions))
    dice_scores = list(map(score_best_match, section_candidates))
    matched_positions = set()
    for _, negated_dice, _, positions in sorted(windows):
        if matched_positions.isdisjoint(positions):
            matched_positions.update(positions)
            dice_scores.append(-negated_dice)
    return max(dice_scores) or None


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(1)

    def make_random_text(max_words):
        return " ".join(rng.choices("abcdef", k=rng.randint(3, max_words)))

    templates = [Template(f"licence {i}", make_random_text(25)) for i in range(8)]
    texts = {
        doc_id: "\n\n".join(make_random_text(20) for _ in range(rng.randint(1, 2)))
        for doc_id in range(400)
    }
    expected = {
        doc_id: best_dice(text, templates, threshold) for doc_id, text in texts.items()
    }
    assert (
        by_id(
            scan_licenses(documents(spark, texts), templates, threshold=threshold),
            "dice",
        )
        == expected
    )
    assert any(expected.values()) and not all(expected.values())


def test_plan_has_no_shuffles_or_python_udfs(spark, capsys):
    scan_licenses(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not re.search("Exchange|Join|Python|Arrow|Pandas", capsys.readouterr().out)


def test_preserves_row_count(spark):
    assert (
        scan_licenses(documents(spark, [(None, "All rights reserved")] * 2))
        .where("dice = 1")
        .count()
        == 2
    )
    assert scan_licenses(documents(spark, {})).isEmpty()
