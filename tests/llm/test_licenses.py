import math
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from ledgerlens.llm import licenses
from ledgerlens.llm.jobs import license_findings
from ledgerlens.llm.license_comparison import (
    MIN_SIMILARITY,
    template_similarity,
    words_of,
)
from ledgerlens.llm.license_model import (
    extract_prose_features,
    template_index,
    train_license_model,
)
from ledgerlens.llm.license_templates import FULL_TEXT_BOUNDARIES, TEMPLATES
from ledgerlens.llm.licenses import learn_licenses, scan_licenses
from tests.llm.corpora import collect_sorted_by_id, create_df, generate_prose
from tests.support import records

SYSTEM_LICENSES = Path("/usr/share/common-licenses")

# None of these paragraphs appears in the training data. The companies and their licenses are fictional.
UNSEEN_PARAGRAPHS = {
    "This project is distributed under the MIT licence; see the file COPYING.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use it otherwise.': "Apache",
    "Frobnicate is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General"
    " Public License as published by\n * the Free Software Foundation, either version 3, or any later.": "GPL",
    "THIS CODE IS RELEASED UNDER THE GNU LESSER GENERAL PUBLIC LICENSE.": "LGPL",
    "The server is available under the GNU Affero General Public License v 3.": "AGPL",
    "Photos are published under CC BY-SA 3.0.": "CC-BY-SA",
    "This article is provided under a Creative Commons Attribution-NonCommercial 4.0 License.": "CC-BY-NC",
    "Data released under CC BY 4.0.": "CC-BY",
    "Copyright 2031 Frobnitz Ltd. All rights reserved.": "proprietary",
    "Licensed under the Frobnitz Community License, Version 2.0.": "unknown",
    "This software is released under the Quux Public License.": "unknown",
    "He lost his license after he parked under the tower at MIT.": "none",
    "The rights of all people are the subject of this work.": "none",
    "We released version 3 of the library to the general public.": "none",
}


@pytest.fixture(scope="module")
def model():
    paragraphs = [
        *generate_prose(Random(0), 40_000).split("\n"),
        "Released under the MIT License.",
    ]
    return train_license_model(extract_prose_features(paragraphs, template_index()))


def detect_license_families(spark, model, texts):
    return {
        row.text: row.families
        for row in scan_licenses(create_df(spark, enumerate(texts)), model).collect()
    }


def test_handles_short_notices_dual_licenses_negations_and_mentions(spark, model):
    expected = {
        "MIT License": ["MIT"],
        "License: MIT": ["MIT"],
        "Released under GPLv3.": ["GPL"],
        "Apache License\nVersion 2.0, January 2004": ["Apache"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "Dual licensed under the MIT License and the GNU General Public License.": [
            "GPL",
            "MIT",
        ],
        "This code is not licensed under the MIT License.": [],
        "This work is NOT dedicated to the public domain.": [],
        "It is no longer released under the GPL, but is licensed under the BSD license.": [
            "BSD"
        ],
        "Licensed under the ISC license, which is similar to the MIT License.": ["ISC"],
        "It is available under the terms of the GNU Lesser\nGeneral Public License.": [
            "LGPL"
        ],
        "The history of the MIT license is hard to trace.": [],
        "MIT": [],
        "The packaging is licensed under the GPL, see the website.": ["GPL"],
        "This program is in the Public Domain.": ["public-domain"],
        "The minister's letter is in the public domain.": [],
    }
    assert detect_license_families(spark, model, expected) == expected


def test_ignores_licenses_mentioned_inside_full_license_text(spark, model):
    (opening, *_), (closing, *_) = FULL_TEXT_BOUNDARIES["GPL"]
    full_text = f"{opening}\nYou may combine it with works licensed under the GNU Affero General Public License.\n{closing}"
    with_extra_notice = f"{full_text}\nThe icons are licensed under CC BY 4.0."
    assert detect_license_families(spark, model, [full_text, with_extra_notice]) == {
        full_text: ["GPL"],
        with_extra_notice: ["CC-BY", "GPL"],
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system keeps no licence texts"
)
def test_classifies_system_license_files(spark, model):
    names = {
        file.read_text(): file.name.split("-")[0] for file in SYSTEM_LICENSES.iterdir()
    }
    expected = {
        text: [name.replace("CC0", "public-domain")] for text, name in names.items()
    }
    assert detect_license_families(spark, model, expected) == expected


def test_probabilities_match_sigmoid_of_summed_ngram_weights(model):
    for paragraph in UNSEEN_PARAGRAPHS:
        words = words_of(paragraph)
        ngrams = {
            " ".join(words[start : start + size])
            for size in (1, 2, 3)
            for start in range(len(words))
        }
        columns = {*model.index.features(pa.array(ngrams)).columns}
        logits = model.bias + sum(model.weights[column] for column in columns)
        expected = [1 / (1 + math.exp(-logit)) for logit in logits]
        assert model.probabilities(pa.array([paragraph]))[0] == pytest.approx(
            expected, abs=1e-4
        )


def test_training_and_scanning_do_not_truncate_long_paragraphs(spark):
    long_paragraph = generate_prose(Random(2), 200_000).replace("\n", " ")
    docs = create_df(
        spark,
        enumerate(
            [
                f"{long_paragraph} free of charge",
                f"{long_paragraph}. Licensed under the MIT License.",
            ]
        ),
    )
    with patch.object(
        licenses, "train_license_model", wraps=train_license_model
    ) as train_spy:
        rows = collect_sorted_by_id(
            scan_licenses(docs, learn_licenses(docs)).drop("text")
        )
    (training_features,), (suffix_features,) = train_spy.call_args.args[
        0
    ], extract_prose_features(["free of charge"], template_index())
    assert {*suffix_features} <= {*training_features} and [
        row.license for row in rows
    ] == ["none", "MIT"]


def test_classifies_templates_and_unseen_paragraphs(spark, model):
    expected = {
        text: family for family, texts in TEMPLATES.items() for text in texts
    } | UNSEEN_PARAGRAPHS
    rows = scan_licenses(create_df(spark, enumerate(expected)), model).collect()
    assert {row.text: row.license for row in rows} == expected


def test_detects_notices_in_long_prose_and_reports_offsets(spark, model):
    rng = Random(1)
    prefix, suffix = (generate_prose(rng, 300).replace("\n", " ") for _ in range(2))
    embedded = f"It {prefix} Licensed under the MIT License. {suffix}"
    standalone = "All rights reserved."
    text = f"Ünïcödé 😀\n\n{embedded}\nMore words.\n{standalone}"
    multi_license_row, null_row = collect_sorted_by_id(
        scan_licenses(create_df(spark, enumerate([text, None]), partitions=1), model)
    )
    assert (multi_license_row.license, multi_license_row.families) == (
        "multiple",
        ["MIT", "proprietary"],
    )
    assert [
        text[notice.start : notice.end] for notice in multi_license_row.notices
    ] == [embedded, standalone]
    assert (null_row.license, null_row.families, null_row.notices) == ("none", [], [])


def test_header_paragraphs_are_classified_together(spark, model):
    copyright_line = "Copyright (c) 2031 Frobnitz Ltd.\nAll rights reserved."
    bsd = TEMPLATES["BSD"][0]
    expected = {
        f"{copyright_line}\n\n{bsd}": ["BSD"],
        f"{copyright_line}\nThe appendix has terms of its own.\n{bsd}": [
            "BSD",
            "proprietary",
        ],
        f"{TEMPLATES['proprietary'][1]}\n{bsd}": ["BSD", "proprietary"],
        f"{bsd}\nThe icons are licensed under the Quux Public License.": [
            "BSD",
            "unknown",
        ],
        "\n#\n# ".join([copyright_line, *TEMPLATES["Apache"][:4]]): ["Apache"],
    }
    rows = scan_licenses(
        create_df(spark, enumerate(expected), partitions=1), model
    ).collect()
    assert {row.text: row.families for row in rows} == expected


def test_template_similarity_requires_matching_wording():
    assert template_similarity("Released under the MIT licence", "MIT") == 1
    assert template_similarity("Ask MIT for a license", "MIT") < MIN_SIMILARITY


def test_job_finds_all_notices_in_sample_tables_without_false_positives(
    spark, medium_dir
):
    keyword_to_family = {
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "GNU": "GPL",
        "MIT License": "MIT",
        "All rights": "proprietary",
    }
    documents = records(medium_dir, "documents")
    expected = {
        row.doc_id: [
            family
            for keyword, family in keyword_to_family.items()
            if keyword in row.text
        ]
        for row in documents
    }
    assert {
        row.doc_id: row.families
        for row in license_findings(spark, medium_dir).collect()
    } == expected
