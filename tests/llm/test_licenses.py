import random
import re

import pytest

from forgepulse.llm import licenses
from forgepulse.llm.license_notices import NOTICES
from forgepulse.llm.licenses import (
    find_licenses,
    load_license_templates,
    label_licenses,
)
from tests.building import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_in_order,
    prose,
    with_conflicting_columns,
)

TEMPLATES = [(name, text) for name, texts in NOTICES.items() for text in texts]


def shingles(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


def scan_licenses(docs_df):
    return label_licenses(
        docs_df, find_licenses(docs_df, load_license_templates(docs_df.sparkSession))
    )


@pytest.mark.parametrize(
    "options", [{}, {"index_rows_per_scan": 4_000}, {"rows_per_band": 2}], ids=str
)
def test_license_detection_matches_brute_force_comparison(spark, options):
    rng, texts = random.Random(6), []
    for seed, (_, notice) in enumerate(TEMPLATES * 4):
        noisy_notice = " ".join(
            word if rng.random() > 0.04 else "other" for word in notice.split()
        )
        texts.append(
            f"{prose(rng.randrange(14), seed)} {noisy_notice}\n{prose(rng.randrange(9), -seed)}"
        )
    expected = sorted(
        (doc_id, name, containment)
        for doc_id, text in enumerate(texts)
        for name, notice in TEMPLATES
        if (
            containment := len(shingles(notice) & shingles(text))
            / len(shingles(notice))
        )
        >= 0.8
    )
    matches_df = find_licenses(
        documents(spark, texts), load_license_templates(spark), **options
    )
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "license", "containment")
        == expected
    )


def test_distinguishes_notices_of_similar_licenses(spark):
    labeled_df = scan_licenses(
        documents(spark, [f"{prose(9, 1)}. {text.upper()}." for _, text in TEMPLATES])
    )
    assert collect_in_order(labeled_df, "licenses") == [[name] for name, _ in TEMPLATES]


BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


def test_detects_short_notices_and_untitled_license_texts(spark):
    expected = {
        "Apache License 2.0": ["Apache-2.0"],
        "GNU General Public License v3.0": ["GPL-3.0"],
        "GNU Lesser General Public License v3.0": ["LGPL-3.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        BSD_TEXT.format(""): ["BSD-2-Clause", "LicenseRef-BSD"],
        BSD_TEXT.format(THIRD_CLAUSE): ["BSD-3-Clause", "LicenseRef-BSD"],
        **{
            f"SPDX-License-Identifier: {name}": [name]
            for name in NOTICES
            if not name.startswith("LicenseRef")
        },
    }
    assert collect_in_order(
        scan_licenses(documents(spark, expected)), "licenses"
    ) == list(expected.values())


def test_uses_minimum_bands_for_target_false_negative_rate():
    for rows_per_band in (1, 2):
        band_miss_rate = 1 - licenses.MIN_SIMILARITY**rows_per_band
        num_bands = licenses.compute_num_bands(0.001, rows_per_band)
        assert band_miss_rate**num_bands <= 0.001 < band_miss_rate ** (num_bands - 1)


def test_handles_edge_cases_and_notices_at_end_of_long_text(spark):
    multi_license_text = (
        f"{prose(100_000, 1)}\nReleased under the MIT License. All rights\nreserved."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, multi_license_text),
        (20, multi_license_text),
        (None, "CC0 1.0"),
    ]
    labeled_df = scan_licenses(
        with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    )
    expected_matches = [
        (None, ["CC0-1.0"], 1),
        *[(20, ["LicenseRef-AllRightsReserved", "MIT"], 1)] * 2,
    ]
    assert (
        collect_sorted_tuples(labeled_df)
        == expected_matches[:1]
        + [(n, [], 0) for n in range(len(EDGE_CASE_TEXTS))]
        + expected_matches[1:]
    )


def test_handles_edge_case_templates_and_empty_inputs(spark):
    rows = [
        ("A", None),
        ("B", "two words"),
        ("C", "just two words"),
        ("C", "just two words"),
    ]
    templates_df = create_df(spark, rows, "license string, text string")
    docs_df = documents(spark, ["So, just two words"])
    assert collect_sorted_tuples(find_licenses(docs_df, templates_df)) == [
        (0, "C", 1, 1, 3)
    ]
    assert find_licenses(docs_df, templates_df.limit(0)).isEmpty()
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_query_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    scan_licenses(documents(spark, ["text"])).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
