"""Test licence detection on held-out phrasings. Copyright holders and notices are fictional."""

import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from repcadence.llm.licence_notices import (
    NOTICE_TEMPLATES,
    LICENCE_NAMES,
    NOTICES,
    render_notices,
)
from repcadence.llm.licence_scan import UNKNOWN, LicenceClassifier
from tests.comparing import to_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

HELD_OUT_EXAMPLES = {
    "This project is released under the MIT licence, see the file for details.": "MIT",
    "licensed under the APACHE LICENSE, version 2.0 (the 'License');": "Apache",
    "The library is released under the BSD 3-Clause License": "BSD",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Parts are licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3": "AGPL",
    "Photos are licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Text is available under CC BY-SA 4.0.": "CC-BY-SA",
    "Copyright 2031 Invented Press. All rights reserved.": "proprietary",
    "Licensed under the Moonbeam Public License, version 4.": UNKNOWN,
    "She renewed her fishing license under the new rules.": UNKNOWN,
    "The Apache helicopter was shown to the general public at MIT.": UNKNOWN,
    "All tables are reserved for the human rights conference.": UNKNOWN,
    "SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "SPDX-License-Identifier: LGPL-2.1-only": "LGPL",
    "License: MIT": "MIT",
    "This project is MIT licensed.": "MIT",
    "This project is not GNU GPLv3-licensed.": UNKNOWN,
    "Our fonts are offered under the Apache licence.": "Apache",
    "This is a story of the sea. It was told by a sailor. All rights reserved.": "proprietary",
    "Do not remove this line: licensed under the MIT License": "MIT",
    "Licensed under the Eclipse Public License, version 2.0.": UNKNOWN,
    "Licensed under the GNU Free Documentation License.": UNKNOWN,
    "Released under a GPL-compatible license.": UNKNOWN,
    "This code is not licensed under the MIT License.": UNKNOWN,
    "It isn't released under the terms of the MIT License or the GNU GPL.": UNKNOWN,
    "The tool is no longer available under the Apache License.": UNKNOWN,
    "None of these photos is licensed under CC BY 4.0.": UNKNOWN,
    "He studied under MIT professors, and his fees were covered by MIT grants.": UNKNOWN,
    "The fort came under Apache attack.": UNKNOWN,
}


@pytest.fixture(scope="module")
def classifier(spark):
    background_texts = [
        f"The {generate_text(n, 40)} is of this and under a" for n in range(100)
    ]
    return LicenceClassifier.fit(
        documents(spark, [*background_texts, *["All rights reserved."] * 50])
    )


def test_classifies_known_and_held_out_notices_within_documents(spark, classifier):
    training_examples = {
        notice: family for family, notices in NOTICES.items() for notice in notices
    }
    cases = training_examples | HELD_OUT_EXAMPLES
    texts = [
        f"{generate_text(1, 24)}\n{line}\n{generate_text(2, 24)}" for line in cases
    ]
    actual = to_sorted_tuples(
        classifier.scan(documents(spark, texts)), "doc_id", "licence"
    )
    assert dict(zip(cases, (licence for _, licence in actual))) == cases


def test_findings_report_line_numbers_and_require_notice_wording(spark, classifier):
    long_line = (
        generate_text(3, 50_000, per_line=50_000) + " Released under the MIT License."
    )
    text = f"{long_line}\n\nAll rights reserved.\nthe Apache License"
    row = classifier.scan(documents(spark, [text])).first()
    assert row.families == ["MIT", "proprietary"] and row.probability > 0.9
    assert [(f.line, f.family, f.confirmed) for f in row.findings] == [
        (0, "MIT", True),
        (2, "proprietary", True),
        (3, "Apache", False),
    ]


@pytest.mark.parametrize("line_break", ["\n", " \r\n"])
def test_detects_multiline_notices(spark, classifier, line_break):
    header = [
        " * Moonbeam tools, by Invented Press, are licensed under the GNU Lesser",
        " * General Public License, version 3.",
        " *",
        " * Moonbeam icons, drawn by Invented Studio, are released under the",
        " * MIT License.",
    ]
    row = classifier.scan(documents(spark, [line_break.join(header)])).first()
    assert [(f.line, f.family, f.confirmed) for f in row.findings] == [
        (0, "LGPL", True),
        (3, "MIT", True),
    ]


def detect_licence_families(spark, classifier, texts):
    scanned_df = classifier.scan(documents(spark, texts))
    return [
        families for _, families in to_sorted_tuples(scanned_df, "doc_id", "families")
    ]


def test_detects_notice_at_any_wrap_width(spark, classifier):
    notice = f"{generate_text(1, 30)} is distributed under the GNU Lesser General Public License."
    texts = [
        textwrap.fill(notice, width, break_long_words=False)
        for width in range(1, 200, 3)
    ]
    texts += [
        textwrap.indent(text, "// ").replace("\n", " " * 150 + "*\n") for text in texts
    ]
    assert detect_licence_families(spark, classifier, texts) == [["LGPL"]] * len(texts)


def test_detects_multiple_licences_in_one_paragraph(spark, classifier):
    texts = [
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
        "Released under the MIT License Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: MIT OR Apache-2.0",
        "Licensed under the Apache License, Version 2.0, or the MIT License, at your option.",
        "Not licensed under the GPL, but under the MIT License; art under the Apache License.",
    ]
    assert detect_licence_families(spark, classifier, texts) == [
        ["Apache", "MIT"]
    ] * len(texts)


def test_detects_held_out_templates_and_ignores_held_out_families(spark):
    held_out_families = ("LGPL", "MPL", "CC-BY-SA", "CC-BY-NC")
    held_out_templates = NOTICE_TEMPLATES[1:5]
    train_templates = [
        template for template in NOTICE_TEMPLATES if template not in held_out_templates
    ]
    train_notices = {
        f: render_notices(names, train_templates)
        for f, names in LICENCE_NAMES.items()
        if names and f not in held_out_families
    }
    cases = {
        notice: [family]
        for family in train_notices
        for notice in render_notices(LICENCE_NAMES[family], held_out_templates)
    }
    cases |= {notice: [] for family in held_out_families for notice in NOTICES[family]}
    actual = detect_licence_families(
        spark, LicenceClassifier.fit(documents(spark, []), train_notices), list(cases)
    )
    assert not [
        notice
        for notice, predicted in zip(cases, actual)
        if predicted not in ([], cases[notice])
    ]
    assert sum(map(len, actual)) >= 0.9 * sum(map(len, cases.values()))


def test_probabilities_match_brute_force_window_scoring(spark, classifier):
    texts = [
        *HELD_OUT_EXAMPLES,
        *(f"{generate_text(1, 9)} {notices[-1]}" for notices in NOTICES.values()),
    ]
    expected = Counter()
    for doc_id, text in enumerate(texts):
        for sentence in re.split(r"[.!?]\s", text.lower().replace("licenc", "licens")):
            words = [
                w
                for w in re.findall("cc0|[a-z]+", sentence)
                if w not in ("the", "a", "an")
            ]
            for window in (
                words[max(start, 0) : start + 8] for start in range(-7, len(words))
            ):
                ngrams = {*window, *map(" ".join, zip(window, window[1:]))} & {
                    *classifier.weights
                }
                logit_terms = [
                    classifier.intercepts,
                    *map(classifier.weights.get, ngrams),
                ]
                exp_logits = np.exp(np.sum(logit_terms, axis=0))
                for family, probability in zip(
                    NOTICES, exp_logits[1:] / exp_logits.sum()
                ):
                    expected[doc_id, family, round(probability, 6)] += (
                        probability >= 0.5
                    )
    predictions = classifier.predictions(documents(spark, texts)).collect()
    assert (
        Counter((p.key.doc_id, p.family, round(p.probability, 6)) for p in predictions)
        == expected
    )


def test_scan_preserves_edge_case_rows_without_python_udfs(spark, classifier):
    notices = [(doc_id, "All rights reserved.") for doc_id in (9, 9, None)]
    scanned_df = classifier.scan(documents(spark, [*EDGE_CASE_TEXTS, *notices]))
    assert to_sorted_tuples(scanned_df, "doc_id", "licence", "families") == [
        (None, "proprietary", ["proprietary"]),
        *((doc_id, UNKNOWN, []) for doc_id in range(len(EDGE_CASE_TEXTS))),
        *[(9, "proprietary", ["proprietary"])] * 2,
    ]
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_and_custom_notices(spark):
    model = LicenceClassifier.fit(
        documents(spark, []), {"house": ["For our staff's eyes only."]}
    )
    assert model.scan(documents(spark, [])).isEmpty()
    assert (
        model.scan(documents(spark, ["for our staff's eyes only"])).first().licence
        == "house"
    )
