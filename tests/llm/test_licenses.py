from __future__ import annotations

import textwrap

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
)
from tillstone.llm.license_model import (
    UNKNOWN,
    extract_ngrams,
    standard_model,
    generate_training_notices,
    extract_words,
)
from tillstone.llm.licenses import scan_licenses

# Synthetic paragraphs, worded differently from the training examples.
CASES = {
    "This library is licensed under the Apache License, Version 2.0 (the 'License').": [
        "Apache"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Photo by a friend, licenced under CC BY-NC-SA 4.0": ["CC-BY-NC-SA"],
    "All articles are released under the Creative Commons Attribution-ShareAlike 4.0 licence.": [
        "CC-BY-SA"
    ],
    "The tool is distributed under the terms of the GNU Lesser General Public License.": [
        "LGPL"
    ],
    "OUR CODE IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2!": ["GPL"],
    "(c) 2020 Acme. All rights reserved. Licensed under the MIT License.": ["MIT"],
    "© Muster GmbH. Alle Rechte vorbehalten.": ["proprietary"],
    "Released under the MIT License.\n\nPictures: all rights reserved.\nLicense: MIT": [
        "MIT",
        "proprietary",
    ],
    "Sie geht mit ihm, und er mit ihr.": [],
    "The Apache lived in the south-west.": [],
    "Licensed under the Acme Community License.": [],
    "Our bar is fully licensed and open to the general public.": [],
}


def test_detects_license_notices_and_ignores_incidental_mentions(spark):
    rows = scan_licenses(documents(spark, list(CASES))).collect()
    assert {row.text: row.licenses for row in rows} == CASES


# The opening paragraphs of public licenses and their standard file headers.
HEADERS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    ' associated documentation files (the "Software"), to deal in the Software without restriction.',
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met:",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
    " General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at"
    " your option) any later version.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
}


def test_wrapped_headers_are_parsed_as_one_paragraph(spark):
    expected = {
        line_end.join(
            textwrap.wrap(
                header, width, initial_indent=prefix, subsequent_indent=prefix
            )
        ): [family]
        for family, header in HEADERS.items()
        for width in (56, 64, 72, 80, 100)
        for prefix, line_end in (("", "\n"), ("# ", "\n"), (" * ", "\r\n"))
    }
    rows = scan_licenses(documents(spark, list(expected))).collect()
    assert {row.text: row.licenses for row in rows} == expected
    assert {notice.paragraph for row in rows for notice in row.notices} == {0}


def test_splits_paragraphs_on_sentence_ends_labels_and_empty_comment_lines(spark):
    mit_notice = "The code in this folder is released under the MIT License"
    suffixes = (
        ".\nLicensed under CC BY-SA 4.0",
        "\n# License: CC BY-SA 4.0",
        "\n#\n# Licensed under CC BY-SA 4.0",
    )
    rows = scan_licenses(
        documents(spark, [mit_notice + suffix for suffix in suffixes])
    ).collect()
    assert [row.licenses for row in rows] == [["CC-BY-SA", "MIT"]] * len(suffixes)


def test_all_rights_reserved_in_bsd_header_is_not_classified_as_proprietary(spark):
    gaps = ("\n", "\n\n", "\n" + f"{generate_text(1, 9)}.\n" * 5)
    texts = [
        f"Copyright 2020 Acme.\nAll rights reserved.{gap}{HEADERS['BSD']}"
        for gap in gaps
    ]
    rows = scan_licenses(documents(spark, texts)).collect()
    assert [row.licenses for row in rows] == [["BSD"], ["BSD"], ["BSD", "proprietary"]]


def probabilities(text: str) -> np.ndarray:
    model = standard_model()
    words = extract_words(text)
    weights = [
        model.weights[ngram]
        for n in (1, 2, 3)
        for ngram in extract_ngrams(words, n)
        if ngram in model.weights
    ]
    exp_logits = np.exp(np.sum([model.bias, *weights], axis=0))
    return exp_logits / exp_logits.sum()


def test_model_is_sparse_accurate_and_calibrated_on_held_out_examples():
    texts, families = zip(*generate_training_notices(per_family=30, seed=99))
    model = standard_model()
    probs = np.array([probabilities(text) for text in texts])
    accuracy = (np.array(model.classes)[probs.argmax(axis=1)] == families).mean()
    assert accuracy > 0.96 and len(model.weights) < 500
    assert probs.max(axis=1).mean() == pytest.approx(accuracy, abs=0.05)
    assert probs[:, 0].mean() == pytest.approx(
        families.count(UNKNOWN) / len(families), abs=0.03
    )


def test_spark_probabilities_match_local_model(spark):
    texts = [text for text, _ in generate_training_notices(per_family=4, seed=5)]
    for row in scan_licenses(documents(spark, texts), min_probability=0).collect():
        probs = probabilities(row.text)
        expected = [
            (standard_model().classes[probs.argmax()], pytest.approx(probs.max()))
        ] * bool(probs.argmax())
        assert [
            (notice.family, notice.probability) for notice in row.notices
        ] == expected


def test_finds_no_license_in_edge_cases_and_detects_notice_at_end_of_long_text(spark):
    long_text = f"{generate_text(1, 50)}\n" * 2000 + "Released under the MIT License."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "notices", "licenses", "family"
    )
    *edge_cases, long_row, duplicate_row = scan_licenses(docs).collect()
    assert [(row.notices, row.licenses, row.family) for row in edge_cases] == [
        ([], [], "mine")
    ] * len(EDGE_CASE_TEXTS)
    assert long_row == duplicate_row
    assert [
        (notice.paragraph, notice.family, notice.confirmed)
        for notice in long_row.notices
    ] == [(2000, "MIT", True)]
    assert scan_licenses(docs.limit(0)).collect() == []
