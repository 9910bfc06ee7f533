"""The repositories and copyright holders here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

from headsign.llm import license_templates as texts
from headsign.llm.licenses import match_templates, scan_licenses
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"


def make_file_with_header(notice, comment_prefix):
    comment = textwrap.indent(
        f"Copyright 2024 Jane Doe. All rights reserved.\n{notice}", comment_prefix
    )
    return f"{comment}\n\n{generate_text(1, 300)}\n"


def test_similarities_match_reference_tfidf_cosine(spark):
    templates = texts.standard_templates()
    rng = random.Random(0)
    term_counts = [
        Counter(re.findall(r"[^\W_]+", text.lower())) for _, text in templates
    ]
    doc_freq = Counter(
        x
        for _, x in {
            (t[0], x) for t, terms in zip(templates, term_counts) for x in terms
        }
    )

    def compute_normalized_tfidf(terms):
        num_licenses = len(texts.NAMES) + 1
        idf = {x: math.log((num_licenses + 1) / (doc_freq[x] + 1)) + 1 for x in terms}
        vector = {x: math.sqrt(n) * idf[x] for x, n in terms.items()}
        return {
            x: weight / math.hypot(*vector.values()) for x, weight in vector.items()
        }

    passages = [
        [
            *(x for x in terms.elements() if rng.random() < 0.8),
            *["other"] * rng.randint(0, 2),
        ]
        for terms in term_counts * 2
    ]
    template_vectors = list(map(compute_normalized_tfidf, term_counts))
    similarities = [
        (
            n,
            name,
            sum(
                weight * template_vector.get(x, 0)
                for x, weight in passage_vector.items()
            ),
        )
        for n, passage_vector in enumerate(
            map(compute_normalized_tfidf, map(Counter, passages))
        )
        for (name, _), template_vector in zip(templates, template_vectors)
        if len(passage_vector.keys() & template_vector.keys()) >= 3
    ]
    passages_df = table(
        spark, enumerate(map(" ".join, passages)), "n int, passage string"
    )
    matches_df = match_templates(passages_df.select("n", "passage"), templates, 0.75)
    assert_same_rows(
        collect_sorted_rows(matches_df), [row for row in similarities if row[2] >= 0.75]
    )


def test_inline_notice_takes_precedence_over_nearest_license_file(spark):
    gpl = texts.GNU.format("General", "2")
    bsd = texts.BSD.format(texts.BSD_THIRD_CLAUSE)
    files = [
        (
            "a",
            "LICENSE.md",
            f"MIT License\n\nCopyright Jane Doe\n\n{texts.MIT}",
            "MIT",
            None,
        ),
        ("a", "src/deep/down/x.py", generate_text(2, 50), "MIT", "LICENSE.md"),
        (
            "a",
            "src/own.py",
            make_file_with_header(texts.APACHE, "# "),
            "Apache-2.0",
            None,
        ),
        ("a", "src/license.c", make_file_with_header(bsd, " * "), "BSD-3-Clause", None),
        (
            "a",
            "src/tag.c",
            "// SPDX-License-Identifier: LGPL-2.1\nint x;",
            "LGPL-2.1",
            None,
        ),
        ("a", "src/reserved.c", make_file_with_header("", "// "), "MIT", "LICENSE.md"),
        ("a", "vendor/COPYING", f"{generate_text(3, 900)}\n\n{gpl}", "GPL-2.0", None),
        ("a", "./vendor//lib/x.c", None, "GPL-2.0", "vendor/COPYING"),
        ("a", "vendor/lib/LICENSE", generate_text(4, 50), "GPL-2.0", "vendor/COPYING"),
        ("a", "vendored/x.c", "", "MIT", "LICENSE.md"),
        ("a", None, None, "MIT", "LICENSE.md"),
        (
            "b",
            "x.txt",
            f"{generate_text(5, 60_000)}. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            None,
        ),
        ("b", "y.txt", "© Jane Doe. All Rights Reserved", texts.PROPRIETARY, None),
        (
            "b",
            "z.txt",
            "The public library is under the bridge. Get a license.",
            None,
            None,
        ),
        ("b", "banner.sh", "# license\n" * 100_000, None, None),
        ("b", "de.txt", "Komm mit. Mit.", None, None),
        (None, "LICENSE", texts.ISC, "ISC", None),
        (None, "x.c", "", None, None),
        *[("b", "odd", text, None, None) for text in EDGE_CASE_TEXTS],
        *[("a", f"{n % 2 * n}/{n}.c", "", "MIT", "LICENSE.md") for n in range(400)],
    ]
    rows = [(n, *file) for n, file in enumerate(files)]
    rows += [rows[0], rows[2], (None, *files[3])]
    licenses_df = scan_licenses(table(spark, rows, FILES_SCHEMA)).drop("similarity")
    expected = [
        (n, repo, path, name, name and (inherited_from or path), bool(inherited_from))
        for n, repo, path, _, name, inherited_from in rows
    ]
    assert_same_rows(collect_sorted_rows(licenses_df), expected)


def test_detects_wrapped_header_without_line_comment_prefixes(spark):
    notices = {
        "MIT": texts.MIT,
        "BSD-2-Clause": texts.BSD.format(""),
        "BSD-3-Clause": texts.BSD.format(texts.BSD_THIRD_CLAUSE),
        "ISC": texts.ISC,
        "GPL-3.0": texts.GNU.format("General", "3"),
        "MPL-2.0": texts.MOZILLA,
    }
    header_formats = [
        "/*\n{}\n*/",
        'x = """{}"""',
        "<a><!-- {} --></a>",
        "\n{}\n",
        "{}",
    ]
    headers = [
        (
            name,
            header_format.format(
                "\n\n".join(textwrap.fill(part, 78) for part in paragraphs)
            ),
        )
        for name, notice in notices.items()
        for paragraphs in ([notice], re.split(r"(?<=[.:])\s+(?=[A-Z])", notice))
        for header_format in header_formats
    ]
    rows = [
        (n, "a", f"{n}.c", f"{generate_text(1, 40)}\n{text}\n{generate_text(2, 300)}")
        for n, (_, text) in enumerate(headers)
    ]
    licenses_df = scan_licenses(table(spark, rows, FILES_SCHEMA))
    expected = [(n, name, 1.0) for n, (name, _) in enumerate(headers)]
    assert_same_rows(
        collect_sorted_rows(licenses_df, "doc_id", "license", "similarity"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).isEmpty()
