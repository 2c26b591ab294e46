"""License detection tests on a small file tree. Copyright holders and custom terms are fictional."""

import math
import textwrap

import pytest

from tests.llm.corpus import assert_native_plan, random_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df
from varve.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATE_SCHEMA,
    standard_templates,
)
from varve.llm.licenses import UNRECOGNIZED, scan_licenses

FILE_SCHEMA = "doc_id long, path string, text string"


def make_license_text(license_id, line_prefix=""):
    """Return the license's longest template, rewrapped and preceded by a copyright notice."""
    text = max(
        (text for name, text in standard_templates() if name == license_id), key=len
    )
    lines = [
        "Copyright (c) 2020 Jo Example.",
        "All rights reserved.",
        *textwrap.wrap(text, 60),
    ]
    return "".join(f"{line_prefix}{line}\n" for line in lines)


def run_license_scan(spark, rows, **options):
    files = with_conflicting_columns(
        create_df(spark, FILE_SCHEMA, rows), "license", "folder", "match", "depth"
    )
    return scan_licenses(files, **options)


def test_detects_headers_and_notices_at_any_position(spark):
    expected = {
        make_license_text("BSD-3-Clause", "# ") + "import os\n": "BSD-3-Clause",
        make_license_text("BSD-2-Clause", "// ") + "int x;\n": "BSD-2-Clause",
        f"/*\n{make_license_text('LGPL-2.1', '  ')}*/\nint x;": "LGPL-2.1",
        make_license_text("GPL-2.0", "; "): "GPL-2.0",
        make_license_text("Apache-2.0", "-- "): "Apache-2.0",
        "// SPDX-License-Identifier: MPL-2.0\n": "MPL-2.0",
        f"{random_text(1, 30_000)}\nReleased under the MIT License.\n{random_text(2, 50)}": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Copyright 2020 Example Ltd. All rights reserved.": ALL_RIGHTS_RESERVED,
        "They lost their driving license under the bridge.": None,
        random_text(3, 200): None,
    }
    texts = list(expected)
    result = run_license_scan(
        spark, [(n, f"{n}.txt", text) for n, text in enumerate(texts)]
    )
    actual = {row.doc_id: row.declared for row in result.collect()}
    assert actual == dict(enumerate(expected.values()))
    assert_native_plan(result)


def test_detects_wrapped_headers_and_inline_notices(spark):
    prefix = random_text(1, 3_000)
    suffix = random_text(2, 3_000)
    cases = [
        (f"{prefix}. Released under the MIT License. {suffix}", "MIT"),
        (f"{prefix} licensed under CC BY-NC 4.0 {suffix}", "CC-BY-NC-4.0"),
        (f"{prefix}. They lost their driving license under the bridge. {suffix}", None),
    ]
    for license_id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"):
        header = make_license_text(license_id)
        for variant in (header, f'"""{header}"""\n', header.replace("\n", "\n\n")):
            cases.append((f"{prefix}\n{variant}{suffix}", license_id))
    rows = [(n, f"a/{n}.py", text) for n, (text, _) in enumerate(cases)]
    result = run_license_scan(
        spark, [*rows, (-1, "a/LICENSE", make_license_text("Apache-2.0"))]
    )
    actual = result.where("doc_id >= 0").orderBy("doc_id").collect()
    assert [(row.declared, row.license) for row in actual] == [
        (license_id, license_id or "Apache-2.0") for _, license_id in cases
    ]
    assert all(row.similarity > 0.99 for row in actual[3:])


def test_matches_long_template_in_full(spark):
    clauses = [f"{random_text(n, 25)}." for n in range(30)]
    terms = "\n\n".join([*clauses[:15], "This is the license.", *clauses[15:]])
    templates = create_df(spark, TEMPLATE_SCHEMA, [("Long", terms)])
    rows = [(1, "x.txt", "\n\n".join(["x = 1\n" * 500, terms, "y = 2\n" * 500]))]
    [row] = run_license_scan(spark, rows, templates=templates).collect()
    assert (row.declared, row.similarity) == ("Long", pytest.approx(1))


def test_files_inherit_license_from_nearest_ancestor_directory(spark, either_plan):
    cases = [
        (1, "a/LICENSE", make_license_text("MIT"), "MIT", None),
        (2, "a/src/deep/x.c", "int x;", "MIT", "a/LICENSE"),
        (2, "a/src/deep/x.c", "int x;", "MIT", "a/LICENSE"),
        (2, "a/src/deep/x.c", "// SPDX-License-Identifier: ISC", "ISC", None),
        (3, "a/lib/COPYING.txt", make_license_text("GPL-3.0"), "GPL-3.0", None),
        (4, "a/lib/LICENSE-NOTE", "Licensed under the MIT License.", "MIT", None),
        (None, "a/lib/y.c", None, "GPL-3.0", "a/lib/COPYING.txt"),
        (5, "a/lib2/license.py", "", "MIT", "a/LICENSE"),
        (6, "a/own/LICENCE.md", "Ask us for a licence first.", UNRECOGNIZED, None),
        (7, "a/own/z.c", "int z;", UNRECOGNIZED, "a/own/LICENCE.md"),
        (8, "ab/x.c", "int x;", None, None),
        (9, None, "int x;", None, None),
    ]
    result = run_license_scan(spark, [case[:3] for case in cases])
    actual = result.select("doc_id", "path", "license", "inherited_from")
    assert_same_rows(actual, [(*case[:2], *case[3:]) for case in cases])


def test_similarity_matches_tf_idf_cosine(spark):
    templates = create_df(
        spark, TEMPLATE_SCHEMA, [("A", "license one"), ("B", "license two")]
    )
    rows = [(1, "LICENSE", "License one more"), (2, "x/y", "")]
    rare_term_idf = 1 + math.log(2)
    cosine = math.sqrt((1 + 2 * rare_term_idf**2) / (3 + 2 * rare_term_idf**2))
    for row in run_license_scan(spark, rows, templates=templates).collect():
        assert (row.license, row.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_empty_input(spark):
    assert run_license_scan(spark, []).collect() == []
