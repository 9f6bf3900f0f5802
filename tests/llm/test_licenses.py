import math
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from backhaul.llm.license_templates import TEMPLATES
from backhaul.llm.licenses import PROPRIETARY, UNKNOWN, scan_licenses
from tests.llm.corpora import (
    to_multiset,
    random_text,
    make_df,
    with_conflicting_columns,
)

FULL_TEXT = dict(reversed(TEMPLATES))


def scan(rows, **options):
    return scan_licenses(
        with_conflicting_columns(
            make_df(rows, "doc_id long, path string, text string")
        ),
        **options,
    )


def test_file_uses_own_license_or_inherits_from_nearest_directory():
    # The projects and copyright holders are fictional.
    header = "".join(f"# {line}\n" for line in FULL_TEXT["Apache-2.0"].splitlines())
    rows = [
        (
            1,
            "/a/LICENSE",
            f"MIT License\n\nCopyright (c) 2020 Kim Example\n\n{FULL_TEXT['MIT']}",
        ),
        (2, "a/src/deep/main.py", "print('hello')"),
        (
            3,
            "a/src/vendored.py",
            f"# Copyright 2019 Example Ltd\n#\n{header}\nimport os\n",
        ),
        (
            4,
            "a/lib/COPYING.txt",
            f"Copyright 2001 Example.\nAll rights reserved.\n\n{FULL_TEXT['BSD-3-Clause']}",
        ),
        (5, "a/lib/x/y.c", None),
        (6, "a/library/z.c", "// We should talk about the license of this."),
        (7, "a/own/LICENSE.md", "Ask Kim first."),
        (8, "a/own/license.py", ""),
        (9, "b/LICENSE-MIT", FULL_TEXT["MIT"]),
        (10, "b/LICENSE-BSD", FULL_TEXT["BSD-2-Clause"]),
        (11, "b/lib.rs", "fn main() {}"),
        (12, "c/orphan.txt", "nothing"),
        (13, None, f"{random_text(Random(11), 30_000)}\nLicensed under CC BY-NC 4.0."),
        (None, "a/twice", "x"),
        (None, "a/twice", "x"),
    ]
    assert to_multiset(
        scan(rows).select("doc_id", "license", "origin", "inherited", "inherited_from")
    ) == to_multiset(
        [
            (1, "MIT", "license_file", "MIT", "a"),
            (2, "MIT", "inherited", "MIT", "a"),
            (3, "Apache-2.0", "header", "MIT", "a"),
            (4, "BSD-3-Clause", "license_file", "BSD-3-Clause", "a/lib"),
            (5, "BSD-3-Clause", "inherited", "BSD-3-Clause", "a/lib"),
            (6, "MIT", "inherited", "MIT", "a"),
            (7, UNKNOWN, "license_file", UNKNOWN, "a/own"),
            (8, UNKNOWN, "inherited", UNKNOWN, "a/own"),
            (9, "MIT", "license_file", "BSD-2-Clause AND MIT", "b"),
            (10, "BSD-2-Clause", "license_file", "BSD-2-Clause AND MIT", "b"),
            (11, "BSD-2-Clause AND MIT", "inherited", "BSD-2-Clause AND MIT", "b"),
            (12, None, None, None, None),
            (13, "CC-BY-NC-4.0", "header", None, None),
            *[(None, "MIT", "inherited", "MIT", "a")] * 2,
        ]
    )


def test_identifies_every_template_embedded_in_text():
    rows = [
        (doc_id, "file", f"w1 w2 w3\n{text.upper()}\nw4 w5")
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    assert to_multiset(scan(rows).select("doc_id", "license")) == to_multiset(
        enumerate(name for name, _ in TEMPLATES)
    )


def test_scores_by_tfidf_cosine_similarity_and_breaks_ties_by_name():
    templates = [
        *((name, "license to share and share alike") for name in "BA"),
        ("C", "no license"),
    ]
    text = "a license to share and share widely"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *map(" ".join, pairwise(words))])

    def vectorize(text):
        doc_freq = {
            term: sum(term in count_terms(template) for _, template in templates) or 3
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / doc_freq[term]))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    similarity = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(text).items()
    )
    actual_df = scan([(1, "LICENSE", text), (2, "x/y", None)], templates=templates)
    assert to_multiset(actual_df["license", "score", "inherited_from"]) == to_multiset(
        [("A", round(similarity, 6), ""), ("A", None, "")]
    )


def test_unknown_licenses_and_versions_are_not_misclassified_and_block_inheritance():
    copyright_notice = "Copyright 2020 The Authors. All rights reserved."
    expected = {
        f"// {copyright_notice}\n// Use of this source code is governed by a BSD-style\n// license.": UNKNOWN,
        copyright_notice: "BSD-3-Clause",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-NC 3.0.": UNKNOWN,
        "Licensed under the Apache License, Version 1.1.": UNKNOWN,
        "This work is licensed under the GNU General Public License, version 1.": UNKNOWN,
        "This work is licensed under the Zope Public License, Version 2.0.": UNKNOWN,
        f"{FULL_TEXT['MIT']} The Software shall be used for Good, not Evil.": UNKNOWN,
        "/* SPDX-License-Identifier: EPL-2.0 */": "EPL-2.0",
        f"<!-- SPDX-License-Identifier: MIT OR Apache-2.0-->\n{copyright_notice}": "MIT OR Apache-2.0",
    }
    rows = [(doc_id, "a/file", text) for doc_id, text in enumerate(expected)]
    rows += [
        (-1, "a/LICENSE", FULL_TEXT["BSD-3-Clause"]),
        (-2, "b/file", copyright_notice),
        (-3, "c/LICENSE", copyright_notice),
    ]
    rows += [
        (
            -4,
            "d/COPYING",
            f"GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\nw1 w2\n{FULL_TEXT['MIT']}",
        )
    ]
    extra_expected = [
        (-1, "BSD-3-Clause"),
        (-2, PROPRIETARY),
        (-3, PROPRIETARY),
        (-4, "GPL-2.0 AND MIT"),
    ]
    assert to_multiset(scan(rows).select("doc_id", "license")) == to_multiset(
        [*enumerate(expected.values()), *extra_expected]
    )


def test_system_license_files_are_identified_or_marked_unknown():
    expected = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    expected |= {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    }
    expected |= dict.fromkeys(
        ["Artistic", "GFDL-1.2", "GFDL-1.3", "GPL-1", "LGPL-2", "MPL-1.1"], UNKNOWN
    )
    files = [
        file
        for file in Path("/usr/share/common-licenses").glob("*")
        if file.name in expected
    ]
    if not files:
        pytest.skip("this system ships no licence texts")
    actual_df = scan([(0, f"{file.name}/LICENSE", file.read_text()) for file in files])
    assert dict(actual_df.select("inherited_from", "license").collect()) == {
        file.name: expected[file.name] for file in files
    }


def test_random_directory_tree_matches_reference_scoring_and_inheritance():
    def count_terms(text):
        words = [
            word.removesuffix(".0")
            for word in re.findall(r"[a-z]+|\d+(?:\.\d+)*", text.lower())
        ]
        return Counter([*words, *map(" ".join, pairwise(words))])

    def vectorize(text):
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(5 / (doc_freq[t] or 5)))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def match_license(text):
        similarities = [
            (
                sum(
                    w * vectorize(template).get(t, 0)
                    for t, w in vectorize(text).items()
                ),
                name,
            )
            for name, template in templates
        ]
        score, name = max(similarities)
        return (
            (name, round(score, 6))
            if score >= 0.7 and "license" in text
            else (None, None)
        )

    def generate_noisy_license():
        words = rng.choice(templates)[1].split()
        return " ".join(
            word if rng.random() < 0.85 else rng.choice(vocabulary) for word in words
        )

    # These license templates use a synthetic vocabulary.
    rng = Random(20)
    vocabulary = ["".join(rng.choices("bdfgklo", k=5)) for _ in range(60)]
    templates = [
        (name, " ".join(["license", *rng.choices(vocabulary, k=25)]))
        for name in "ABCDE"
    ]
    doc_freq = Counter(term for _, text in templates for term in count_terms(text))
    directories = [tuple(rng.choices("xyz", k=rng.randint(1, 5))) for _ in range(150)]
    files = [
        (
            directory,
            "file" if n % 6 else "LICENSE",
            generate_noisy_license() * (n % 3 == 0),
        )
        for n, directory in enumerate(directories)
    ]

    expected = []
    for doc_id, (directory, name, text) in enumerate(files):
        ancestors = [directory[:depth] for depth in range(len(directory), -1, -1)]
        ancestor_licenses = [
            {
                match_license(t)[0] or UNKNOWN
                for d, n, t in files
                if d == ancestor and n == "LICENSE"
            }
            for ancestor in ancestors
        ]
        inherited = next(
            (" AND ".join(sorted(names)) for names in ancestor_licenses if names), None
        )
        expected.append(
            (
                doc_id,
                match_license(text)[0] or (UNKNOWN if name == "LICENSE" else inherited),
                match_license(text)[1],
            )
        )
    rows = [
        (doc_id, "/".join([*directory, name]), text)
        for doc_id, (directory, name, text) in enumerate(files)
    ]
    assert to_multiset(
        scan(rows, templates=templates).select("doc_id", "license", "score")
    ) == to_multiset(expected)


def test_empty_input_returns_empty_result():
    assert scan([]).isEmpty()


def test_rejects_template_without_license_keyword():
    with pytest.raises(ValueError, match="Own"):
        scan([], templates=[("Own", "do as you like")])


def test_detects_license_at_end_of_long_notice_file():
    name, license_text = next(
        template for template in TEMPLATES if len(template[1]) > 300
    )
    copyright_lines = "\n".join(
        f"Copyright {year} the authors of the software" for year in range(10_000)
    )
    rows = [(1, "NOTICE", f"{copyright_lines}\nzebra giraffe okapi\n{license_text}")]
    assert (
        scan_licenses(make_df(rows, "doc_id long, path string, text string"))
        .first()
        .license
        == name
    )
