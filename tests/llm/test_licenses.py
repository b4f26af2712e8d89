"""Test that license detection ignores formatting but requires the wording to match."""

import hashlib
import re
import textwrap
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callsift.llm.license_texts import ALL_RIGHTS_RESERVED, TEXTS, UNKNOWN
from callsift.llm.licenses import (
    EQUIVALENTS,
    fingerprint_catalogue,
    known_licenses,
    license_digests,
    scan_licenses,
)
from callsift.llm.long_licenses import known_digests
from callsift.llm.queries import document_licenses
from callsift.operators import lookup
from tests.builders import to_multiset, collect_sorted
from tests.llm import corpora as c

CATALOGUE_SCHEMA = "license_id string, text string"
MIT, BSD = TEXTS["MIT"], TEXTS["BSD-3-Clause"]

# Debian's directory of published license texts, and the license ID for each file.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LICENSE_FILES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
    "Artistic": "Artistic-1.0-Perl",
}
requires_system_licenses = pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason=f"no texts in {SYSTEM_LICENSES_DIR}"
)


def load_license_variants():
    """Yield each long license's full text and terms section, both as published and unwrapped."""
    for name, license_id in LICENSE_FILES.items():
        text = (SYSTEM_LICENSES_DIR / name).read_text()
        terms = re.findall(
            r"(?s)TERMS AND CONDITIONS.*END OF TERMS AND CONDITIONS", text
        )
        for part in text, *terms:
            yield license_id, part
            yield license_id, re.sub(
                r"(?<=\S) *\n *(?=[a-z]|\d+[.)]  [A-Z])", " ", part
            )


def rewrap_paragraphs(text, width):
    """Rewrap each paragraph to ``width``, inlining lists and leaving copyright lines unchanged."""
    parts = re.split(r"(\n\s*\n|(?im:^ *copyright [(\[].*\n))", text)
    parts[::2] = [
        textwrap.fill(" ".join(part.split()), width, break_long_words=False) + "\n"
        for part in parts[::2]
    ]
    return "".join(parts)


def strip_inline_list_markers(line):
    marker_prefixes = (
        *".,;: ",
        *"and article clause exhibit or paragraph section through".split(),
    )

    def replace_marker(match):
        prefix = line[max(match.start() - 9, 0) : match.start()]
        should_strip = (
            match[1] or prefix.endswith(marker_prefixes) and not prefix.endswith("v.")
        )
        return "" if should_strip else match[0]

    return re.sub(
        r" (\(?)(\d\d?|[a-z]|[ivx]{2,4})[.)](?=\s\D|\s?$)", replace_marker, line
    )


def reference_canonical_text(text):
    lines = []
    for line in (text or "").lower().replace(" & ", " and ").split("\n"):
        line = re.sub(r"^(?:[^\w©]|_)*", "", line)
        if not re.match(r"copyright[\s:]*(\(c\)|©|\d{4}|[\[<{])|©|c\)\s*\d{4}", line):
            line = re.sub(r"^(\d\d?|[a-z]|[ivx]{2,4})[.)](?=\s+\D|\s*$)", "", line)
            line = strip_inline_list_markers(line)
            lines.append("".join(f" {word}" for word in re.findall(r"[^\W_]+", line)))
    canonical = "".join(line or "\n" for line in lines)
    for variant, replacement in EQUIVALENTS.items():
        canonical = canonical.replace(f" {variant}", f" {replacement}")
    canonical = canonical.replace("\n", "")
    canonical = canonical.replace(" all rights reserved", "") or canonical
    canonical = re.sub(
        "(neither the name).{1,200}?( may be used to endorse)",
        r"\1 holder\2",
        canonical,
    )
    canonical = re.sub(
        "(software is provided by).{1,200}?( as is and any)", r"\1 holder\2", canonical
    )
    return re.sub(
        "(in no event shall).{1,200}?( be liable)", r"\1 holder\2", canonical
    ).strip()


def test_matches_full_texts_paragraphs_and_lines(spark, documents, rng):
    # The copyright holders are fictional.
    british_mit = MIT.replace("sublicense", "sub-licence").replace("NONINF", "NON-INF")
    lettered_bsd = BSD.replace("1.", "(a)").replace("2.", "(b)").replace("3.", "*")
    full_text_cases = {
        "MIT Licence\r\n\r\nCopyright © 2031 Nobody\r\n\r\n"
        + MIT.replace("\n", "\r\n"): "MIT",
        "/*\n * (c) 1999 Nobody\n"
        + textwrap.indent(textwrap.fill(MIT, 17), " * ")
        + "*/": "MIT",
        british_mit.upper().replace('"', "“").replace(" AND ", " & "): "MIT",
        f"Copyright 2031, Nobody.\nAll rights reserved.\n\n{lettered_bsd}": "BSD-3-Clause",
        TEXTS["BSD-2-Clause"].replace(
            "COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"
        ): "BSD-2-Clause",
    }
    embedded_cases = {
        f"Some code.\n\n{TEXTS['Apache-2.0']}\nMore code.": ["Apache-2.0"],
        "# SPDX-License-Identifier: ISC\nLICENCED under CC BY-NC 4.0!": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        c.random_text(rng, 200_000) + "\nAll rights reserved.": [ALL_RIGHTS_RESERVED],
        "Not licensed under the MIT License.": [],
        MIT.replace("without restriction", "with restriction"): [],
        MIT + "The Software shall be used for nothing.": [],
    }
    docs = c.with_conflicting_columns(
        documents(enumerate([*full_text_cases, *embedded_cases]))
    )
    result = scan_licenses(docs, known_licenses(spark))
    matches = collect_sorted(result, "doc_id", "whole_text_license", "licenses")
    assert [license_id for license_id, _ in matches] == [
        *full_text_cases.values(),
        *[None] * len(embedded_cases),
    ]
    assert [licenses for _, licenses in matches[len(full_text_cases) :]] == list(
        embedded_cases.values()
    )


def test_custom_catalogue_without_broadcast_handles_edge_cases(
    table, documents, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
    custom_licenses = [
        ("B", "The same row, twice."),
        ("A", "the same\nrow twice"),
        ("C", "?"),
        ("D", None),
    ]
    catalogue = table(
        [*custom_licenses, (None, "a row without an id")], CATALOGUE_SCHEMA
    )
    result = scan_licenses(
        documents(c.EDGE_CASE_ROWS), c.with_conflicting_columns(catalogue)
    )
    digest = hashlib.sha256(b"the same row twice").hexdigest()
    assert result.count() == len(c.EDGE_CASE_ROWS)
    assert to_multiset(result.filter("size(licenses) > 0")) == {
        (9005, digest, "A", ("A", "B")): 2
    }
    assert result.filter("digest IS NULL").count() == 4


def test_each_builtin_digest_maps_to_one_license(spark):
    assert (
        license_digests(known_licenses(spark)).filter("size(license_ids) > 1").isEmpty()
    )


def test_handles_empty_inputs(table, documents):
    assert scan_licenses(documents([]), table([("A", "a")], CATALOGUE_SCHEMA)).isEmpty()
    assert (
        scan_licenses(documents([(1, "a")]), table([], CATALOGUE_SCHEMA))
        .first()
        .licenses
        == []
    )


def test_detects_all_license_notices_in_corpus(spark, recorded):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc["doc_id"],
            [name for line, name in notices.items() if line in doc["text"].split("\n")],
        )
        for doc in pq.read_table(f"{recorded('sf0.01')}/documents.parquet").to_pylist()
    ]
    result = document_licenses(spark, recorded("sf0.01")).select("doc_id", "licenses")
    assert to_multiset(result) == to_multiset(expected)


@requires_system_licenses
def test_builtin_digests_match_published_texts(table):
    computed = fingerprint_catalogue(
        table(load_license_variants(), CATALOGUE_SCHEMA)
    ).distinct()
    assert to_multiset(computed) == to_multiset(
        [entry[name] for name in computed.columns] for entry in known_digests()
    )


@requires_system_licenses
def test_detects_standalone_and_embedded_long_licenses(spark, documents, rng):
    files = {**LICENSE_FILES, "BSD": "BSD-3-Clause"}
    texts = {files[name]: (SYSTEM_LICENSES_DIR / name).read_text() for name in files}
    expected = {}
    # After editing, two texts still say "all rights reserved" and one still quotes its standard header.
    matches_after_edit = {
        "BSD-3-Clause": [UNKNOWN],
        "MPL-1.1": [UNKNOWN],
        "MPL-2.0": ["MPL-2.0"],
    }
    for license_id, text in texts.items():
        expected[text] = license_id, [license_id]
        expected[textwrap.indent(text, "// ", bool)] = license_id, [license_id]
        expected[f"{c.random_text(rng, 500)}\n\n{text}\n{c.random_text(rng, 9)}"] = (
            None,
            [license_id],
        )
        expected[re.sub("(?i) any ", " some ", text)] = None, matches_after_edit.get(
            license_id, []
        )
    expected["\n".join(texts.values())] = None, sorted(texts)
    expected[texts["Apache-2.0"].partition("APPENDIX")[0]] = None, ["Apache-2.0"]
    expected[texts["GPL-2.0-only"].replace("Franklin", "Another")] = None, [
        "GPL-2.0-only"
    ]
    result = scan_licenses(documents(enumerate(expected)), known_licenses(spark))
    assert collect_sorted(result, "doc_id", "whole_text_license", "licenses") == list(
        expected.values()
    )


@requires_system_licenses
def test_detects_long_licenses_regardless_of_line_wrapping(spark, documents, rng):
    expected = {}
    for name, license_id in {**LICENSE_FILES, "BSD": "BSD-3-Clause"}.items():
        text = (SYSTEM_LICENSES_DIR / name).read_text()
        for width in *range(40, 121, 7), 10_000:
            expected[rewrap_paragraphs(text, width)] = license_id, [license_id]
        comment = textwrap.indent(rewrap_paragraphs(text, 72), " * ")
        expected[f"{c.random_text(rng, 50)}\n{comment}\n{c.random_text(rng, 9)}"] = (
            None,
            [license_id],
        )
    result = scan_licenses(documents(enumerate(expected)), known_licenses(spark))
    assert collect_sorted(result, "doc_id", "whole_text_license", "licenses") == list(
        expected.values()
    )


def test_ignores_line_breaks_between_words(table, documents):
    # The license is fictional.
    text = (
        "Version 2. The copyright owner allows (a) non-commercial use; b) a sub-licence under "
        "section 7. Pay 5 per cent within 30 days. All rights reserved. That is all."
    )
    wrapped = [
        f"{text[:pos]}\n{text[pos + 1 :]}"
        for pos, char in enumerate(text)
        if char == " "
    ][1:]
    edited = [
        text.replace("2.", "3."),
        text.replace("30", "60"),
        text.replace("5", "6"),
    ]
    result = scan_licenses(
        documents(enumerate(wrapped + edited)), table([("A", text)], CATALOGUE_SCHEMA)
    )
    assert (
        collect_sorted(result, "doc_id", "whole_text_license")
        == ["A"] * len(wrapped) + [None] * 3
    )


def test_detects_full_license_with_any_copyright_holder_or_leading_text(
    spark, documents
):
    # The copyright holders are fictional.
    custom_bsd = BSD.replace("the copyright holder nor", "Nobody & Sons,\nInc. nor")
    custom_bsd = custom_bsd.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "NOBODY")
    custom_bsd = custom_bsd.replace(
        "THE COPYRIGHT HOLDER OR\nCONTRIBUTORS", "NOBODY OR ITS SONS"
    )
    spaced_mit = MIT.replace(":\nThe", ":\n\nThe").replace(".\nTHE", ".\n\nTHE")
    expected = {
        f"Copyright 2031 Nobody\n\nAll rights reserved.\n\n{custom_bsd}\nSome code.": [
            "BSD-3-Clause"
        ],
        f"Our código is free.\n{spaced_mit}": ["MIT"],
        f"Our code is free. {spaced_mit}\n{custom_bsd}": ["BSD-3-Clause", "MIT"],
        f"No{spaced_mit}": [],
        f"All rights reserved.\n{spaced_mit.replace('free of charge', 'for a fee')}": [
            UNKNOWN
        ],
    }
    result = scan_licenses(documents([*enumerate(expected)] * 2), known_licenses(spark))
    assert to_multiset(result.select("doc_id", "licenses")) == to_multiset(
        [*enumerate(expected.values())] * 2
    )


def test_digests_match_reference_canonicalization(spark, documents, recorded):
    texts = pq.read_table(f"{recorded('sf0.01')}/documents.parquet")["text"].to_pylist()
    texts += [
        *TEXTS.values(),
        *(file.read_text() for file in SYSTEM_LICENSES_DIR.glob("*")),
        None,
    ]
    result = scan_licenses(documents(enumerate(texts)), known_licenses(spark))
    canonical_forms = [reference_canonical_text(text).encode() for text in texts]
    expected = [
        hashlib.sha256(form).hexdigest() if form else None for form in canonical_forms
    ]
    assert collect_sorted(result, "doc_id", "digest") == expected
