import random
import re

from tablegate.llm import license_rules as known
from tablegate.llm import queries
from tablegate.llm.license_rules import (
    LICENSE_NAME_PATTERNS,
    OTHER_GRANT,
    RULES,
    SENTENCE_PATTERNS,
)
from tablegate.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import assert_same_rows, get_physical_plan, records

# Abridged license notices with a fictional copyright holder.
BSD = """/* Copyright (c) 2020 Some Holder. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must
 *    retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice."""
ADVERTISING_CLAUSE = " All advertising materials mentioning features or use of this software must say so."
ENDORSEMENT_CLAUSE = (
    " No name may be used to endorse or promote products derived from this software."
)
PERMISSION_CLAUSE = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = """# This program is free software: you can redistribute it and/or modify it under
# the terms of the GNU {} License as published by
# the Free Software Foundation; either version {} of the License"""
GNU_TEXT = """GNU {}
Copyright (C) Some Holder, Inc. Everyone is permitted to copy and distribute verbatim copies. You
may combine it with a work licensed under other terms. One. Two. Three. END OF TERMS AND CONDITIONS
"""
GPL3_TEXT = GNU_TEXT.format("GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007")
LGPL_TEXT = GNU_TEXT.format("LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999")
APACHE_TITLE = "Apache License\n Version 2.0, January 2004\n"
APACHE_TERMS = "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"
ZLIB = """Permission is granted to anyone to use this software for any purpose:
1. The origin of this software must not be misrepresented."""
BOOST = """Boost Software License - Version 1.0 - August 17th, 2003
Permission is hereby granted, free of charge, to any person or organization obtaining a copy"""
MPL_NOTICE = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
"License"); you may not use this file otherwise. Software distributed under the License is as it is.
The Initial Developer of the Original Code is Some Holder. Portions are theirs. All Rights Reserved.
"""
MPL_TEXT = f"""MOZILLA PUBLIC LICENSE Version 1.1 ----- 1. Definitions. 1.0.1. "Commercial Use"
means distribution or otherwise making the Covered Code available. {MPL_NOTICE} You should use the
text of this Exhibit A rather than the text found in the Original Code."""

CASES = [
    (GPL3_TEXT, ["GPL-3.0"], "copyleft"),
    (
        GPL3_TEXT + "Parts are released under MIT. " + GPL3_TEXT,
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    (LGPL_TEXT, ["LGPL-2.1"], "copyleft"),
    (APACHE_TITLE + APACHE_TERMS, ["Apache-2.0"], "permissive"),
    (
        f"{APACHE_TITLE}{APACHE_TERMS}. {GPL3_TEXT}",
        ["Apache-2.0", "GPL-3.0"],
        "copyleft",
    ),
    (APACHE_TITLE, [], None),
    (ZLIB, ["Zlib"], "permissive"),
    (BOOST, ["BSL-1.0"], "permissive"),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE, ["BSD-4-Clause"], "permissive"),
    (PERMISSION_CLAUSE + NOTICE_CLAUSE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (PERMISSION_CLAUSE + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (PERMISSION_CLAUSE + "One. Two. " + NOTICE_CLAUSE, ["MIT"], "permissive"),
    (PERMISSION_CLAUSE + "One. Two. Three. " + NOTICE_CLAUSE, [], None),
    (NOTICE_CLAUSE + PERMISSION_CLAUSE, [], None),
    (GNU.format("General Public", "2"), ["GPL-2.0"], "copyleft"),
    (GNU.format("Lesser General Public", "2.1"), ["LGPL-2.1"], "copyleft"),
    (GNU.format("Affero General Public", "3"), ["AGPL-3.0"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"], "permissive"),
    ("Available under CC0.", ["CC0-1.0"], "public_domain"),
    (
        "Text is available under a Creative Commons Attribution-ShareAlike",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("Licenced under CC BY-NC-SA 4.0", ["CC-BY-NC-SA"], "restricted"),
    ("RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!", ["MIT"], "permissive"),
    (
        "Released under GPLv3. Parts are licensed under MIT. " * 2,
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    ("Licensed under the Beerware terms.", ["Unrecognised"], "unknown"),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("This is not licensed under the MIT License.", [], None),
    ("We discuss the Apache License, Version 2.0 under the mitre.", [], None),
    ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["MIT", "GPL-3.0"], "copyleft"),
    (
        "SPDX-License-Identifier: (GPL-2.0-or-later OR 0BSD)",
        ["GPL-2.0", "0BSD"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: MIT AND SSPL-1.0", ["MIT", "Unrecognised"], "unknown"),
    ("# SPDX-License-Identifier: MIT\nimport gpl and more", ["MIT"], "permissive"),
    ("Name: tool\nLicense: GPL-3.0\nAuthor: MIT", ["GPL-3.0"], "copyleft"),
    ('{\n  "license": "ISC",\n}', ["ISC"], "permissive"),
    ("Bring your driving license: it is checked.", [], None),
    (
        "Licensed under the MIT License and the GNU General Public License version 3",
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    (
        "Released under MIT or the Acme Private License.",
        ["MIT", "Unrecognised"],
        "unknown",
    ),
    ("Licensed under the MIT License, not the GPL.", ["MIT"], "permissive"),
    (
        "It is not released under the GPL but is available under MIT.",
        ["MIT"],
        "permissive",
    ),
    (
        "Not for sale, licensed under version 3 of the GNU LGPL.",
        ["LGPL-3.0"],
        "copyleft",
    ),
    ("Distributed under the GNU General Public License.", ["GPL"], "copyleft"),
    (
        'Licensed under the Apache License, Version 2.0 (the "License"); see the LICENSE file.',
        ["Apache-2.0"],
        "permissive",
    ),
    ("This isn't licensed under the MIT License.", [], None),
    ("It is no longer available under the MIT license.", [], None),
    ("It was published under the MIT Press imprint.", [], None),
    (MPL_NOTICE, ["MPL-1.1"], "copyleft"),
    (MPL_TEXT, ["MPL-1.1"], "copyleft"),
]


def test_detects_licenses_from_sentence_sequences(spark):
    scanned_df = scan_licenses(documents(spark, [(1, case[0]) for case in CASES]))
    assert_same_rows(scanned_df.select("text", "licenses", "license_category"), CASES)


def test_rules_use_exactly_the_defined_sentence_ids():
    closing_ids = {rule.closing for rule in RULES if rule.closing}
    used_ids = {name for rule in RULES for name in rule.sentences.split()} | closing_ids
    assert used_ids == {*SENTENCE_PATTERNS, *LICENSE_NAME_PATTERNS, OTHER_GRANT}


def plain_identifiers(text: str) -> list[str]:
    """Return sentence IDs by scanning word by word and tracking whether a license grant is open."""
    lines = []
    for line in text.lower().replace("licenc", "licens").split("\n"):
        tag = re.search(
            r"""(spdx-license-identifier|^[^a-z]*licenses?)["']? *:""", line
        )
        lines.append(
            f"{line[: tag.start()]}. {known.SPDX_TAG} {line[tag.end() :]}. "
            if tag
            else line
        )
    sentence_ids = []
    for sentence in re.split(r"\.\s++(?![0-9])", "\n".join(lines)):
        remaining, in_grant, pending_ids, matched_ids = (
            " ".join(re.findall(r"[^\W_]+", sentence)),
            False,
            [],
            [],
        )
        while remaining:
            patterns = (
                SENTENCE_PATTERNS | LICENSE_NAME_PATTERNS
                if in_grant
                else SENTENCE_PATTERNS
            ) | {
                "closes": f"{known.NEGATION_PATTERN} (?:{known.GRANT_PATTERN})|{known.GRANT_END_PATTERN}",
                "opens": known.GRANT_PATTERN,
                "word": r"\w+",
            }
            matches = (
                (name, re.match(rf"(?:{pattern})\b ?", remaining))
                for name, pattern in patterns.items()
            )
            name, match = next(pair for pair in matches if pair[1])
            remaining = remaining[match.end() :]
            if name in ("opens", "closes"):
                in_grant = name == "opens"
                matched_ids = matched_ids + pending_ids
                pending_ids = (
                    [OTHER_GRANT]
                    if re.match(known.EXPLICIT_GRANT_PATTERN, match[0])
                    else []
                )
            elif name != "word":
                matched_ids = [*matched_ids, name]
                pending_ids = [] if name in LICENSE_NAME_PATTERNS else pending_ids
        sentence_ids += matched_ids + pending_ids or ["?"]
    return sentence_ids


def reference_licenses(sequence: list[str]) -> list[str]:
    """Find licenses by trying each rule at each position and replacing the sentences it matches."""

    def find_match_end(rule, position: int) -> int | None:
        first_id, *remaining_ids = rule.sentences.split()
        position += sequence[position : position + 2] == [
            known.OPENING_SENTENCE,
            first_id,
        ]
        if sequence[position] != first_id:
            return None
        for expected_id in remaining_ids:
            lookahead = [
                (offset, token)
                for offset, token in enumerate(sequence[position + 1 :][:3], 1)
                if token != "?"
            ]
            if not lookahead or lookahead[0][1] != expected_id:
                return None
            position += lookahead[0][0]
        for index, token in enumerate(
            sequence[position + 1 :] if rule.closing else (), position + 1
        ):
            if (
                token == rule.closing
                or token.endswith("_title")
                or token.startswith("<")
            ):
                return index if token == rule.closing else position
        return position

    sequence = list(sequence)
    for rule in RULES:
        for position, _ in enumerate(sequence):
            if (end := find_match_end(rule, position)) is not None:
                sequence[position : end + 1] = [f"<{rule.name}"]
    return list(dict.fromkeys(token[1:] for token in sequence if token.startswith("<")))


def test_mixed_notices_and_sample_documents_match_reference(spark, small_dir):
    rng = random.Random(1)
    notices = [text for text, licenses, _ in CASES if "Unrecognised" not in licenses]
    texts = [
        ".\n".join(rng.choices([*notices, random_text(9, 1)], k=3)) for _ in range(150)
    ]
    texts += [row["text"] for row in records(small_dir, "documents")]
    sequences = list(map(plain_identifiers, texts))
    expected = [
        (
            doc_id,
            [name for name in sequence if name != "?"],
            reference_licenses(sequence),
        )
        for doc_id, sequence in enumerate(sequences)
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    assert_same_rows(
        scanned_df.select("doc_id", "license_sentences", "licenses"), expected
    )


def test_detects_license_with_very_long_body(spark):
    text = GPL3_TEXT.replace("One. ", "One. " * 30_000)
    assert scan_licenses(documents(spark, [(1, text)])).first().licenses == ["GPL-3.0"]


def test_job_finds_all_license_lines_without_python_udfs(spark, usual_dir):
    license_by_phrase = {
        "mit license": "MIT",
        "apache license": "Apache-2.0",
        "general public license": "GPL-3.0",
        "cc by nc": "CC-BY-NC",
        "all rights reserved": "All-Rights-Reserved",
    }
    expected = []
    for row in records(usual_dir, "documents"):
        normalised = re.sub(r"\W+", " ", row["text"].lower())
        expected.append(
            (
                row["doc_id"],
                sorted(
                    license_by_phrase[phrase]
                    for phrase in license_by_phrase
                    if phrase in normalised
                ),
            )
        )
    result_df = queries.document_licenses(spark, usual_dir)
    assert_same_rows(
        [(row.doc_id, sorted(row.licenses)) for row in result_df.collect()], expected
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_edge_case_documents(spark):
    trailing_notice_text = (
        random_text(100_000, 1).replace("a ", "a. ")
        + " " * 100_000
        + "Released under the ISC licence"
    )
    result_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_DOCS, (20, trailing_notice_text)])
        )
    )
    assert_columns_preserved(result_df, "licenses", "license_sentences")
    expected = [(doc_id, [], [], None) for doc_id, _ in EDGE_CASE_DOCS]
    assert_same_rows(
        result_df.select("doc_id", "license_sentences", "licenses", "license_category"),
        [*expected, (20, ["isc_grant"], ["ISC"], "permissive")],
    )
    assert scan_licenses(documents(spark, [])).collect() == []
