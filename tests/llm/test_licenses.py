"""Tests for license detection in notices and full license texts. The copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_prose,
    read_stored_rows,
    collect_sorted_tuples,
)
from upkeep.llm import jobs
from upkeep.llm.licenses import scan_licenses

COPYRIGHT_HEADER = "Copyright (c) 2020 Example Works\nAll rights reserved.\n\n"
BSD_PERMISSION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:\n\n"
)
BSD_SOURCE = "1. Redistributions of source code must retain the above copyright notice and this list.\n"
BSD_BINARY = "2. Redistributions in binary form must reproduce the above copyright notice and this list.\n"
BSD_ADVERTISING = "3. All advertising materials mentioning features or use of this software must display a credit.\n"
BSD_ENDORSEMENT = "4. No name may be used to endorse or promote products derived from this software.\n"
BSD = COPYRIGHT_HEADER + BSD_PERMISSION + BSD_SOURCE + BSD_BINARY
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy, on these conditions: "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_OPENING = (
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n"
    "Everyone is permitted to copy and distribute verbatim copies of this license document. "
)
AGPL_MENTION = "You may combine it with a work licensed under the GNU Affero General Public License. "
GPL_CLOSING = "You should also get your employer (if you work as a programmer) to sign a disclaimer. "

# Full license texts shipped with Debian-based distributions.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}

CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + BSD_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD + BSD_ADVERTISING + BSD_ENDORSEMENT: (["BSD-4-Clause"], "permissive"),
    BSD_BINARY + BSD_SOURCE + BSD_PERMISSION: ([], "unknown"),
    textwrap.indent(textwrap.fill(MIT_PERMISSION + MIT_NOTICE + AS_IS, 40), " * "): (
        ["MIT"],
        "permissive",
    ),
    MIT_PERMISSION + AS_IS: (["MIT-0"], "permissive"),
    f"{MIT_PERMISSION} {generate_prose(1)}. {MIT_NOTICE}": ([], "unknown"),
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation, either version 3 of the License, or (at your option) any later version.": (
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    "LICENCED UNDER THE GNU LESSER GENERAL PUBLIC LICENCE, VERSION 2.1!": (
        ["LGPL-2.1-only"],
        "weak_copyleft",
    ),
    "Released under GPLv2+": (["GPL-2.0-or-later"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public\n# License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x = 3": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Licensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    "It is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": (
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    f"Released under the MIT License.\n{generate_prose(2)}.\n© 2021 Example. All rights reserved.": (
        ["All-Rights-Reserved", "MIT"],
        "reserved",
    ),
    COPYRIGHT_HEADER
    + "Licensed under the Apache License, Version 2.0": (["Apache-2.0"], "permissive"),
    "This text is dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "This code is not licensed under the MIT License.": ([], "unknown"),
    "A student at MIT lost a driving licence.": ([], "unknown"),
    "Er kam mit dem Zug.": ([], "none"),
    "Dieser Text steht unter der MIT-Lizenz.": (["MIT"], "permissive"),
    "Lizenziert unter der Apache-Lizenz, Version 2.0.": (["Apache-2.0"], "permissive"),
    "Dieser Text steht nicht unter der MIT-Lizenz.": ([], "unknown"),
    "Ce texte est publié sous licence CC BY-SA 4.0.": (["CC-BY-SA-4.0"], "copyleft"),
    "Ce texte n'est pas publié sous licence MIT.": ([], "unknown"),
    "Publicado bajo la licencia GPL v3.": (["GPL-3.0-only"], "copyleft"),
    "Alle Rechte vorbehalten.": (["All-Rights-Reserved"], "reserved"),
    "Tous droits réservés.": (["All-Rights-Reserved"], "reserved"),
    "Todos los derechos reservados.": (["All-Rights-Reserved"], "reserved"),
    "The contents of this file are subject to the Mozilla Public License Version 1.1.": (
        ["MPL-1.1"],
        "weak_copyleft",
    ),
    GPL_OPENING + AGPL_MENTION * 5000 + GPL_CLOSING: (["GPL-3.0-only"], "copyleft"),
    GPL_OPENING
    + GPL_CLOSING
    + "Licensed under CC BY-ND 4.0.": (["CC-BY-ND-4.0", "GPL-3.0-only"], "restricted"),
    GPL_OPENING
    + "Released under the MIT License.": (["GPL-3.0-only", "MIT"], "copyleft"),
    GPL_OPENING
    + MIT_PERMISSION
    + MIT_NOTICE
    + GPL_CLOSING: (["GPL-3.0-only", "MIT"], "copyleft"),
    "All rights reserved. " * 20_000: (["All-Rights-Reserved"], "reserved"),
    f"{generate_prose(3, 100_000)}\nReleased under the ISC license": (
        ["ISC"],
        "permissive",
    ),
}


def test_rules_require_sentences_in_order(spark):
    actual = (
        scan_licenses(documents(spark, list(enumerate(CASES)))).sort("doc_id").collect()
    )
    assert [(row.licenses, row.category) for row in actual] == list(CASES.values())
    assert actual[0].sentence_ids == [
        "COPYRIGHT",
        "RESERVED",
        "BSD_PERMISSION",
        "BSD_SOURCE",
        "BSD_BINARY",
    ]


def test_full_license_text_matches_only_its_own_license(spark):
    if not (
        files := [
            name for name in SYSTEM_LICENSES if (SYSTEM_LICENSE_DIR / name).exists()
        ]
    ):
        pytest.skip("This system ships no licence texts")
    docs = documents(
        spark,
        list(enumerate((SYSTEM_LICENSE_DIR / name).read_text() for name in files)),
    )
    assert [row.licenses for row in scan_licenses(docs).sort("doc_id").collect()] == [
        [SYSTEM_LICENSES[name]] for name in files
    ]


def test_detects_all_corpus_notices_without_false_positives(spark, corpus_dir):
    notices = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (doc_id, [name for notice, name in notices.items() if notice in (text or "")])
        for doc_id, text in read_stored_rows(corpus_dir)
    ]
    assert collect_sorted_tuples(
        jobs.license_scan(spark, corpus_dir), "doc_id", "licenses"
    ) == sort_rows(expected)


def test_detects_notices_with_any_whitespace_and_no_other_legal_keywords(spark):
    cases = {
        "All rights\nreserved.": "reserved",
        "All rights  reserved.": "reserved",
        "All rights\N{NO-BREAK SPACE}reserved.": "reserved",
        "Alle Rechte\nvorbehalten": "reserved",
        " * Tous droits\n * réservés": "reserved",
        "Todos los derechos\treservados": "reserved",
        "It is dedicated to the public\ndomain.": "public_domain",
        "Released\nunder MIT": "permissive",
        "You may modify it under Apache 2.0": "permissive",
        "Use is governed by the MPL 2.0": "weak_copyleft",
        "It is subject to the terms of the EPL": "weak_copyleft",
        'The software is provided "as is".': "unknown",
        BSD_ADVERTISING: "unknown",
        BSD_ENDORSEMENT: "unknown",
        "The public reserved a domain and asked for rights.": "none",
    }
    actual = (
        scan_licenses(documents(spark, list(enumerate(cases)))).sort("doc_id").collect()
    )
    assert dict(zip(cases, (row.category for row in actual), strict=True)) == cases


def test_header_allows_any_number_of_copyright_holders(spark):
    cases = []
    for n_holders in (1, 9, 5000):
        lines = "Copyright (c) 2020 Example Works\nMain Street\n\n" * n_holders
        cases += [
            (
                COPYRIGHT_HEADER * n_holders + BSD_PERMISSION + BSD_SOURCE + BSD_BINARY,
                ["BSD-2-Clause"],
            ),
            (COPYRIGHT_HEADER * n_holders + MIT_PERMISSION + MIT_NOTICE, ["MIT"]),
            (
                COPYRIGHT_HEADER * n_holders
                + "Licensed under the Apache License, Version 2.0",
                ["Apache-2.0"],
            ),
            (GPL_OPENING.replace("\n\n", f"\n\n{lines}"), ["GPL-3.0-only"]),
            (
                COPYRIGHT_HEADER * n_holders
                + "Other work follows. "
                + MIT_PERMISSION
                + MIT_NOTICE,
                ["All-Rights-Reserved", "MIT"],
            ),
        ]
    texts, expected = zip(*cases, strict=True)
    actual = (
        scan_licenses(documents(spark, list(enumerate(texts)))).sort("doc_id").collect()
    )
    assert [row.licenses for row in actual] == list(expected)
    assert actual[-1].sentence_ids.count("RESERVED") == 5000
