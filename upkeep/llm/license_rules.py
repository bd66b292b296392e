"""Sentence patterns, licence names and identifier matching rules for the licence scanner.

Patterns are matched against normalised sentences: lower-cased, with "licence" spelt "license" and each run of
non-alphanumeric characters replaced by one space. For example, "CC BY-NC 4.0" becomes "cc by nc 4 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "reserved",
)

# A sentence containing one of these stems is treated as legal text, even if no pattern matches it.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "warrant",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "ed under",
    "available under",
    "lizenz",
    "rechte vorbehalten",
    "droits réservés",
    "derechos reservados",
)

# Prefilter: a text is split into sentences only if it contains all words of a cue, in any position. Every match of
# `SENTENCE_PATTERNS` or `GRANT_PATTERN` must contain a cue, so add one here for any new pattern without a legal stem.
CUES = (
    *LEGAL_STEMS,
    "advertising materials mentioning",
    "endorse promote products",
    "intent package copied",
    "exhibit original code",
    "employer programmer",
    "nontrivial examples",
    "software provided",
    "basis as is",
    "modify under",
    "subject terms",
    "subject file",
    "governed by",
)

# Titles of the GNU licence texts, without the leading "GNU".
_GNU_TITLES = {
    "GPL-1.0": "general public license version 1 february 1989",
    "GPL-2.0": "general public license version 2 june 1991",
    "GPL-3.0": "general public license version 3 29 june 2007",
    "LGPL-2.0": "library general public license version 2 june 1991",
    "LGPL-2.1": "lesser general public license version 2 1 february 1999",
    "LGPL-3.0": "lesser general public license version 3 29 june 2007",
    "AGPL-3.0": "affero general public license version 3 19 november 2007",
    "GFDL-1.2": "free documentation license version 1 2 november 2002",
    "GFDL-1.3": "free documentation license version 1 3 3 november 2008",
}

# "Under the licence" in German, French and Spanish.
_UNDER_LICENSE = r"unter (?:der|einer) (?:\w+ ){0,6}lizenz|sous (?:la )?license|bajo (?:la |una )?licensia"

# Sentences from well-known licence texts and notices. The first matching pattern determines the identifier.
SENTENCE_PATTERNS = {
    "DENIAL": (
        r"\b(?:not|never|no longer|isn t) (?:licensed|released|distributed|available) under"
        rf"|\b(?:nicht|pas|no) (?:\S+ ){{0,2}}(?:{_UNDER_LICENSE}|lizenziert unter)\b"
    ),
    "MIT_PERMISSION": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"above copyright notice and this permission notice (?:\w+ ){0,4}shall be included in all copies",
    "ISC_PERMISSION": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "BSD_PERMISSION": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software",
    "ZLIB_PERMISSION": r"permission is granted to anyone to use this software for any purpose including commercial",
    "BOOST_PERMISSION": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "UNLICENSE": r"free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": r"\b(?:(?:released|placed) in(?:to)?|dedicated to|this \w+ is in) the public domain",
    "APACHE_TITLE": r"^apache license version 2 0 january 2004",
    "ARTISTIC_INTENT": r"intent of this document is to state the conditions under which a package may be copied",
    "MPL-1.1_TITLE": r"^mozilla public license version 1 1$",
    "MPL-1.1_CLOSING": r"use the text of this exhibit a rather than the text found in the original code",
    **{f"{name}_TITLE": f"^gnu {title}" for name, title in _GNU_TITLES.items()},
    "GNU_CLOSING": r"should also get your employer if you work as a programmer|nontrivial examples of program code",
    "VERBATIM": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "AS_IS": r"\bsoftware is provided (?:\w+ ){0,10}as is\b|\bwithout any warranty\b|\bon an as is basis\b",
    "RESERVED": r"\b(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|los derechos reservados)\b",
    "COPYRIGHT": r"\bcopyright (?:copyright |c )?[0-9]{4}\b",
}

# A sentence matching this pattern gets a GRANTS:NAME identifier for each licence it mentions.
GRANT_PATTERN = (
    r"\b(?:licensed|licenses|released|distributed|published|provided|available|modify it|redistribute it) "
    r"(?:\w+ ){0,6}under\b|\b(?:subject to the terms of|governed by)\b|^license\b|\bspdx license identifier\b"
    rf"|\b(?:modify this document under|this file are subject to|lizenziert unter|{_UNDER_LICENSE})\b"
)

# Matches the optional text between a licence name and its version, and captures the major and minor numbers.
VERSION_PATTERN = (
    r"(?: (?:public )?license| lizenz)?(?: as published by the free software foundation)?(?: either)?"
    r"(?: version | ver | ?v ?| )([0-9])(?: ([0-9]))?\b"
)
LATER_VERSIONS_PATTERN = r"\bany later version\b|\bor later\b"


class LicenseName(NamedTuple):
    """A licence name as it appears in notices. Versioned GNU licences also get an `-only` or `-or-later` suffix."""

    identifier: str
    category: str
    pattern: str
    versioned: bool = True
    gnu: bool = False


def _creative_commons_name(*terms: str) -> LicenseName:
    term_patterns = {
        "NC": "nc|non ?commercial",
        "ND": "nd|no ?deriv(?:s|atives|ative works)",
        "SA": "sa|share ?alike",
    }
    category = (
        "restricted"
        if {"NC", "ND"} & set(terms)
        else "copyleft" if terms else "permissive"
    )
    suffix_pattern = "".join(f" (?:{term_patterns[term]})" for term in terms)
    pattern = rf"(?:cc by|creative commons attribution){suffix_pattern}(?! (?:{'|'.join(term_patterns.values())})\b)"
    return LicenseName("-".join(("CC-BY", *terms)), category, pattern)


LICENSE_NAMES = (
    LicenseName(
        "MIT",
        "permissive",
        r"mit(?= license| or | and |$)|der mit lizenz",
        versioned=False,
    ),
    LicenseName("ISC", "permissive", r"isc(?= license| or | and |$)", versioned=False),
    LicenseName(
        "BSD-2-Clause",
        "permissive",
        r"bsd 2 clause|(?:2 clause|simplified) bsd",
        versioned=False,
    ),
    LicenseName(
        "BSD-3-Clause",
        "permissive",
        r"bsd 3 clause|(?:3 clause|new|modified) bsd",
        versioned=False,
    ),
    LicenseName(
        "BSD", "permissive", r"(?<=the |a )bsd(?: style)? license", versioned=False
    ),
    LicenseName("Zlib", "permissive", r"zlib(?= license|$)", versioned=False),
    LicenseName("Unlicense", "public_domain", r"unlicense", versioned=False),
    LicenseName(
        "CC0-1.0", "public_domain", r"cc0|creative commons zero", versioned=False
    ),
    LicenseName("Apache", "permissive", r"apache(?= license| lizenz| v?[0-9])"),
    LicenseName("BSL", "permissive", r"boost software license|bsl(?= 1 0)"),
    LicenseName("MPL", "weak_copyleft", r"mozilla public license|mpl"),
    LicenseName("EPL", "weak_copyleft", r"eclipse public license|epl"),
    LicenseName(
        "LGPL",
        "weak_copyleft",
        r"(?:lesser|library) general public license|lgpl",
        gnu=True,
    ),
    LicenseName("AGPL", "copyleft", r"affero general public license|agpl", gnu=True),
    LicenseName(
        "GPL",
        "copyleft",
        r"(?<!lesser |library |affero )(?:general public license|gpl)",
        gnu=True,
    ),
    LicenseName("GFDL", "copyleft", r"free documentation license|gfdl", gnu=True),
    *(
        _creative_commons_name(*terms)
        for terms in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
    ),
)


class Rule(NamedTuple):
    """A sequence of sentence identifiers that matches a licence. A step may be `A|B`, and may end in `?` or `*`.

    The `*` quantifier is possessive: it consumes the whole run of matching sentences and never backtracks.

    Long licence texts mention other licences and quote a sample notice, neither of which is a grant. If the `closing`
    sentence follows with only `BODY_PATTERN` sentences in between, the rule consumes all of them.
    """

    identifier: str
    category: str
    steps: str
    closing: str = ""


BODY_PATTERN = r"OTHER|UNKNOWN|COPYRIGHT|RESERVED|AS_IS|GRANTS:\S+"


def _gnu_license_rule(name: str) -> Rule:
    category = next(
        entry.category
        for entry in LICENSE_NAMES
        if name.startswith(f"{entry.identifier}-")
    )
    return Rule(
        f"{name}-only",
        category,
        f"{name}_TITLE COPYRIGHT|OTHER* VERBATIM",
        "GNU_CLOSING",
    )


# Rules are applied in order and consume the sentences they match, so longer variants of a licence come first.
# An "all rights reserved" notice in the header of an open licence is treated as part of that licence.
_HEADING = "COPYRIGHT|RESERVED*"
_BSD = f"{_HEADING} BSD_PERMISSION BSD_SOURCE? BSD_BINARY"
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} BSD_ADVERTISING OTHER? BSD_ENDORSEMENT AS_IS?",
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT AS_IS?"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} AS_IS?"),
    Rule("MIT", "permissive", f"{_HEADING} MIT_PERMISSION MIT_NOTICE AS_IS?"),
    Rule("MIT-0", "permissive", f"{_HEADING} MIT_PERMISSION AS_IS"),
    Rule("ISC", "permissive", f"{_HEADING} ISC_PERMISSION AS_IS?"),
    Rule("Zlib", "permissive", f"{_HEADING} AS_IS OTHER|UNKNOWN? ZLIB_PERMISSION"),
    Rule("BSL-1.0", "permissive", f"{_HEADING} BOOST_PERMISSION"),
    Rule("Apache-2.0", "permissive", "APACHE_TITLE"),
    Rule("Artistic-1.0", "weak_copyleft", "ARTISTIC_INTENT"),
    Rule("MPL-1.1", "weak_copyleft", "MPL-1.1_TITLE", "MPL-1.1_CLOSING"),
    *map(_gnu_license_rule, _GNU_TITLES),
    Rule("Unlicense", "public_domain", "UNLICENSE"),
    Rule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    Rule("All-Rights-Reserved", "reserved", "COPYRIGHT? RESERVED"),
)
