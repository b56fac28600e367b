"""Sentence patterns for licence detection, and rules listing the sequence of sentences that identifies each licence.

Patterns are matched against normalised sentences: lower case, American spelling, words and version numbers separated
by single spaces, no other punctuation.
"""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseRule(NamedTuple):
    """A rule that detects a licence when the sentence identifiers in ``sentences`` occur in sequence."""

    name: str
    terms: str
    sentences: tuple[str, ...]


_LICENSED_UNDER = r"(?:under|subject to|governed by|^license) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
_VERSION = r"(?:license )?(?:version |v ?)?"
_SHORT_NAME_SUFFIX = r"(?: license|$)"

# Regex patterns for sentences in licence texts and standard notices, keyed by identifier.
SENTENCE_PATTERNS = {
    "mit_notice": rf"{_LICENSED_UNDER}(?:mit|expat){_SHORT_NAME_SUFFIX}|^(?:the )?mit license(?: mit)?$",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc_notice": rf"{_LICENSED_UNDER}isc{_SHORT_NAME_SUFFIX}",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd2_notice": rf"{_LICENSED_UNDER}(?:bsd 2 clause|2 clause bsd|simplified bsd){_SHORT_NAME_SUFFIX}",
    "bsd3_notice": rf"{_LICENSED_UNDER}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd){_SHORT_NAME_SUFFIX}",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "apache2_notice": rf"(?:{_LICENSED_UNDER}|^)apache (?:software )?{_VERSION}2(?:\.0)?",
    "mpl2_notice": rf"(?:{_LICENSED_UNDER}|^)(?:mozilla public|mpl) {_VERSION}2(?:\.0)?",
    "epl2_notice": rf"(?:{_LICENSED_UNDER}|^)(?:eclipse public|epl) {_VERSION}2(?:\.0)?",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "cc0_notice": rf"{_LICENSED_UNDER}(?:creative commons )?(?:cc0|cc zero)|^cc0 1\.0",
    "public_domain": r"(?:work|text|file|document|code) (?:is|has been) (?:\w+ )?(?:in|into|to) the public domain",
    "or_later": r"any later version|(?:[al]?gpl)?v?\d(?:\.\d)? or later",
    "no_warranty": r"software is provided (?:by [a-z ]{1,80} )?as is|without any warranty",
    "all_rights": r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
}

# The first rule that matches at a position is used, so a rule must precede any rule that is a prefix of it.
RULES = [
    LicenseRule("MIT", PERMISSIVE, ("mit_grant", "mit_condition")),
    LicenseRule("MIT-0", PERMISSIVE, ("mit_grant", "no_warranty")),
    LicenseRule("MIT", PERMISSIVE, ("mit_notice",)),
    LicenseRule("ISC", PERMISSIVE, ("isc_grant", "no_warranty")),
    LicenseRule("ISC", PERMISSIVE, ("isc_notice",)),
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, ("bsd_grant", "bsd_source", "bsd_binary")),
    LicenseRule("BSD-3-Clause", PERMISSIVE, ("bsd3_notice",)),
    LicenseRule("BSD-2-Clause", PERMISSIVE, ("bsd2_notice",)),
    LicenseRule("Zlib", PERMISSIVE, ("zlib_grant", "zlib_origin")),
    LicenseRule("Apache-2.0", PERMISSIVE, ("apache2_notice",)),
    LicenseRule("MPL-2.0", COPYLEFT, ("mpl2_notice",)),
    LicenseRule("EPL-2.0", COPYLEFT, ("epl2_notice",)),
    LicenseRule("Unlicense", PERMISSIVE, ("unlicense_grant",)),
    LicenseRule("CC0-1.0", PERMISSIVE, ("cc0_notice",)),
    LicenseRule("public-domain", PERMISSIVE, ("public_domain",)),
]
# Applies only when no licence is granted, because many licence texts begin with "All rights reserved".
ALL_RIGHTS = LicenseRule("all-rights-reserved", RESTRICTED, ("all_rights",))

# GNU licences: short name -> (full name pattern, versions).
_GNU = {
    "GPL": ("gnu general public license", ("2.0", "3.0")),
    "LGPL": ("gnu (?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    "AGPL": ("gnu affero general public license", ("3.0",)),
    "GFDL": ("gnu free documentation license", ("1.2", "1.3")),
}
# Creative Commons licence elements, their valid combinations, and the licence versions.
_CC_ELEMENTS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative)?s",
}
_CC_TERMS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"


def _add_gnu_licenses() -> None:
    for short_name, (full_name, versions) in _GNU.items():
        name_pattern = (
            rf"(?:{full_name}(?: {short_name.lower()})?|(?:gnu )?{short_name.lower()})"
        )
        publisher_pattern = (
            r"(?:as published by the free software foundation )?(?:either )?"
        )
        for version in versions:
            notice_id = f"{short_name}-{version}_notice".lower()
            SENTENCE_PATTERNS[notice_id] = (
                rf"(?:{_LICENSED_UNDER}|^){name_pattern} ?{publisher_pattern}{_VERSION}{_version_pattern(version)}"
            )
            RULES.append(
                LicenseRule(
                    f"{short_name}-{version}-or-later",
                    COPYLEFT,
                    (notice_id, "or_later"),
                )
            )
            RULES.append(
                LicenseRule(f"{short_name}-{version}-only", COPYLEFT, (notice_id,))
            )


def _add_creative_commons_licenses() -> None:
    for code, terms in _CC_TERMS.items():
        elements_pattern = " ".join(
            f"(?:{element.lower()}|{_CC_ELEMENTS[element]})"
            for element in code.split("-")
        )
        for version in _CC_VERSIONS:
            notice_id = f"cc-{code}-{version}_notice".lower()
            SENTENCE_PATTERNS[notice_id] = (
                rf"(?:{_LICENSED_UNDER}|^)(?:cc|creative commons) {elements_pattern} {_VERSION}{_version_pattern(version)}"
            )
            RULES.append(LicenseRule(f"CC-{code}-{version}", terms, (notice_id,)))


_add_gnu_licenses()
_add_creative_commons_licenses()
