"""Sentence patterns for licence notices, and the rules that identify a licence from a sequence of matches.

Patterns match normalised sentences: lowercased, with "licence" spelled "license", and with each run of
non-alphanumeric characters replaced by a single space. Licences use their SPDX identifiers where available.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
    "unknown",
)

# Prefilter keywords. Every known sentence contains one, so a text or sentence without any can be skipped.
CUES = (
    "covered",
    "distribut",
    "domain",
    "governed",
    "later",
    "liable",
    "licen",
    "permission",
    "right",
    "software",
    "subject",
    "under",
)

# Phrases that introduce a licence grant. A licence name without one is only a mention.
GRANT = "(?:under|(?:governed|covered) by|subject to|^license|license identifier)(?: the terms of)?(?: the| an?)?"
# Phrases that join multiple licences in one grant, and phrases that negate a grant.
CONJUNCTION = "(?: license| only)? (?:or|and)(?: the)?"
NEGATION = r"(?:not|never|no longer|(?:is|are|was)n t)(?: \w+){0,2}"

# Patterns for sentences in licence texts, keyed by identifier.
CLAUSES = {
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining",
    "mit_notice": r"copyright notice and this permission notice (?:\w+ ){0,5}shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_notice": "copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "advertising materials mentioning features or use of this software",
    "bsd_endorsement": "endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "dedication": r"(?:released|placed|dedicated) (?:\w+ ){0,2}(?:in|into|to) the public domain",
    "or_later": "or (?:at your option )?(?:any )?later",
    "no_warranty": r"software is provided (?:\w+ ){0,12}as is",
    "no_liability": r"in no event (?:shall|will) (?:\w+ ){0,15}liable",
    "reservation": "all rights reserved",
}


class LicenseFamily(NamedTuple):
    """A licence that a notice refers to by name and, optionally, by version."""

    name: str
    category: str
    pattern: str
    versions: tuple[str, ...] = ()


class LicenseRule(NamedTuple):
    """A licence and the consecutive, space-separated sentence identifiers that match it.

    A ``last_resort`` rule is a fallback that applies only if no earlier rule matched.
    """

    license: str
    category: str
    sentences: str
    last_resort: bool = False


_CC = "(?:creative commons (?:license )?(?:attribution|cc by|by)|cc by)"
_NC = " (?:nc|non ?commercial)"
_ND = " (?:nd|no ?deriv(?:ative)?s?(?: works)?)"
_SA = " (?:sa|share ?alike)"
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# When one name is a prefix of another, the longer one must come first.
FAMILIES = (
    LicenseFamily(
        "AGPL", "copyleft", "(?:gnu )?(?:affero general public license|agpl)", ("3.0",)
    ),
    LicenseFamily(
        "LGPL",
        "weak-copyleft",
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("3.0", "2.1"),
    ),
    LicenseFamily(
        "GPL", "copyleft", "(?:gnu )?(?:general public license|gpl)", ("3.0", "2.0")
    ),
    LicenseFamily(
        "GFDL",
        "copyleft",
        "(?:gnu )?(?:free documentation license|gfdl)",
        ("1.3", "1.2"),
    ),
    LicenseFamily(
        "MPL", "weak-copyleft", "(?:mozilla public license|mpl)", ("2.0", "1.1")
    ),
    LicenseFamily(
        "EPL", "weak-copyleft", "(?:eclipse public license|epl)", ("2.0", "1.0")
    ),
    LicenseFamily(
        "Apache",
        "permissive",
        r"apache(?= software license| license| v?\d)",
        ("2.0", "1.1"),
    ),
    LicenseFamily(
        "BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"
    ),
    LicenseFamily(
        "BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"
    ),
    LicenseFamily("BSD", "permissive", "bsd(?: style)?(?= license|$)"),
    LicenseFamily("MIT", "permissive", "(?:mit|expat)(?: style)?(?= license| or |$)"),
    LicenseFamily("ISC", "permissive", "isc(?= license|$)"),
    LicenseFamily("Unlicense", "public-domain", "unlicense"),
    LicenseFamily("CC0-1.0", "public-domain", "(?:creative commons (?:zero|cc0)|cc0)"),
    LicenseFamily("CC-BY-NC-ND", "restricted", _CC + _NC + _ND, _CC_VERSIONS),
    LicenseFamily("CC-BY-NC-SA", "restricted", _CC + _NC + _SA, _CC_VERSIONS),
    LicenseFamily("CC-BY-NC", "restricted", _CC + _NC, _CC_VERSIONS),
    LicenseFamily("CC-BY-ND", "restricted", _CC + _ND, _CC_VERSIONS),
    LicenseFamily("CC-BY-SA", "copyleft", _CC + _SA, _CC_VERSIONS),
    LicenseFamily("CC-BY", "permissive", _CC, _CC_VERSIONS),
)
# Families whose SPDX identifiers take an "-only" or "-or-later" suffix.
_GNU = ("AGPL", "LGPL", "GPL", "GFDL")
# Text allowed between a licence's name and its version number.
_UP_TO_VERSION = r"(?:(?: software)? license)?(?:(?: [a-z]+){0,9}? version | ?v ?| )"

# Full-text rules. A licence with extra clauses must precede the variant without them.
_TEXT_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_grant no_warranty"),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice"),
    LicenseRule("0BSD", "permissive", "isc_grant no_warranty"),
    LicenseRule("Zlib", "permissive", "zlib_grant zlib_origin"),
    LicenseRule("BSL-1.0", "permissive", "boost_grant"),
    LicenseRule("Unlicense", "public-domain", "unlicense_grant"),
)
# Fallback rules. A grant overrides "all rights reserved". Partial notices that match no rule need manual review.
_LAST_RULES = (
    LicenseRule("Public-Domain", "public-domain", "dedication", last_resort=True),
    LicenseRule("Unknown", "unknown", r"(?:other_name|\w+_grant)", last_resort=True),
    LicenseRule("All-Rights-Reserved", "proprietary", "reservation", last_resort=True),
)


def _build_identifier(*parts: str) -> str:
    return "_".join([*parts, "name"]).lower().replace("-", "_").replace(".", "_")


def names() -> dict[str, str]:
    """Return the licence name patterns that can follow ``GRANT``, keyed by sentence identifier."""
    patterns = {}
    for family in FAMILIES:
        for version in family.versions:
            version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            patterns[_build_identifier(family.name, version)] = (
                family.pattern + _UP_TO_VERSION + version_pattern
            )
        patterns[_build_identifier(family.name)] = family.pattern
    return patterns | {"other_name": r"(?!the |an? )(?:\w+ ){1,5}?license"}


def build_rules() -> list[LicenseRule]:
    """Return all rules in priority order."""
    name_rules = []
    for name, category, _, versions in FAMILIES:
        for version in versions:
            sentence_id = _build_identifier(name, version)
            if name in _GNU:
                name_rules.append(
                    LicenseRule(
                        f"{name}-{version}-or-later",
                        category,
                        f"{sentence_id} or_later",
                    )
                )
            name_rules.append(
                LicenseRule(
                    f"{name}-{version}{'-only' if name in _GNU else ''}",
                    category,
                    sentence_id,
                )
            )
        name_rules.append(LicenseRule(name, category, _build_identifier(name)))
    return [*_TEXT_RULES, *name_rules, *_LAST_RULES]
