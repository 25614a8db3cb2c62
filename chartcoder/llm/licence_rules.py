"""Sentence patterns for licence texts and notices, and the rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, American spelling, and single spaces in place of all
punctuation except the dot in a version number. Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"

# Ordered from most to least permissive.
CATEGORIES = (PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY)

# Prefilter: only sentences whose lower-cased text contains one of these keywords or short names are classified.
# Together they cover every built-in sentence pattern and all legal language.
LEGAL_KEYWORDS = (
    "advertising",
    "apache",
    "commons",
    "copyright",
    "domain",
    "endorse",
    "gpl",
    "liable",
    "licen",
    "misrepresent",
    "permission",
    "redistribut",
    "reserved",
    "warrant",
    "©",
)

# These are substrings of many ordinary words, so they match only as whole words or before a version.
LICENCE_SHORT_NAMES = ("bsd", "cc", "epl", "expat", "isc", "mit", "mpl")

# Fallback: a sentence that matches no known pattern still counts as legal language if it matches this.
LEGAL_LANGUAGE_PATTERN = r"licens|copyright|©|warrant(?:y|ies)|redistribution|creative commons|public domain|gpl\b|\bcc by\b"

_GRANT_VERBS = "licensed|released|distributed|published|available|provided|shared"
_GRANT = (
    rf"\b(?:(?:{_GRANT_VERBS}|modify it)(?: \S+){{0,4}} under"
    r"|governed by|covered by|subject to|spdx license identifier|^license)\b.{0,120}?"
)
_DENIAL = (
    rf"\b(?:not|never|no longer) (?:\S+ )?(?:{_GRANT_VERBS}|covered) (?:under|by)\b"
)
_VERSION = r"(?:.{0,80}?\b(?:version |v ?)| ?v?)"
_GPL = r"(?<!lesser )(?<!library )(?<!affero )\b(?:general public license|gpl)"
_LGPL = r"\b(?:(?:lesser|library) general public license|lgpl)"
_AGPL = r"\b(?:affero general public license|agpl)"
_APACHE = r"\bapache(?: software)?(?: license)?"
_MPL = r"\b(?:mozilla public license|mpl(?=v?(?:\d|\b)))"
_EPL = r"\b(?:eclipse public license|epl(?=v?(?:\d|\b)))"
_CC_BY = r"\b(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)\b"
_ND = r" (?:nd|no ?deriv\w*(?: works)?)\b"
_SA = r" (?:sa|share ?alike)\b"


class SentencePattern(NamedTuple):
    """A named sentence regex. An optional capture group extracts a version, appended to the identifier as ``-major.minor``."""

    identifier: str
    pattern: str


class LicenceRule(NamedTuple):
    """Maps consecutive sentence identifiers to a licence. ``?`` marks an optional identifier and ``*`` matches any version."""

    licence: str
    category: str
    sentences: str


def _build_grant_pattern(name_pattern: str, version_prefix: str = _VERSION) -> str:
    return rf"{_GRANT}{name_pattern}(?:{version_prefix}(\d(?:\.\d)?)\b)?"


DENIAL_PATTERN = SentencePattern("denial", _DENIAL)

SENTENCE_PATTERNS = (
    SentencePattern("copyright", r"(?:\bcopyright|©)(?: c| ©)? (?:19|20)\d\d\b"),
    SentencePattern("all-rights-reserved", r"\ball rights reserved\b"),
    SentencePattern(
        "mit-permission",
        r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    ),
    SentencePattern(
        "mit-condition",
        r"\bthe above copyright notice and this permission notice .{0,40}shall be included\b",
    ),
    SentencePattern(
        "isc-permission",
        r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose",
    ),
    SentencePattern(
        "isc-condition",
        r"\bprovided that the above copyright notice and this permission notice appear\b",
    ),
    SentencePattern(
        "bsd-permission",
        r"\bredistribution and use in source and binary forms with or without modification\b",
    ),
    SentencePattern(
        "bsd-source",
        r"\bredistributions of source code must retain the above copyright notice\b",
    ),
    SentencePattern(
        "bsd-binary",
        r"\bredistributions in binary form must reproduce the above copyright notice\b",
    ),
    SentencePattern(
        "bsd-advertising",
        r"\ball advertising materials mentioning features or use of this software\b",
    ),
    SentencePattern(
        "bsd-endorsement",
        r"\bbe used to endorse or promote products derived from this software\b",
    ),
    SentencePattern(
        "zlib-permission",
        r"\bpermission is granted to anyone to use this software for any purpose\b",
    ),
    SentencePattern(
        "zlib-origin", r"\bthe origin of this software must not be misrepresented\b"
    ),
    SentencePattern(
        "unlicense-release",
        r"\bfree and unencumbered software released into the public domain\b",
    ),
    SentencePattern(
        "public-domain",
        r"\b(?:released|dedicated|placed|is) (?:in|into|to) the public domain\b",
    ),
    SentencePattern(
        "as-is",
        r"\b(?:is provided|distributed on an) .{0,80}?\bas is\b.{0,60}?\bwarrant",
    ),
    SentencePattern("under-mit", _GRANT + r"\b(?:mit|expat)\b"),
    SentencePattern("under-isc", _GRANT + r"\bisc\b"),
    SentencePattern(
        "under-bsd-2",
        _GRANT + r"\b(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)\b",
    ),
    SentencePattern(
        "under-bsd-3",
        _GRANT
        + r"\b(?:bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd)\b",
    ),
    SentencePattern("under-unlicense", _GRANT + r"\bunlicense\b"),
    SentencePattern("under-cc0", _GRANT + r"\b(?:cc0|creative commons zero)\b"),
    SentencePattern("under-apache", _build_grant_pattern(_APACHE)),
    SentencePattern("under-gpl", _build_grant_pattern(_GPL)),
    SentencePattern("under-lgpl", _build_grant_pattern(_LGPL)),
    SentencePattern("under-agpl", _build_grant_pattern(_AGPL)),
    SentencePattern(
        "or-later",
        r"(?:gpl|general public license).{0,120}?\bor (?:at your option )?(?:any )?later\b",
    ),
    SentencePattern("under-mpl", _build_grant_pattern(_MPL)),
    SentencePattern("under-epl", _build_grant_pattern(_EPL)),
    SentencePattern(
        "under-cc-by", _build_grant_pattern(f"{_CC_BY}(?!{_NC}|{_ND}|{_SA})", " ")
    ),
    SentencePattern("under-cc-by-sa", _build_grant_pattern(_CC_BY + _SA, " ")),
    SentencePattern("under-cc-by-nd", _build_grant_pattern(_CC_BY + _ND, " ")),
    SentencePattern(
        "under-cc-by-nc", _build_grant_pattern(f"{_CC_BY}{_NC}(?!{_ND}|{_SA})", " ")
    ),
    SentencePattern("under-cc-by-nc-sa", _build_grant_pattern(_CC_BY + _NC + _SA, " ")),
    SentencePattern("under-cc-by-nc-nd", _build_grant_pattern(_CC_BY + _NC + _ND, " ")),
)

# Order matters: a rule consumes the sentences it matches, so longer rules must precede the rules they contain.
LICENCE_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    LicenceRule(
        "BSD-3-Clause",
        PERMISSIVE,
        "bsd-permission bsd-source bsd-binary bsd-endorsement",
    ),
    LicenceRule("BSD-2-Clause", PERMISSIVE, "bsd-permission bsd-source bsd-binary"),
    LicenceRule("BSD-3-Clause", PERMISSIVE, "under-bsd-3"),
    LicenceRule("BSD-2-Clause", PERMISSIVE, "under-bsd-2"),
    LicenceRule("MIT", PERMISSIVE, "mit-permission mit-condition"),
    LicenceRule("MIT-0", PERMISSIVE, "mit-permission as-is"),
    LicenceRule("MIT", PERMISSIVE, "under-mit"),
    LicenceRule("ISC", PERMISSIVE, "isc-permission isc-condition"),
    LicenceRule("0BSD", PERMISSIVE, "isc-permission as-is"),
    LicenceRule("ISC", PERMISSIVE, "under-isc"),
    LicenceRule("Zlib", PERMISSIVE, "zlib-permission zlib-origin"),
    LicenceRule("Unlicense", PERMISSIVE, "unlicense-release public-domain?"),
    LicenceRule("Unlicense", PERMISSIVE, "under-unlicense"),
    LicenceRule("CC0-1.0", PERMISSIVE, "public-domain? under-cc0"),
    LicenceRule("LicenseRef-public-domain", PERMISSIVE, "public-domain"),
    LicenceRule("Apache*", PERMISSIVE, "under-apache*"),
    LicenceRule("AGPL*-or-later", COPYLEFT, "under-agpl* or-later"),
    LicenceRule("AGPL*", COPYLEFT, "under-agpl*"),
    LicenceRule("LGPL*-or-later", COPYLEFT, "under-lgpl* or-later"),
    LicenceRule("LGPL*", COPYLEFT, "under-lgpl*"),
    LicenceRule("GPL*-or-later", COPYLEFT, "under-gpl* or-later"),
    LicenceRule("GPL*", COPYLEFT, "under-gpl*"),
    LicenceRule("MPL*", COPYLEFT, "under-mpl*"),
    LicenceRule("EPL*", COPYLEFT, "under-epl*"),
    LicenceRule("CC-BY-NC-ND*", RESTRICTED, "under-cc-by-nc-nd*"),
    LicenceRule("CC-BY-NC-SA*", RESTRICTED, "under-cc-by-nc-sa*"),
    LicenceRule("CC-BY-NC*", RESTRICTED, "under-cc-by-nc*"),
    LicenceRule("CC-BY-ND*", RESTRICTED, "under-cc-by-nd*"),
    LicenceRule("CC-BY-SA*", COPYLEFT, "under-cc-by-sa*"),
    LicenceRule("CC-BY*", PERMISSIVE, "under-cc-by*"),
    LicenceRule("LicenseRef-all-rights-reserved", PROPRIETARY, "all-rights-reserved"),
)
