"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

from typing import NamedTuple

# All patterns are regular expressions over normalized text: lowercased, with "licence" spelt
# "license" and each run of non-alphanumeric characters replaced by a single space.

# Phrases that introduce a licence grant. The explicit ones are always followed by a licence.
SPDX_TAG = "spdx license identifier"
EXPLICIT_GRANT_PATTERN = f"licensed under|{SPDX_TAG}"
GRANT_PATTERN = (
    f"{EXPLICIT_GRANT_PATTERN}|subject to(?= the)"
    "|(?:released|distributed|available|published|provided|offered|modify it) under"
)

# Phrases that negate the grant that follows, and phrases that end a grant's list of licences.
NEGATION_PATTERN = (
    "(?:not(?! only)|cannot|[a-z]{2,6}n t|never|no longer|neither|nor|formerly|previously)"
    "(?: (?:be|been|being|to|yet|is|it|[a-z]+ly)){0,3}"
)
GRANT_END_PATTERN = "(?<!must )not|rather than|instead of|unlike|(?:in)?compatible"

# Maps each sentence identifier to its pattern. If two patterns match starting at the same word, the
# one listed first takes precedence.
SENTENCE_PATTERNS = {
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "as_is": "(?:the|this) software is provided(?: by(?: [a-z0-9]+){1,12})? as is",
    "bsd_preamble": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "boost_title": "boost software license version 1 0 august 17th 2003",
    "boost_permission": "permission is hereby granted free of charge to any person or organization",
    "apache2_title": "apache license version 2 0 january 2004",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "agpl3_title": "gnu affero general public license version 3 19 november 2007",
    "lgpl3_title": "gnu lesser general public license version 3 29 june 2007",
    "lgpl21_title": "gnu lesser general public license version 2 1 february 1999",
    "gpl3_title": "gnu general public license version 3 29 june 2007",
    "gpl2_title": "gnu general public license version 2 june 1991",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies",
    "end_of_terms": "end of terms and conditions",
    "mpl11_title": "mozilla public license version 1 1 1$",
    "mpl11_definition": "commercial use means distribution or otherwise making the covered code",
    "mpl11_last_note": "you should use the text of this exhibit a",
    "mpl_developer": "the initial developer of the original code is",
    "rights_reserved": "all rights reserved",
}

_VERSION = "(?: license)? ?(?:version |v ?)?"
_BY, _NC = "by|attribution", "nc|non ?commercial"
_SA = "sa|share ?alike"
_ND = "nd|no ?deriv(?:ative)?s"
_GPL = ("general public", "gpl")
_AGPL = ("affero (?:general public|gpl)", "agpl")
_LGPL = "(?:lesser|library) (?:general public|gpl)", "lgpl"


def _gnu_pattern(full_name: str, short_name: str, version: str = "") -> str:
    """Build a regex for a GNU licence's full or short name, with the version before or after it."""
    name_pattern = (
        f"(?:gnu )?(?:{full_name}(?: license)?(?: {short_name})?|{short_name})"
    )
    publisher_clause = "(?: as published by the free software foundation)?(?: either)?"
    return (
        f"{name_pattern}{publisher_clause}{_VERSION}{version}|version {version} of the {name_pattern}"
        if version
        else name_pattern
    )


def _creative_commons_pattern(*terms: str) -> str:
    return "(?:cc|creative commons) " + " ".join(f"(?:{term})" for term in terms)


def _standalone_name_pattern(name: str) -> str:
    """Build a regex for an ambiguous licence name, such as one shared with a publisher.

    The name matches only at the end of the text or before a word expected after a licence name.
    """
    allowed_next_words = (
        "licenses?|style|open|software|terms|and|or|with|see|copyright|version|v?[0-9]+"
    )
    return rf"{name}(?= ?$| (?:{allowed_next_words}|mit|isc|bsd|apache|[al]?gpl\w*)\b)"


# Maps each identifier to the licence names that match it within a grant. Precedence is the same as
# in SENTENCE_PATTERNS.
LICENSE_NAME_PATTERNS = {
    "mit0_grant": "mit 0|mit no attribution",
    "mit_grant": _standalone_name_pattern("mit"),
    "isc_grant": _standalone_name_pattern("isc"),
    "bsd0_grant": "0bsd",
    "bsd4_grant": "bsd 4 clause|4 clause bsd|original bsd",
    "bsd3_grant": "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "bsd2_grant": "bsd 2 clause|2 clause bsd|simplified bsd",
    "bsd_grant": _standalone_name_pattern("bsd") + "(?: style)?",
    "apache2_grant": f"apache(?: software)?{_VERSION}2",
    "boost_grant": "boost software license|bsl 1 0",
    "zlib_grant": _standalone_name_pattern("zlib"),
    "unlicense_grant": "unlicense",
    "mpl2_grant": f"(?:mozilla public|mpl){_VERSION}2",
    "mpl11_grant": f"(?:mozilla public|mpl){_VERSION}1 1",
    "epl_grant": f"eclipse public license|{_standalone_name_pattern('epl')}",
    "gfdl_grant": "gnu free documentation license|gfdl",
    "agpl3_grant": _gnu_pattern(*_AGPL, "3"),
    "lgpl3_grant": _gnu_pattern(*_LGPL, "3"),
    "lgpl21_grant": _gnu_pattern(*_LGPL, "2 1"),
    "gpl3_grant": _gnu_pattern(*_GPL, "3"),
    "gpl2_grant": _gnu_pattern(*_GPL, "2"),
    "agpl_grant": _gnu_pattern(*_AGPL) + "(?:v?[0-9])?",
    "lgpl_grant": _gnu_pattern(*_LGPL) + "(?:v?[0-9])?",
    "gpl_grant": _gnu_pattern(*_GPL) + "(?:v?[0-9])?",
    "cc_by_nc_sa_grant": _creative_commons_pattern(_BY, _NC, _SA),
    "cc_by_nc_nd_grant": _creative_commons_pattern(_BY, _NC, _ND),
    "cc_by_nc_grant": _creative_commons_pattern(_BY, _NC),
    "cc_by_sa_grant": _creative_commons_pattern(_BY, _SA),
    "cc_by_nd_grant": _creative_commons_pattern(_BY, _ND),
    "cc_by_grant": _creative_commons_pattern(_BY),
    "cc0_grant": "cc0|creative commons zero",
}

# Added to any grant that includes an unrecognized licence name or names no known licence.
OTHER_GRANT = "other_grant"

# Words that can precede "license" without being a licence name.
NAME_STOPWORDS = (
    "the|this|that|an?|either|both|each|these|those|said|such|same|see|file|in|of|for|its|and|or"
    "|full|following|accompanying|source|software|international|unported|universal|public|[0-9]+"
)

# Texts with none of these keywords cannot match any rule, so they skip sentence splitting.
PREFILTER_KEYWORDS = (
    "licen",
    "under",
    "permission",
    "software",
    "redistribution",
    "subject",
    "reserved",
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence and the ordered sequence of sentences that identifies it.

    If the ``closing`` sentence appears later, everything before it is treated as the licence body,
    and any grants within it are ignored.
    """

    name: str
    category: str
    sentences: str
    closing: str | None = None


# Rules are applied in order and consume the sentences they match, so a longer sequence must precede
# any sequence it contains. Names are SPDX identifiers, without a version if none is parsed.
RULES = (
    LicenseRule(
        "Apache-2.0", "permissive", "apache2_title apache_terms", "end_of_terms"
    ),
    LicenseRule("AGPL-3.0", "copyleft", "agpl3_title gnu_verbatim", "end_of_terms"),
    LicenseRule("LGPL-3.0", "copyleft", "lgpl3_title gnu_verbatim"),
    LicenseRule("LGPL-2.1", "copyleft", "lgpl21_title gnu_verbatim", "end_of_terms"),
    LicenseRule("GPL-3.0", "copyleft", "gpl3_title gnu_verbatim", "end_of_terms"),
    LicenseRule("GPL-2.0", "copyleft", "gpl2_title gnu_verbatim", "end_of_terms"),
    LicenseRule(
        "MPL-1.1", "copyleft", "mpl11_title mpl11_definition", "mpl11_last_note"
    ),
    LicenseRule("MPL-1.1", "copyleft", "mpl_developer rights_reserved"),
    LicenseRule("BSL-1.0", "permissive", "boost_title boost_permission"),
    LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_preamble bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_preamble bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_preamble bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit_permission mit_condition"),
    LicenseRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenseRule("ISC", "permissive", "isc_permission as_is"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("CC0-1.0", "public_domain", "cc0_grant"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    LicenseRule("MIT", "permissive", "mit_grant"),
    LicenseRule("MIT-0", "permissive", "mit0_grant"),
    LicenseRule("BSL-1.0", "permissive", "boost_grant"),
    LicenseRule("Zlib", "permissive", "zlib_grant"),
    LicenseRule("ISC", "permissive", "isc_grant"),
    LicenseRule("BSD-4-Clause", "permissive", "bsd4_grant"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd3_grant"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd2_grant"),
    LicenseRule("0BSD", "permissive", "bsd0_grant"),
    LicenseRule("BSD", "permissive", "bsd_grant"),
    LicenseRule("Apache-2.0", "permissive", "apache2_grant"),
    LicenseRule("CC-BY", "permissive", "cc_by_grant"),
    LicenseRule("MPL-2.0", "copyleft", "mpl2_grant"),
    LicenseRule("MPL-1.1", "copyleft", "mpl11_grant"),
    LicenseRule("EPL", "copyleft", "epl_grant"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl3_grant"),
    LicenseRule("LGPL-3.0", "copyleft", "lgpl3_grant"),
    LicenseRule("LGPL-2.1", "copyleft", "lgpl21_grant"),
    LicenseRule("GPL-3.0", "copyleft", "gpl3_grant"),
    LicenseRule("GPL-2.0", "copyleft", "gpl2_grant"),
    LicenseRule("AGPL", "copyleft", "agpl_grant"),
    LicenseRule("LGPL", "copyleft", "lgpl_grant"),
    LicenseRule("GPL", "copyleft", "gpl_grant"),
    LicenseRule("GFDL", "copyleft", "gfdl_grant"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa_grant"),
    LicenseRule("CC-BY-NC-SA", "restricted", "cc_by_nc_sa_grant"),
    LicenseRule("CC-BY-NC-ND", "restricted", "cc_by_nc_nd_grant"),
    LicenseRule("CC-BY-NC", "restricted", "cc_by_nc_grant"),
    LicenseRule("CC-BY-ND", "restricted", "cc_by_nd_grant"),
    LicenseRule("Unrecognised", "unknown", OTHER_GRANT),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)

# Many notices start with this sentence and then grant a licence, so any rule may consume it.
OPENING_SENTENCE = "rights_reserved"
