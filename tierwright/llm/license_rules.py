"""License detection rules, in priority order.

Patterns target text normalized to lowercase words separated by single spaces, so "GPL-2.0" becomes ``gpl 2 0``.
They match whole words only. A rule's keywords are the literal words outside any brackets, excluding stop words.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    pattern: str
    keywords: list[str]
    confidence: float
    is_base: bool


# Phrases that are always reported, even when another rule's match covers them.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

_LICENSE = "licen[cs]e"
_GAP = r"( [^ ]+){0,40}?"
_OR_LATER = (
    r"( of the licen[cs]e)? or( at your option)?( any)? (later|newer|higher)( version)?"
)
_BSD = "redistribution and use in source and binary forms"
_BSD_TWO_CLAUSES = f"{_BSD}{_GAP} redistributions of source code must retain{_GAP} redistributions in binary form must"

# Excerpts from license texts that are distinctive even when the license is not named.
_LICENSE_TEXT_PATTERNS = {
    "0bsd": [
        "distribute this software for any purpose with or without fee is hereby granted the software is provided"
    ],
    "agpl-3": [
        "specifically designed to ensure cooperation with the community in the case of network server software"
    ],
    "apache-1.1": [
        "the names apache and apache software foundation must not be used to endorse"
    ],
    "apache-2": [
        "licensed to the apache software foundation( asf)? under one or more contributor license agreements",
        "terms and conditions for use reproduction and distribution as defined by sections 1 through 9",
    ],
    "artistic-1": [
        "maintains some semblance of artistic control over the development of the package"
    ],
    "artistic-2": [
        "the copyright holder maintains some artistic control over the development of that package"
    ],
    "beerware": ["you think this stuff is worth it you can buy me a beer in return"],
    "bsd-4-clause": [
        f"{_BSD_TWO_CLAUSES}{_GAP} all advertising materials mentioning features"
    ],
    "bsd-3-clause": [
        f"{_BSD_TWO_CLAUSES}{_GAP} (neither the names?|the names?) of{_GAP} endorse or promote"
    ],
    "bsd-2-clause": [_BSD_TWO_CLAUSES],
    "bsd": [_BSD, f"governed by a bsd style {_LICENSE}"],
    "bsl-1": [
        "to any person or organization obtaining a copy of the software and accompanying documentation"
    ],
    "cc0-1": [
        "has waived all copyright and related or neighbou?ring rights",
        "affirmer hereby overtly fully",
    ],
    "elastic-2": [
        "you may not provide the software to third parties as a hosted or managed service"
    ],
    "fsfap": [
        "copying and distribution of this file with or without modification are permitted in any medium"
    ],
    "fsful": ["the free software foundation gives unlimited permission to copy"],
    "gfdl": [
        "with no invariant sections( with)? no front cover texts",
        "make a manual textbook or other functional",
    ],
    "gpl-2": [
        "to share and change free software to make sure the software is free for all its users this general"
    ],
    "gpl-3": [
        "is a free copyleft license for software and other kinds of works the licenses for most"
    ],
    "hpnd": [
        "permission to use copy modify and distribute this software and its documentation for any purpose"
    ],
    "ijg": ["based in part on the work of the independent jpeg group"],
    "isc": [
        "distribute this software for any purpose with or without fee is hereby granted provided that"
    ],
    "json": ["the software shall be used for good not evil"],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
    ],
    "mpl-2": [
        "if a copy of the mpl was not distributed with this file",
        "incompatible with secondary licenses",
    ],
    "ncsa": [
        f"permission is hereby granted free of charge{_GAP} to deal with the software without restriction"
    ],
    "ofl-1.1": ["to stimulate worldwide development of collaborative font projects"],
    "postgresql": [
        "for any purpose without fee and without a written agreement is hereby granted"
    ],
    "psf-2": ["this license agreement is between the python software foundation"],
    "public-domain": [
        "the author disclaims copyright to this source code",
        "is free of known copyright restrictions",
    ],
    "unlicense": [
        "this is free and unencumbered software released into the public domain"
    ],
    "x11": ["the name of the x consortium shall not be used in advertising"],
    "zlib": [
        "the origin of this software must not be misrepresented you must not claim that you wrote"
    ],
}

# Individual clauses from the body of a license, used to identify excerpts that omit its opening.
_CLAUSES = {
    "agpl-3": [
        "your modified version must prominently offer all users interacting with it remotely"
    ],
    "apache-1.1": [
        "the end user documentation included with the redistribution if any must include"
    ],
    "apache-2": [
        "the asf licenses this file to you",
        "if the work includes a notice text file as part of its",
    ],
    "apsl": [
        "this file contains original code and or modifications of original code as defined in"
    ],
    "artistic-1": [
        "you may charge a reasonable copying fee for any distribution of this package"
    ],
    "blessing": ["may you find forgiveness for yourself and forgive others"],
    "blueoak-1": [
        "this license gives everyone as much permission to work with this software as possible"
    ],
    "bsd-2-clause-patent": [
        "except for failure to satisfy the conditions of this license patent license to make"
    ],
    "bsd-3-clause-clear": [
        "no express or implied licenses to any party s patent rights are granted by this license"
    ],
    "bsd-3-clause-no-nuclear": [
        "in the design construction operation or maintenance of any nuclear facility"
    ],
    "bsl-1": [
        "solely in the form of machine executable object code generated by a source language processor"
    ],
    "busl-1.1": [
        "effective on the change date or the fourth anniversary of the first publicly available"
    ],
    "cddl": ["include this cddl header( notice)? in each file"],
    "cecill": [
        "under french law and abiding by the rules of distribution of free software"
    ],
    "commons-clause": [
        "the license does not grant to you the right to sell the software"
    ],
    "cpl-1": ["ibm is the initial agreement steward"],
    "elastic-2": [
        "you may not move change disable or circumvent the license key functionality"
    ],
    "epl-2": [
        "this source code may also be made available under the following secondary licenses"
    ],
    "epl": ["the eclipse foundation is the initial agreement steward"],
    "eupl": [
        "as soon( as)? they will be approved by the european commission subsequent versions"
    ],
    "fair": [
        "usage of the works is permitted provided that this instrument is retained with the works"
    ],
    "fsl": ["a permitted purpose is any purpose other than a competing use"],
    "ftl": [
        "this file is part of the freetype project and may only be used modified and distributed"
    ],
    "lgpl-2.1": [
        "we call this license the lesser general public license because it does less to protect"
    ],
    "lgpl-3": [
        "incorporates the terms and conditions of version 3 of the gnu general public license"
    ],
    "libpng": ["the png reference library is supplied as is"],
    "lppl": ["this work has the lppl maintenance status"],
    "mit": [
        "this permission notice shall be included in all copies or substantial portions of the software"
    ],
    "mpl-1.1": ["the initial developer of the original code is"],
    "ms-rl": ["for any file you distribute that contains code from the software"],
    "mulanpsl-2": [
        "you can use this software according to the terms and conditions of the mulan psl v2"
    ],
    "odbl-1": ["intended to allow users to freely share modify and use this database"],
    "ofl": ["neither the font software nor any of its individual components"],
    "openldap": ["the openldap foundation may revise this license from time to time"],
    "openssl": [
        "includes software developed by the openssl project for use in the openssl toolkit"
    ],
    "php": ["this product includes php( software)? freely available from"],
    "polyform-noncommercial": ["any noncommercial purpose is a permitted purpose"],
    "ruby": [
        "you may make and give away verbatim copies of the source form of the software without restriction"
    ],
    "sleepycat": [
        "in any form must be accompanied by information on how to obtain complete source code"
    ],
    "sspl-1": [
        "you must make the service source code available via network download to everyone at no charge"
    ],
    "tcl": [
        "no written agreement license or royalty fee is required for any of the authorized uses"
    ],
    "unicode": [
        "to any person obtaining a copy of( the unicode)? data files and any associated documentation"
    ],
    "unlicense": [
        "we make this dedication for the benefit of the public at large and to the detriment of our heirs"
    ],
    "upl-1": ["any piece of software and or hardware listed in the lrgrwrks txt file"],
    "vim": ["there are no restrictions on distributing unmodified copies of vim"],
    "w3c": [
        "the full text of this notice in a location viewable to users of the redistributed or derivative work"
    ],
    "wtfpl": ["changing it is allowed as long as the name is changed"],
    "zlib": ["altered source versions must be plainly marked as such"],
    "zpl": [
        "this license has been certified as open source it has also been designated as gpl compatible"
    ],
}

# License exceptions grant additional permissions and are reported alongside the license.
_EXCEPTIONS = {
    "autoconf-exception": [
        "as part of a program that contains a configuration script generated by autoconf"
    ],
    "bison-exception": [
        "you may create a larger work that contains part or all of the bison parser skeleton"
    ],
    "classpath-exception": [
        "permission to link this library with independent modules to produce an executable",
        "(with|subject to)( the)? classpath exception",
    ],
    "font-exception": [
        "this font does not by itself cause the resulting document to be covered"
    ],
    "gcc-exception": ["gcc runtime library exception", "with gcc exception"],
    "libtool-exception": [
        "as part of a program or library that is built using gnu libtool"
    ],
    "linux-syscall-note": ["with linux syscall note"],
    "llvm-exception": ["with llvm exceptions?"],
    "openssl-exception": [
        "permission to link the code of portions of this program with the openssl library"
    ],
}

# Versioned license families: (versions, full names, short name). A short name needs a version or "license" to match.
_FAMILIES = {
    "afl": ("1.2 2 2.1 3", [f"academic free {_LICENSE}"], "afl"),
    "agpl": (
        "1 3",
        [f"(gnu )?affero( general)? public {_LICENSE}", "affero gpl"],
        "agpl",
    ),
    "apache": ("1 1.1 2", [f"apache( software)? {_LICENSE}"], None),
    "apsl": ("1.2 2", [f"apple public source {_LICENSE}"], "apsl"),
    "artistic": (
        "1 2",
        [f"perl artistic {_LICENSE}", f"under( the terms of)? the artistic {_LICENSE}"],
        None,
    ),
    "bsl": ("1", [f"boost software {_LICENSE}"], None),
    "busl": ("1.1", [f"business source {_LICENSE}"], "busl"),
    "cddl": ("1 1.1", [f"common development and distribution {_LICENSE}"], "cddl"),
    "cdla-permissive": (
        "1 2",
        [f"community data {_LICENSE} agreement permissive"],
        "cdla permissive",
    ),
    "cdla-sharing": (
        "1",
        [f"community data {_LICENSE} agreement sharing"],
        "cdla sharing",
    ),
    "cecill": ("2 2.1", ["licence( de logiciel libre)? cecill"], "cecill"),
    "cpl": ("1", [f"common public {_LICENSE}"], None),
    "ecl": ("2", [f"educational community {_LICENSE}"], None),
    "elastic": ("2", [f"elastic {_LICENSE}"], None),
    "epl": ("1 2", [f"eclipse public {_LICENSE}"], None),
    "eupl": ("1.1 1.2", [f"european union public {_LICENSE}"], "eupl"),
    "gfdl": ("1.1 1.2 1.3", [f"(gnu )?free documentation {_LICENSE}"], "gfdl"),
    "gpl": ("1 2 3", [f"(gnu )?general public {_LICENSE}", "gnu gpl"], "gpl"),
    "lgpl": (
        "2 2.1 3",
        [f"(gnu )?(lesser|library) general public {_LICENSE}", "gnu lgpl"],
        "lgpl",
    ),
    "lppl": ("1.2 1.3", [f"latex project public {_LICENSE}"], "lppl"),
    "mpl": ("1 1.1 2", [f"mozilla public {_LICENSE}"], "mpl"),
    "odbl": ("1", [f"open database {_LICENSE}"], "odbl"),
    "odc-by": ("1", [f"open data commons attribution {_LICENSE}"], "odc by"),
    "ofl": ("1 1.1", [f"(sil )?open font {_LICENSE}"], "ofl"),
    "ogl-uk": ("1 2 3", [f"open government {_LICENSE}"], "ogl uk"),
    "osl": ("2 2.1 3", [f"open software {_LICENSE}"], "osl"),
    "pddl": ("1", [f"public domain dedication and {_LICENSE}"], None),
    "psf": ("2", [f"python software foundation {_LICENSE}"], None),
    "sspl": ("1", [f"server side public {_LICENSE}"], "sspl"),
    "upl": ("1", [f"universal permissive {_LICENSE}"], None),
    "zpl": ("2 2.1", [f"zope public {_LICENSE}"], None),
}
_OR_LATER_FAMILIES = ("agpl", "gfdl", "gpl", "lgpl")

_CREATIVE_COMMONS = ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")
_CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
_CREATIVE_COMMONS_TERMS = {
    "by": "attribution",
    "nc": "(non ?commercial)",
    "nd": "(no ?deriv(s|atives|ative works))",
    "sa": "(share ?alike)",
}

# Licenses identified by name alone.
_NAMES = {
    "0bsd": ["zero clause bsd", f"bsd zero clause {_LICENSE}"],
    "apache-2": [
        f"apache 2( 0)? {_LICENSE}d?",
        "(licensed|released) under apache 2( 0)?",
    ],
    "beerware": [f"beer ware {_LICENSE}", f"beerware {_LICENSE}"],
    "bsd-2-clause": [
        "bsd (2|two) clause",
        "(2|two) clause bsd",
        f"simplified bsd {_LICENSE}",
        f"freebsd {_LICENSE}",
    ],
    "bsd-3-clause": [
        "bsd (3|three) clause",
        "(3|three) clause bsd",
        f"(new|modified|revised) bsd {_LICENSE}",
    ],
    "bsd-4-clause": [
        "bsd (4|four) clause",
        "(4|four) clause bsd",
        f"original bsd {_LICENSE}",
    ],
    "bsd": [f"bsd( style)? {_LICENSE}d?"],
    "cc0-1": ["cc0( 1 0)?( universal)?", "creative commons zero"],
    "commons-clause": [f"commons clause {_LICENSE} condition"],
    "cpal": [f"common public attribution {_LICENSE}"],
    "cpol": [f"code project open {_LICENSE}"],
    "dl-de": ["datenlizenz deutschland", f"data {_LICENSE} germany"],
    "edl": [f"eclipse distribution {_LICENSE}"],
    "etalab": ["licence ouverte (open licence|etalab)", f"etalab open {_LICENSE}"],
    "fal": [f"free art {_LICENSE}", "licence art libre"],
    "fsl": [f"functional source {_LICENSE}"],
    "ftl": [f"freetype( project)? {_LICENSE}"],
    "hippocratic": [f"hippocratic {_LICENSE}"],
    "ipl": [f"ibm public {_LICENSE}"],
    "isc": [f"isc {_LICENSE}d?"],
    "mit-0": ["mit no attribution", f"mit 0 {_LICENSE}"],
    "mit": [
        f"mit( style)? {_LICENSE}d?",
        f"expat {_LICENSE}",
        "(licensed|released) under mit",
        "licen(ce|cia) mit",
    ],
    "ms-pl": [f"microsoft public {_LICENSE}"],
    "ms-rl": [f"microsoft reciprocal {_LICENSE}"],
    "mulanpsl": [
        f"mulan permissive software {_LICENSE}",
        "licensed under( the)? mulan psl",
    ],
    "nasa": ["nasa open source agreement"],
    "ncsa": [f"ncsa open source {_LICENSE}"],
    "nlod": [f"norwegian {_LICENSE} for open government data"],
    "npl": [f"netscape public {_LICENSE}"],
    "openldap": [f"openldap public {_LICENSE}"],
    "openrail": [
        "(creativeml|bigscience|bigcode) openrail( m)?",
        f"responsible ai {_LICENSE}",
    ],
    "openssl": [f"openssl {_LICENSE}"],
    "opl": [f"open publication {_LICENSE}"],
    "php": [f"(under|of) the php {_LICENSE}"],
    "polyform-noncommercial": [f"polyform noncommercial {_LICENSE}"],
    "polyform-shield": [f"polyform shield {_LICENSE}"],
    "polyform-small-business": [f"polyform small business {_LICENSE}"],
    "postgresql": [f"postgresql {_LICENSE}"],
    "qpl": [f"q public {_LICENSE}"],
    "rpl": [f"reciprocal public {_LICENSE}"],
    "sissl": [f"sun industry standards source {_LICENSE}"],
    "sleepycat": [f"sleepycat( public)? {_LICENSE}"],
    "unicode": [f"unicode( inc)? {_LICENSE}"],
    "unlicense": ["the unlicense"],
    "w3c": [f"w3c software( and document)?( notice and)? {_LICENSE}"],
    "wtfpl": ["wtfpl"],
    "x11": [f"x11 {_LICENSE}"],
    "zlib": [f"zlib( libpng)? {_LICENSE}"],
}

_URL_PATTERNS = {
    "agpl-3": ["gnu org licenses agpl 3 0"],
    "apache-2": [
        "apache org licenses license 2 0",
        "opensource org licenses? apache 2 0",
    ],
    "blueoak-1": ["blueoakcouncil org license 1 0 0"],
    "bsd-2-clause": ["opensource org licenses? bsd 2 clause"],
    "bsd-3-clause": ["opensource org licenses? bsd 3 clause"],
    "bsl-1": ["boost org license 1 0"],
    "cc0-1": ["creativecommons org publicdomain zero 1 0"],
    "epl-1": ["eclipse org legal epl v10"],
    "epl-2": ["eclipse org legal epl (2 0|v20)"],
    "gfdl": ["gnu org (licenses|copyleft) fdl"],
    "gpl-2": ["gnu org licenses( old licenses)? gpl 2 0"],
    "gpl-3": ["gnu org licenses gpl 3 0"],
    "isc": ["opensource org licenses? isc"],
    "lgpl-2.1": ["gnu org licenses( old licenses)? lgpl 2 1"],
    "lgpl-3": ["gnu org licenses lgpl 3 0"],
    "mit": ["opensource org licenses? mit", "choosealicense com licenses mit"],
    "mpl-2": ["mozilla org mpl 2 0"],
    "odbl": ["opendatacommons org licenses odbl"],
    "odc-by": ["opendatacommons org licenses by"],
    "ofl": ["scripts sil org ofl", "openfontlicense org"],
    "pddl": ["opendatacommons org licenses pddl"],
    "public-domain": ["creativecommons org publicdomain mark 1 0"],
    "unlicense": ["unlicense org"],
}

# Rights notices that do not name a specific license.
_NOTICES = {
    "public-domain": [
        "(released|dedicated|placed) (in|into|to) the public domain",
        "work is in the public domain",
    ],
    "no-ai-training": [
        "(may|must|shall) not be used (for|to) train(ing)?( any)? (ai|artificial intelligence|machine learning)",
        "reserved including( those| rights)? for text and data mining",
    ],
    "non-commercial": [
        "for( personal)?( and)? (non ?commercial) (use|purposes) only",
        "not for commercial use",
    ],
    "proprietary": [
        "proprietary and confidential",
        "confidential and proprietary",
        "unauthori[sz]ed (copying|reproduction|distribution)( [^ ]+){0,12}? is( strictly)? prohibited",
        "no part of this (book|publication|work|document) may be reproduced",
        f"end user {_LICENSE} agreement",
    ],
    "all-rights-reserved": [
        "all rights reserved",
        "alle rechte vorbehalten",
        "tous droits réservés",
        "todos los derechos reservados",
        "todos os direitos reservados",
        "tutti i diritti( sono)? riservati",
        "alle rechten voorbehouden",
        "alla rättigheter förbehållna",
        "kaikki oikeudet pidätetään",
        "wszelkie prawa zastrzeżone",
        "všechna práva vyhrazena",
        "minden jog fenntartva",
        "toate drepturile rezervate",
        "tüm hakları saklıdır",
        "[Вв]се права защищены",
    ],
    "creative-commons": [
        f"creative commons {_LICENSE}",
        "(licence|licencia) creative commons",
    ],
}

_STOP_WORDS = "a all and any are as be by can for from has if in is it no not of on or that the this to with".split()


def _build_version_pattern(version: str) -> str:
    return version.replace(".", " ") if "." in version else f"{version}( 0)?"


def _flatten_patterns(
    patterns_by_label: dict[str, list[str]],
) -> Iterator[tuple[str, str]]:
    return (
        (label, pattern)
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    )


def _iter_spdx_tags() -> Iterator[tuple[str, str]]:
    for family, (versions, _, _) in _FAMILIES.items():
        for version in versions.split():
            yield f"{family}-{version}", f"{family.replace('-', ' ')} ({_build_version_pattern(version)})( only)?"
            if family in _OR_LATER_FAMILIES:
                yield f"{family}-{version}-or-later", f"{family} ({_build_version_pattern(version)}) or later"
    for clause_count in "234":
        yield f"bsd-{clause_count}-clause", f"bsd {clause_count} clause"
    yield "cc0-1", "cc0 1 0"
    for label in (
        "0bsd",
        "isc",
        "mit",
        "mit-0",
        "ms-pl",
        "ms-rl",
        "ncsa",
        "postgresql",
        "unlicense",
        "x11",
        "zlib",
    ):
        yield label, label.replace("-", " ")


def _iter_versioned_names() -> Iterator[tuple[str, str]]:
    version_prefix = "( as published by the free software foundation)?( either)?"
    for family, (versions, names, short_name) in _FAMILIES.items():
        for version in versions.split():
            version_pattern = f"((version |ver |v ?)?{_build_version_pattern(version)})"
            patterns = [
                f"{name}{version_prefix} {version_pattern}" for name in names
            ] + ([f"{short_name} {version_pattern}"] if short_name else [])
            if family in _OR_LATER_FAMILIES:
                patterns.append(f"{short_name}v{_build_version_pattern(version)}")
            for pattern in patterns:
                if family in _OR_LATER_FAMILIES:
                    yield f"{family}-{version}-or-later", pattern + _OR_LATER
                yield f"{family}-{version}", pattern
    for label, name in _iter_creative_commons_names():
        for version in _CREATIVE_COMMONS_VERSIONS.split():
            yield f"{label}-{version.removesuffix('.0')}", f"{name}( {_LICENSE})? ({_build_version_pattern(version)})"


def _iter_creative_commons_names() -> Iterator[tuple[str, str]]:
    for code in _CREATIVE_COMMONS:
        terms = code.split("-")
        yield f"cc-{code}", f"cc {' '.join(terms)}"
        yield f"cc-{code}", f"creativecommons org licenses {' '.join(terms)}"
        yield f"cc-{code}", f"creative commons {' '.join(_CREATIVE_COMMONS_TERMS[term] for term in terms)}"


def _iter_unversioned_names() -> Iterator[tuple[str, str]]:
    yield from _flatten_patterns(_NAMES)
    yield from _iter_creative_commons_names()
    for family, (_, names, short_name) in _FAMILIES.items():
        yield from (
            (family, name)
            for name in names + ([f"{short_name} {_LICENSE}d?"] if short_name else [])
        )


def _extract_keywords(pattern: str) -> list[str]:
    """Return literal words that every match of `pattern` must contain, excluding stop words."""
    depth, top_level_text = 0, ""
    for idx, character in enumerate(pattern):
        if character == "(" and not depth:
            adds_whole_words = pattern[idx + 1] == " " or re.match(
                r"\(\w+ \)\?", pattern[idx:]
            )
            top_level_text += "\t" if adds_whole_words else "*"
        depth += (character == "(") - (character == ")")
        top_level_text += character if not depth and character != ")" else ""
    words = re.sub(r"\t(\{.*?\})?\??", "", top_level_text).split(" ")
    return [word for word in words if word.isalnum() and word not in _STOP_WORDS]


def _build_rules() -> list[LicenseRule]:
    tiers = [
        (
            1.0,
            False,
            (
                (label, f"spdx license identifier {tag}")
                for label, tag in _iter_spdx_tags()
            ),
        ),
        (0.95, False, _flatten_patterns(_LICENSE_TEXT_PATTERNS)),
        (0.9, False, _flatten_patterns(_URL_PATTERNS)),
        (0.85, False, _flatten_patterns(_EXCEPTIONS)),
        (0.85, False, _iter_versioned_names()),
        (0.8, True, BASE_PHRASES.items()),
        (0.7, False, _flatten_patterns(_CLAUSES)),
        (0.6, False, _iter_unversioned_names()),
        (0.4, False, _flatten_patterns(_NOTICES)),
    ]
    return [
        LicenseRule(label, pattern, _extract_keywords(pattern), confidence, is_base)
        for confidence, is_base, signatures in tiers
        for label, pattern in signatures
    ]


RULES = _build_rules()
