"""License detection rules, written as regular expressions over lowercase words separated by single spaces.

Punctuation is stripped before matching, so "GPL-2.0" becomes "gpl 2 0". Each rule has a label, prefilter keywords and
a pattern. Every match must contain at least one of the keywords as a whole word. Labels are lowercase SPDX
identifiers where one exists.
"""

from typing import NamedTuple


class Tier(NamedTuple):
    """An evidence type, with a priority for resolving overlapping detections and a confidence from 0 to 1."""

    name: str
    priority: int
    confidence: float


class Rule(NamedTuple):
    """A license detection rule. A rule without a label only suppresses overlapping detections."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    tier: Tier


NEGATION = Tier("denial", 60, 0.0)
LICENSE_TEXT = Tier("wording", 50, 1.0)
URL = Tier("address", 40, 0.95)
VERSIONED_NAME = Tier("versioned name", 30, 0.9)
NAME = Tier("name", 20, 0.75)
PHRASE = Tier("phrase", 10, 0.5)

LICENSE = "licen[cs]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
GPL = f"(?:gnu )?general public {LICENSE}(?: gpl)?"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE}(?: lgpl)?"
AGPL = f"(?:gnu )?affero general public {LICENSE}(?: agpl)?"
FSF = "as published by the free software foundation (?:either )?version"
OR_LATER = f"(?: of the {LICENSE})? or (?:at your option )?(?:any )?(?:later|newer)"
CC_BY = "(?:cc by|creative commons (?:by|attribution))"
NC = "(?:nc|non ?commercial)"
SA = "(?:sa|share ?alike)"
ND = "(?:nd|no ?deriv(?:s|atives|ative works))"
CC_URL = "creativecommons org"
OSI_URL = "opensource org licenses?"
GNU_URL = "gnu org licenses(?: old licenses)?"
GRANTED = "(?:licen[cs]ed|released|distributed|published|available|covered)"
BSD_GRANT = "redistribution and use in source and binary forms with or without modification are permitted"
NO_ENDORSEMENT = "be used to endorse or promote products derived from this software"


def _gap_pattern(max_words: int) -> str:
    return f" (?:[^ ]+ ){{0,{max_words}}}?"


def _build_rules(tier: Tier, *specs: tuple[str | None, str, str]) -> tuple[Rule, ...]:
    return tuple(
        Rule(label, tuple(keywords.split()), pattern, tier)
        for label, keywords, pattern in specs
    )


NEGATION_RULES = _build_rules(
    NEGATION,
    (
        None,
        "under",
        f"(?:not|never|no longer) {GRANTED} under (?:the terms of )?(?:the |an? )?(?:gnu )?[^ ]+",
    ),
    (None, "compatible incompatible", "(?:in)?compatible with (?:the )?(?:gnu )?[^ ]+"),
    (None, "domain", "not (?:yet )?(?:in|part of) the public domain"),
)

LICENSE_TEXT_RULES = _build_rules(
    LICENSE_TEXT,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "supporting",
        "that copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        f"{BSD_GRANT}{_gap_pattern(90)}all advertising materials{_gap_pattern(60)}{NO_ENDORSEMENT}",
    ),
    ("bsd-3-clause", "endorse", f"{BSD_GRANT}{_gap_pattern(110)}{NO_ENDORSEMENT}"),
    (
        "bsd-2-clause",
        "redistribution",
        f"{BSD_GRANT}{_gap_pattern(80)}with the distribution this software is provided",
    ),
    ("bsd", "redistribution", BSD_GRANT),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution 1 definitions",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    ("gpl-3.0-or-later", "foundation", f"{GPL} {FSF} 3{OR_LATER}"),
    ("gpl-2.0-or-later", "foundation", f"{GPL} {FSF} 2{OR_LATER}"),
    ("gpl-1.0-or-later", "foundation", f"{GPL} {FSF} 1{OR_LATER}"),
    ("gpl-3.0", "foundation", f"{GPL} {FSF} 3"),
    ("gpl-2.0", "foundation", f"{GPL} {FSF} 2"),
    (
        "gpl-3.0",
        "copyleft",
        f"{GPL} is a free copyleft license for software and other kinds of works",
    ),
    (
        "gpl-2.0",
        "guarantee",
        f"by contrast the {GPL} is intended to guarantee your freedom to share and change free",
    ),
    ("lgpl-3.0-or-later", "foundation", f"{LGPL} {FSF} 3{OR_LATER}"),
    ("lgpl-2.1-or-later", "foundation", f"{LGPL} {FSF} 2 1{OR_LATER}"),
    ("lgpl-2.0-or-later", "foundation", f"{LGPL} {FSF} 2{OR_LATER}"),
    ("lgpl-3.0", "foundation", f"{LGPL} {FSF} 3"),
    ("lgpl-2.1", "foundation", f"{LGPL} {FSF} 2 1"),
    ("lgpl-2.0", "foundation", f"{LGPL} {FSF} 2"),
    ("agpl-3.0-or-later", "affero", f"{AGPL} {FSF} 3{OR_LATER}"),
    ("agpl-3.0", "affero", f"{AGPL} {FSF} 3"),
    (
        "agpl-3.0",
        "affero",
        f"{AGPL} is a free copyleft license for software and other kinds of works",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "classpath-exception-2.0",
        "independent",
        "give you permission to link this library with independent modules",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy distribute and modify it",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "neighboring",
        "(?:waived|dedicated) all copyright and related (?:or|and) neighboring rights",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "artistic-1.0-perl",
        "perl",
        "under the same terms as (?:the )?perl (?:5 programming language system )?itself",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "psf-2.0",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "gutenberg",
        "ebook",
        f"this ebook is for the use of anyone anywhere{_gap_pattern(12)}at no cost",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|document|work) may be reproduced",
    ),
    (
        "proprietary",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction|distribution){_gap_pattern(10)}prohibited",
    ),
)

URL_RULES = _build_rules(
    URL,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", f"{OSI_URL} mit"),
    ("isc", "opensource", f"{OSI_URL} isc"),
    ("bsd-3-clause", "opensource", f"{OSI_URL} bsd 3 clause"),
    ("bsd-2-clause", "opensource", f"{OSI_URL} bsd (?:2 clause|license)"),
    ("zlib", "opensource", f"{OSI_URL} zlib"),
    ("gpl-3.0", "gnu", f"{GNU_URL} gpl (?:3 0|html|txt)"),
    ("gpl-2.0", "gnu", f"{GNU_URL} gpl 2 0"),
    ("lgpl-3.0", "gnu", f"{GNU_URL} lgpl (?:3 0|html|txt)"),
    ("lgpl-2.1", "gnu", f"{GNU_URL} lgpl 2 1"),
    ("agpl-3.0", "gnu", f"{GNU_URL} agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL} licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL} licenses by (?:nc nd|nd nc)"),
    ("cc-by-nc", "creativecommons", f"{CC_URL} licenses by nc"),
    ("cc-by-nd", "creativecommons", f"{CC_URL} licenses by nd"),
    ("cc-by-sa", "creativecommons", f"{CC_URL} licenses by sa"),
    ("cc-by", "creativecommons", f"{CC_URL} licenses by"),
    ("cc0-1.0", "creativecommons", f"{CC_URL} publicdomain zero"),
    ("public-domain", "creativecommons", f"{CC_URL} publicdomain mark"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("php-3.01", "php", "php net license 3 01"),
    ("lppl", "lppl", "latex project org lppl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

VERSIONED_NAME_RULES = _build_rules(
    VERSIONED_NAME,
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{LICENSE} )?{VERSION_PREFIX}2 0|apache {LICENSE} {VERSION_PREFIX}2|apache {VERSION_PREFIX}2 {LICENSE}",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1|identifier apache 1 1",
    ),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 0|identifier apache 1 0",
    ),
    (
        "agpl-3.0-or-later",
        "affero agpl agplv3",
        f"(?:(?:{AGPL}|agpl) {VERSION_PREFIX}3|agplv3)(?: 0)?{OR_LATER}",
    ),
    (
        "agpl-3.0",
        "affero agpl agplv3",
        f"(?:{AGPL}|agpl|affero gpl) {VERSION_PREFIX}3|agplv3",
    ),
    ("agpl-1.0", "affero agpl", f"(?:{AGPL}|agpl) {VERSION_PREFIX}1"),
    (
        "lgpl-3.0-or-later",
        "general lgpl lgplv3",
        f"(?:(?:{LGPL}|lgpl) {VERSION_PREFIX}3|lgplv3)(?: 0)?{OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "general lgpl lgplv2",
        f"(?:(?:{LGPL}|lgpl) {VERSION_PREFIX}2|lgplv2) 1{OR_LATER}",
    ),
    (
        "lgpl-2.0-or-later",
        "general lgpl lgplv2",
        f"(?:(?:{LGPL}|lgpl) {VERSION_PREFIX}2|lgplv2)(?: 0)?{OR_LATER}",
    ),
    ("lgpl-3.0", "general lgpl lgplv3", f"(?:{LGPL}|lgpl) {VERSION_PREFIX}3|lgplv3"),
    (
        "lgpl-2.1",
        "general lgpl lgplv2",
        f"(?:{LGPL}|lgpl) {VERSION_PREFIX}2 1|lgplv2 1",
    ),
    ("lgpl-2.0", "general lgpl lgplv2", f"(?:{LGPL}|lgpl) {VERSION_PREFIX}2|lgplv2"),
    (
        "gpl-3.0-or-later",
        "general gpl gplv3",
        f"(?:(?:{GPL}|gpl) {VERSION_PREFIX}3|gplv3)(?: 0)?{OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "general gpl gplv2",
        f"(?:(?:{GPL}|gpl) {VERSION_PREFIX}2|gplv2)(?: 0)?{OR_LATER}",
    ),
    (
        "gpl-3.0",
        "general gpl gplv3 gpl3",
        f"(?:{GPL}|gpl) {VERSION_PREFIX}3|gplv?3|version 3 of the {GPL}",
    ),
    (
        "gpl-2.0",
        "general gpl gplv2 gpl2",
        f"(?:{GPL}|gpl) {VERSION_PREFIX}2|gplv?2|version 2 of the {GPL}",
    ),
    ("gpl-1.0", "general gpl gplv1", f"{GPL} version 1|gpl 1 0|gplv1"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION_PREFIX}1 1",
    ),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}2"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}1 1"),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}1 0"),
    ("npl-1.1", "netscape", f"netscape public {LICENSE} {VERSION_PREFIX}1 1"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}1 0"),
    ("cpl-1.0", "common cpl", f"(?:common public {LICENSE}|cpl) {VERSION_PREFIX}1 0"),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 1",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd {LICENSE}",
    ),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-2-clause",
        "bsd freebsd",
        f"bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified bsd|freebsd) {LICENSE}",
    ),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause"),
    ("0bsd", "bsd 0bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("mit-0", "mit", f"mit no attribution|identifier mit 0|mit 0 {LICENSE}"),
    ("cc-by-nc-sa", "cc commons", f"{CC_BY} {NC} {SA}"),
    ("cc-by-nc-nd", "cc commons", f"{CC_BY} {NC} {ND}"),
    ("cc-by-nc", "cc commons", f"{CC_BY} {NC}"),
    ("cc-by-nd", "cc commons", f"{CC_BY} {ND}"),
    ("cc-by-sa", "cc commons", f"{CC_BY} {SA}"),
    ("cc-by", "cc commons", f"{CC_BY} (?:{LICENSE} )?[1-4] [05]"),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-nc",
        "commerciale",
        "(?:attribution|paternité) pas d(?: |’)utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:attribution|paternité) partage dans les mêmes conditions",
    ),
    ("cc-by-nd", "modification", "(?:attribution|paternité) pas de modification"),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?",
    ),
    ("cc0-1.0", "cc0 commons", f"(?:cc0|creative commons zero) {VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION_PREFIX}1 0"),
    ("afl-3.0", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION_PREFIX}3 0"),
    ("afl-2.1", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION_PREFIX}2 1"),
    ("osl-3.0", "software osl", f"(?:open software {LICENSE}|osl) {VERSION_PREFIX}3 0"),
    ("osl-2.1", "software osl", f"(?:open software {LICENSE}|osl) {VERSION_PREFIX}2 1"),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {LICENSE}|ecl) {VERSION_PREFIX}2 0",
    ),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {LICENSE}|apsl) {VERSION_PREFIX}2 0",
    ),
    ("bsl-1.0", "boost bsl", f"(?:boost software {LICENSE}|bsl) {VERSION_PREFIX}1 0"),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {LICENSE}|busl) {VERSION_PREFIX}1 1",
    ),
    (
        "elastic-2.0",
        "elastic elv2",
        f"elastic {LICENSE} {VERSION_PREFIX}2|identifier elastic 2 0|elv2",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE} )?{VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "lppl-1.3c",
        "latex lppl",
        f"(?:latex project public {LICENSE}|lppl) {VERSION_PREFIX}1 3c",
    ),
    ("ofl-1.1", "font ofl", f"(?:open font {LICENSE}|ofl) {VERSION_PREFIX}1 1"),
    (
        "php-3.01",
        "php",
        f"php (?:{LICENSE} )?{VERSION_PREFIX}3 01|version 3 01 of the php {LICENSE}",
    ),
    (
        "psf-2.0",
        "python psf",
        f"(?:python software foundation {LICENSE}|psf) {VERSION_PREFIX}2",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LICENSE}|zpl) {VERSION_PREFIX}2 1"),
    (
        "oldap-2.8",
        "openldap oldap",
        f"(?:openldap public {LICENSE}|oldap) {VERSION_PREFIX}2 8",
    ),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"mulan ?psl {VERSION_PREFIX}2|mulan permissive software {LICENSE} {VERSION_PREFIX}2",
    ),
    ("cern-ohl-p-2.0", "cern", f"cern ohl p {VERSION_PREFIX}2"),
    ("cern-ohl-s-2.0", "cern", f"cern ohl s {VERSION_PREFIX}2"),
    ("cern-ohl-w-2.0", "cern", f"cern ohl w {VERSION_PREFIX}2"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:community data {LICENSE} agreement|cdla) sharing"),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {LICENSE}|ogl(?: uk)?) {VERSION_PREFIX}3",
    ),
    ("ogl-canada-2.0", "canada", f"(?:open government {LICENSE}|ogl) canada"),
    ("etalab-2.0", "ouverte etalab", f"(?:licence ouverte|etalab) {VERSION_PREFIX}2 0"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland namensnennung {VERSION_PREFIX}2 0",
    ),
    (
        "dl-de-zero-2.0",
        "datenlizenz",
        f"datenlizenz deutschland zero {VERSION_PREFIX}2 0",
    ),
    ("polyform-noncommercial-1.0.0", "polyform", "polyform non ?commercial"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "gcc-exception-3.1",
        "gcc",
        f"gcc (?:runtime library )?exception {VERSION_PREFIX}3 1",
    ),
)

NAME_RULES = _build_rules(
    NAME,
    (
        "mit",
        "license licence licensed licenced",
        f"mit (?:style )?{LICENSE}d?|{LICENSE} (?:identifier )?mit",
    ),
    ("mit", "under", f"{GRANTED} under (?:the )?mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "licencia", "bajo (?:la )?licencia mit"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}|{LICENSE} (?:identifier )?isc"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?|{LICENSE} bsd"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}d?"),
    ("agpl", "affero agpl", f"{AGPL}|affero gpl|agpl"),
    ("lgpl", "general lgpl", f"{LGPL}|lgpl"),
    (
        "gpl",
        "gnu gpl",
        f"gnu (?:general public {LICENSE}|gpl)|gpl {LICENSE}d?|under (?:the )?gpl|{LICENSE} gpl",
    ),
    ("gpl", "générale", "licence publique générale (?:de )?gnu"),
    ("gpl", "pública", "licencia pública general (?:de )?gnu"),
    ("gfdl", "documentation gfdl", f"gnu free documentation {LICENSE}|gfdl"),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {LICENSE}|cddl",
    ),
    ("eupl", "european eupl", f"european union public {LICENSE}|eupl"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("spl-1.0", "sun", f"sun public {LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {LICENSE}"),
    ("qpl-1.0", "q", f"q public {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("lpl", "lucent", f"lucent public {LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("blueoak-1.0.0", "oak blueoak", f"blue oak model {LICENSE}|blueoak 1 0 0"),
    ("sspl-1.0", "server sspl", f"server side public {LICENSE}|sspl"),
    ("busl", "business", f"business source {LICENSE}"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    ("commons-clause", "clause", f"commons clause {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}|{LICENSE} (?:identifier )?zlib"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("php", "php", f"the php {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE}"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {LICENSE}"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("ipa", "ipa", f"ipa font {LICENSE}"),
    ("unlicense", "unlicense", f"(?:the|{LICENSE}|identifier) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beerware|beer ware {LICENSE}"),
    (
        "cc-by",
        "commons",
        "creative commons (?:attribution|namensnennung|atribución|reconocimiento)",
    ),
    ("cc0-1.0", "cc0 commons", "cc0|creative commons zero"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("nlod", "norwegian", f"norwegian {LICENSE} for open government data"),
    ("openrail", "openrail rail", f"openrail|open rail m|bigscience rail {LICENSE}"),
    ("llama-community", "llama", f"llama (?:[0-9] ){{1,2}}community {LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:est|sont|placée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés", "tous droits réservés"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
)

PHRASE_RULES = _build_rules(
    PHRASE,
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

RULES = (
    NEGATION_RULES
    + LICENSE_TEXT_RULES
    + URL_RULES
    + VERSIONED_NAME_RULES
    + NAME_RULES
    + PHRASE_RULES
)
