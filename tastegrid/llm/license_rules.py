"""License and rights notice detection rules, in descending order of priority.

Each pattern is a regular expression over lowercase words joined by single spaces, so ``GPL-2.0+`` is normalized to
``gpl 2 0``. It must begin with a literal word or a group of literal words, which are the rule's keywords.
"""

import re
from dataclasses import dataclass

LEADING_WORDS_PATTERN = re.compile(r"(?:([\w©]+)|\(([\w©|]+)\))(?= |$|\( )")


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule. Rules without a ``label`` match false positives in order to suppress overlapping matches."""

    label: str | None
    pattern: str
    priority: int
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """The words a match can start with."""
        match = LEADING_WORDS_PATTERN.match(self.pattern)
        if not match:
            raise ValueError(
                f"A pattern must begin with a word or a group of words: {self.pattern}"
            )
        return (match[1] or match[2]).split("|")


# Phrases that are always counted and labelled, regardless of which rules match or are suppressed around them.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

LICENSE = "licen[cs]e"
GPL = f"general public {LICENSE}"
OR_LATER = "( of the licen[cs]e)? or (at your option )?(any )?(later|newer|higher|above)( version)?"
BY_FSF = "( as published by the free software foundation)?( either)?"
NC = "non ?commercial"
ND = "no ?deriv(s|atives|ative works)"
SA = "share ?alike"


def version(major: int, minor: int = 0) -> str:
    """Build a pattern for the version that follows a license name. A minor version of 0 is optional."""
    return f" (version |ver |v ?)?{major}" + (
        f" {minor}" if minor else "( 0|(?! [1-9]( |$)))"
    )


NEGATION_PATTERNS = [
    (
        None,
        "(not|never) (licen[cs]ed|released|distributed|available) under( the| an?)?( terms of the)? [^ ]+",
    ),
    (
        None,
        "no longer (licen[cs]ed|released|distributed|available) under( the| an?)? [^ ]+",
    ),
    (None, "not (in|part of) the public domain"),
    (None, f"(incompatible|compatible) with (the )?(gnu )?([al]?gpl(v[123])?|{GPL})"),
    (None, "(gpl|lgpl|agpl) (in)?compatible"),
    (None, "cc by (e ?mail|mistake|accident|default)"),
]

SPDX_PATTERNS = [
    (label, f"spdx {LICENSE} identifier {tag}")
    for label, tag in [
        ("0bsd", "0bsd"),
        ("agpl-3.0", "agpl 3 0( only)?"),
        ("agpl-3.0-or-later", "agpl 3 0 or later"),
        ("apache-2.0", "apache 2 0"),
        ("bsd-2-clause", "bsd 2 clause"),
        ("bsd-3-clause", "bsd 3 clause"),
        ("bsl-1.0", "bsl 1 0"),
        ("cc0-1.0", "cc0 1 0"),
        ("curl", "curl"),
        ("epl-2.0", "epl 2 0"),
        ("gpl-2.0", "gpl 2 0( only)?"),
        ("gpl-2.0-or-later", "gpl 2 0 or later"),
        ("gpl-3.0", "gpl 3 0( only)?"),
        ("gpl-3.0-or-later", "gpl 3 0 or later"),
        ("isc", "isc"),
        ("lgpl-2.1", "lgpl 2 1( only)?"),
        ("lgpl-2.1-or-later", "lgpl 2 1 or later"),
        ("mit", "mit"),
        ("mit-0", "mit 0"),
        ("mpl-2.0", "mpl 2 0"),
        ("ncsa", "ncsa"),
        ("postgresql", "postgresql"),
        ("x11", "x11"),
        ("zlib", "zlib"),
    ]
]

URL_PATTERNS = [
    ("agpl-3.0", "gnu org licenses agpl( 3 0)?"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost org license 1 0"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons org licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-pdm", "creativecommons org publicdomain mark"),
    ("cc0-1.0", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org legal epl (2 0|v20)"),
    ("gfdl", "gnu org (licenses|copyleft) fdl"),
    ("gpl-2.0", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource org licenses? mit"),
    ("mpl-2.0", "mozilla org (en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons org licenses odbl"),
    ("ofl-1.1", "scripts sil org ofl"),
    ("unlicense", "unlicense org"),
]

LICENSE_TEXT_PATTERNS = [
    (
        "0bsd",
        "permission to use copy modify and or distribute this software for( [^ ]+){7} hereby granted",
    ),
    (
        "apache-2.0",
        f"licensed to the apache software foundation( asf)? under one or more contributor {LICENSE}",
    ),
    ("beerware", "think this stuff is worth it you can buy me a beer"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-3-clause",
        "neither the names? of( [^ ]+){1,8} nor the names of (its|their) contributors may be used",
    ),
    (
        "bsd-4-clause",
        "advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsl-1.0",
        "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy",
    ),
    ("cc0-1.0", "waived all copyright and related or neighbou?ring rights"),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted in any medium",
    ),
    ("gfdl", "permission is granted to copy distribute and or modify this document"),
    (
        "hpnd",
        "permission to use copy modify and distribute this software and its documentation for any purpose",
    ),
    (
        "isc",
        "permission to use copy modify and (or )?distribute this software for( [^ ]+){7} hereby granted provided",
    ),
    ("json", "software shall be used for good not evil"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "copy of the mpl was not distributed with this file"),
    (
        "proprietary",
        "(unauthorized|unauthorised) (copying|reproduction|use)( [^ ]+){0,10} is (strictly )?prohibited",
    ),
    (
        "reserved",
        "no part of this (book|publication|document|work|website) may be (reproduced|copied)",
    ),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("us-government", "work of the (united states|u s) (federal )?government"),
    ("zlib", "altered source versions must be plainly marked as such"),
]

NAME_PATTERNS = [
    ("0bsd", f"(zero|0) clause bsd( {LICENSE})?"),
    ("afl", f"academic free {LICENSE}"),
    ("afl-3.0", f"academic free {LICENSE}( afl)?{version(3)}"),
    ("agpl", f"affero ({GPL}|gpl)"),
    ("agpl-3.0", f"affero ({GPL}|gpl){BY_FSF}{version(3)}"),
    ("agpl-3.0-or-later", f"affero ({GPL}|gpl){BY_FSF}{version(3)}{OR_LATER}"),
    ("apache", f"apache (software )?{LICENSE}"),
    ("apache-1.1", f"apache (software )?{LICENSE}{version(1, 1)}"),
    ("apache-2.0", f"apache (software )?{LICENSE}{version(2)}"),
    ("apache-2.0", f"apache{version(2)} {LICENSE}d?"),
    ("apsl", f"apple public source {LICENSE}"),
    ("artistic", f"perl artistic {LICENSE}"),
    ("artistic-1.0", f"artistic {LICENSE}{version(1)}"),
    ("artistic-2.0", f"artistic {LICENSE}{version(2)}"),
    ("beerware", f"beer ware {LICENSE}"),
    ("blueoak-1.0.0", f"blue oak model {LICENSE}"),
    ("bsd", f"bsd (style |like )?{LICENSE}d?"),
    ("bsd-2-clause", f"(2|two) clause bsd( {LICENSE})?"),
    ("bsd-2-clause", f"bsd (2|two) clause( simplified)?( {LICENSE})?"),
    ("bsd-2-clause", f"simplified bsd( {LICENSE})?"),
    ("bsd-2-clause", f"freebsd {LICENSE}"),
    ("bsd-3-clause", f"(3|three) clause bsd( {LICENSE})?"),
    ("bsd-3-clause", f"bsd (3|three) clause( new or revised)?( {LICENSE})?"),
    ("bsd-3-clause", f"(new|modified|revised) bsd {LICENSE}"),
    ("bsd-4-clause", f"bsd (4|four) clause( {LICENSE})?"),
    ("bsd-4-clause", f"original bsd {LICENSE}"),
    ("bsl-1.0", f"boost software {LICENSE}"),
    ("busl-1.1", f"business source {LICENSE}"),
    ("cc", "creative commons"),
    (
        "cc-by",
        "creative commons (attribution|by|namensnennung|paternité|atribución|reconocimiento)",
    ),
    ("cc-by-nc", f"creative commons (attribution {NC}|by nc)"),
    (
        "cc-by-nc",
        "creative commons namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    (
        "cc-by-nc",
        "creative commons (attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-nc", "creative commons (atribución|reconocimiento) no ?comercial"),
    ("cc-by-nc-nd", f"creative commons (attribution {NC} {ND}|by nc nd)"),
    ("cc-by-nc-sa", f"creative commons (attribution {NC} {SA}|by nc sa)"),
    ("cc-by-nd", f"creative commons (attribution {ND}|by nd)"),
    ("cc-by-nd", "creative commons namensnennung keine bearbeitung(en)?"),
    ("cc-by-nd", "creative commons (attribution|paternité) pas de modifications?"),
    (
        "cc-by-nd",
        "creative commons (atribución|reconocimiento) sin ?(obra ?)?derivadas?",
    ),
    ("cc-by-sa", f"creative commons (attribution {SA}|by sa)"),
    (
        "cc-by-sa",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "creative commons (attribution|paternité) partage dans les mêmes conditions",
    ),
    ("cc-by-sa", "creative commons (atribución|reconocimiento) compartir ?igual"),
    ("cc-pdm", "creative commons public domain mark"),
    ("cc0-1.0", "creative commons (zero|cc0|public domain dedication)"),
    ("cddl", f"common development and distribution {LICENSE}"),
    ("cdla-permissive", f"community data {LICENSE} agreement permissive"),
    ("cdla-sharing", f"community data {LICENSE} agreement sharing"),
    ("commons-clause", f"commons clause( {LICENSE} condition)?"),
    ("cpal-1.0", f"common public attribution {LICENSE}"),
    ("cpl-1.0", f"common public {LICENSE}"),
    ("cpol", f"code project open {LICENSE}"),
    ("dl-de", "datenlizenz deutschland"),
    ("ecl", f"educational community {LICENSE}"),
    ("elastic", f"elastic {LICENSE}"),
    ("epl", f"eclipse public {LICENSE}"),
    ("epl-1.0", f"eclipse public {LICENSE}{version(1)}"),
    ("epl-2.0", f"eclipse public {LICENSE}{version(2)}"),
    ("etalab", "licence ouverte"),
    ("eupl", f"european union public {LICENSE}"),
    ("eupl-1.2", f"european union public {LICENSE}( eupl)?{version(1, 2)}"),
    ("ftl", f"freetype (project )?{LICENSE}"),
    ("gfdl", f"free documentation {LICENSE}"),
    ("gfdl-1.2", f"free documentation {LICENSE}{version(1, 2)}"),
    ("gfdl-1.3", f"free documentation {LICENSE}{version(1, 3)}"),
    ("gpl", GPL),
    ("gpl", f"gnu public {LICENSE}"),
    ("gpl", "licence publique générale"),
    ("gpl", "licencia pública general"),
    ("gpl-1.0", f"{GPL}{BY_FSF}{version(1)}"),
    ("gpl-2.0", f"{GPL}( gpl)?{BY_FSF}{version(2)}"),
    ("gpl-2.0-or-later", f"{GPL}( gpl)?{BY_FSF}{version(2)}{OR_LATER}"),
    ("gpl-3.0", f"{GPL}( gpl)?{BY_FSF}{version(3)}"),
    ("gpl-3.0-or-later", f"{GPL}( gpl)?{BY_FSF}{version(3)}{OR_LATER}"),
    ("gutenberg", f"gutenberg (tm )?{LICENSE}"),
    ("hippocratic", f"hippocratic {LICENSE}"),
    ("ipl-1.0", f"ibm public {LICENSE}"),
    ("isc", f"isc {LICENSE}d?"),
    ("lal", "licence art libre"),
    ("lal", f"free art {LICENSE}"),
    ("lgpl", f"(lesser|library) (gnu )?({GPL}|gpl)"),
    ("lgpl-2.0", f"(lesser|library) {GPL}{BY_FSF}{version(2)}"),
    ("lgpl-2.1", f"lesser ({GPL}|gpl){BY_FSF}{version(2, 1)}"),
    ("lgpl-2.1-or-later", f"lesser ({GPL}|gpl){BY_FSF}{version(2, 1)}{OR_LATER}"),
    ("lgpl-3.0", f"lesser ({GPL}|gpl){BY_FSF}{version(3)}"),
    ("lgpl-3.0-or-later", f"lesser ({GPL}|gpl){BY_FSF}{version(3)}{OR_LATER}"),
    ("lppl", f"latex project public {LICENSE}"),
    ("mit", f"(mit|expat) (style |x11 )?{LICENSE}d?"),
    (
        "mit",
        "(license|licence|licencia|lizenz) mit(?! (0|no attribution|de[mnr]|eine[mr])( |$))",
    ),
    (
        "mit",
        f"(licensed|licenced|released|distributed) under (the )?mit(?! (0|no attribution) )( {LICENSE})?",
    ),
    ("mit-0", f"mit (no attribution|0 {LICENSE})"),
    ("mpl", f"mozilla public {LICENSE}"),
    ("mpl-1.1", f"mozilla public {LICENSE}{version(1, 1)}"),
    ("mpl-2.0", f"mozilla public {LICENSE}{version(2)}"),
    ("ms-pl", f"microsoft (public|permissive) {LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {LICENSE}"),
    ("mulanpsl", f"mulan (psl|permissive software {LICENSE})"),
    ("nasa-1.3", "nasa open source agreement"),
    ("ncsa", f"ncsa (open source )?{LICENSE}"),
    ("npl", f"netscape public {LICENSE}"),
    ("odbl-1.0", f"open database {LICENSE}"),
    ("odc-by-1.0", "open data commons attribution"),
    ("ofl-1.1", f"open font {LICENSE}"),
    ("ogl", f"open government {LICENSE}"),
    ("oldap", f"openldap public {LICENSE}"),
    ("openrail", "(creativeml|bigscience|bigcode) (open ?)?rail"),
    ("openssl", f"(openssl|ssleay) {LICENSE}"),
    ("opl", f"open publication {LICENSE}"),
    ("osl", f"open software {LICENSE}"),
    ("osl-3.0", f"open software {LICENSE}( osl)?{version(3)}"),
    ("pddl-1.0", f"public domain dedication and {LICENSE}"),
    ("php", f"php {LICENSE}"),
    ("polyform-noncommercial", f"polyform {NC}"),
    ("polyform-shield", "polyform shield"),
    ("polyform-small-business", "polyform small business"),
    ("postgresql", f"postgresql {LICENSE}"),
    ("psf", f"python software foundation {LICENSE}"),
    ("qpl-1.0", f"q public {LICENSE}"),
    ("ruby", f"ruby (s )?{LICENSE}"),
    ("sleepycat", f"sleepycat (public )?{LICENSE}"),
    ("sspl-1.0", f"server side public {LICENSE}"),
    ("unicode", f"unicode (inc )?{LICENSE}"),
    ("upl-1.0", f"universal permissive {LICENSE}"),
    ("vim", f"vim {LICENSE}"),
    ("w3c", f"w3c (software |document )?(and document )?(notice and )?{LICENSE}"),
    ("x11", f"x11 {LICENSE}"),
    ("zlib", f"zlib (libpng )?{LICENSE}"),
    ("zpl", f"zope public {LICENSE}"),
]

ABBREVIATION_PATTERNS = [
    ("agpl", "agpl"),
    ("agpl-3.0", f"agpl{version(3)}"),
    ("agpl-3.0", "(agplv3|agpl3)"),
    ("apache-2.0", "apache 2 0(?! [0-9])"),
    ("cc-by", "cc by"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc-nd", "cc by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc by (nc sa|sa nc)"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc0-1.0", "cc0"),
    ("cc0-1.0", "cc zero"),
    ("cddl", "cddl"),
    ("cecill", "cecill"),
    ("cecill-b", "cecill b"),
    ("cecill-c", "cecill c"),
    ("epl-1.0", "epl v?1 0"),
    ("epl-2.0", "epl v?2 0"),
    ("eupl", "eupl"),
    ("eupl-1.2", f"eupl{version(1, 2)}"),
    ("gfdl", "gfdl"),
    ("gfdl", "gnu fdl"),
    ("gpl", "gpl"),
    ("gpl-2.0", f"gpl{version(2)}"),
    ("gpl-2.0", "(gplv2|gpl2)"),
    ("gpl-2.0-or-later", f"gpl{version(2)}{OR_LATER}"),
    ("gpl-2.0-or-later", f"(gplv2|gpl2){OR_LATER}"),
    ("gpl-3.0", f"gpl{version(3)}"),
    ("gpl-3.0", "(gplv3|gpl3)"),
    ("gpl-3.0-or-later", f"gpl{version(3)}{OR_LATER}"),
    ("gpl-3.0-or-later", f"(gplv3|gpl3){OR_LATER}"),
    ("lgpl", "lgpl"),
    ("lgpl-2.1", f"lgpl{version(2, 1)}"),
    ("lgpl-2.1", "(lgplv2|lgpl2) 1"),
    ("lgpl-3.0", f"lgpl{version(3)}"),
    ("lgpl-3.0", "(lgplv3|lgpl3)"),
    ("lppl", "lppl"),
    ("mpl-1.1", f"mpl{version(1, 1)}"),
    ("mpl-2.0", f"mpl{version(2)}"),
    ("odbl-1.0", "odbl"),
    ("odc-by-1.0", "odc by"),
    ("ofl-1.1", "sil ofl"),
    ("openrail", "openrail"),
    ("sspl-1.0", "sspl"),
    ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"),
]

NOTICE_PATTERNS = [
    ("copyright", "(copyright|copr|©)( c| ©)? (19|20)[0-9][0-9]"),
    ("crown-copyright", "crown copyright( (19|20)[0-9][0-9])?"),
    (
        "no-ai-training",
        "(may|must|shall) not be used (to train|for( the)? training)( [^ ]+){0,3} (ai|models?)",
    ),
    (
        "no-redistribution",
        "(may|must|shall) not be (published broadcast rewritten or )?(redistributed|republished)",
    ),
    (
        "non-commercial",
        f"(personal|research|educational|academic) (and |or )?{NC} (use|purposes?)( only)?",
    ),
    ("non-commercial", "not for commercial (use|purposes?|distribution)"),
    ("proprietary", "(proprietary|confidential) and (proprietary|confidential)"),
    ("proprietary", f"end user {LICENSE} agreement"),
    (
        "public-domain",
        "(released|placed|dedicated|donated) (in|into|to) the public domain",
    ),
    ("public-domain", "(work|file|code|image|text) is in the public domain"),
    ("public-domain", "no (rights reserved|known copyright restrictions)"),
    ("public-domain", "gemeinfrei"),
    ("reserved", "all rights? (are )?reserved"),
    ("reserved", "alle rechte vorbehalten"),
    ("reserved", "alle rechten voorbehouden"),
    ("reserved", "tous (les )?droits r[éÉe]serv[éÉe]s"),
    ("reserved", "todos los derechos reservados"),
    ("reserved", "todos os direitos reservados"),
    ("reserved", "tutti i diritti (sono )?riservati"),
    ("some-rights-reserved", "some rights reserved"),
]

# (patterns, confidence) pairs, in descending order of priority.
PATTERN_GROUPS = [
    (NEGATION_PATTERNS, 0.0),
    (SPDX_PATTERNS, 1.0),
    (URL_PATTERNS, 0.95),
    (LICENSE_TEXT_PATTERNS, 0.9),
    (NAME_PATTERNS, 0.8),
    (ABBREVIATION_PATTERNS, 0.6),
    (NOTICE_PATTERNS, 0.5),
]

RULES = [
    LicenseRule(label, pattern, len(PATTERN_GROUPS) - group_index, confidence)
    for group_index, (patterns, confidence) in enumerate(PATTERN_GROUPS)
    for label, pattern in patterns
]
