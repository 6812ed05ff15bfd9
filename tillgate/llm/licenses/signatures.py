"""License signatures: license names, URLs and text excerpts, as regex patterns over normalized text.

Patterns match lower-case ASCII words separated by single spaces, so ``GPL-2.0`` becomes ``gpl 2 0``. In a pattern,
`` ~ `` matches a space and up to four additional words. Every match must contain a word that starts with the keyword.
Labels follow SPDX identifiers; a label without a version refers to the license family.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float

    @property
    def regex(self) -> str:
        return self.pattern.replace(" ~ ", "(?: [^ ]+){0,4}? ")


_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSE = "licen[cs]e"
_CC = "(?:creative commons|cc) attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_SPDX = "spdx license identifier"
_GPL = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation(?: either)? version"

# Machine-readable declarations and license URLs.
_DECLARATIONS = (
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only| or later)?"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("blueoak-1.0.0", "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-4.0", "creativecommons", "creativecommons org licenses by 4 0"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-4.0", "creativecommons", "creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-sa-4.0", "creativecommons", "creativecommons org licenses by sa 4 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lppl", "latex", "latex project org lppl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "scripts sil", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Phrases from the license texts and their standard notices.
_LICENSE_TEXT_PHRASES = (
    ("agpl-3.0", "affero", f"affero {_GPL} {_FSF} 3"),
    (
        "agpl-3.0",
        "network server",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation ~ under one or more contributor license",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    (
        "beerware",
        "buy me a beer",
        "you think this stuff is worth it you can buy me a beer",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms ~ are permitted",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may(?: not)? be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "organization obtaining",
        "to any person or organization obtaining a copy of the software",
    ),
    (
        "cc0-1.0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("cddl", "cddl", "include this cddl header(?: notice)? in each file"),
    (
        "commons-clause",
        "right to sell",
        "does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "managed service",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "fsfap",
        "without royalty",
        "copying and distribution of this file ~ are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited permission",
        "gives unlimited permission to copy distribute and modify it",
    ),
    ("gfdl", "invariant", "with no invariant sections ~ front cover texts"),
    ("gpl-1.0", "general public", f"{_GPL} {_FSF} 1"),
    ("gpl-2.0", "general public", f"{_GPL} {_FSF} 2"),
    ("gpl-3.0", "general public", f"{_GPL} {_FSF} 3"),
    (
        "gpl-3.0",
        "copyleft",
        f"gnu {_GPL} is a free copyleft license for software and other kinds of works",
    ),
    (
        "hpnd",
        "without fee",
        "software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "without fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "not evil", "the software shall be used for good not evil"),
    ("lgpl-2.0", "general public", f"(?:library|lesser) {_GPL} {_FSF} 2"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} {_FSF} 2 1"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} {_FSF} 3"),
    (
        "mit",
        "hereby granted",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ncsa", "to deal with", "to deal with the software without restriction"),
    (
        "ofl",
        "font software",
        "neither the font software nor any of its individual components",
    ),
    ("perl", "perl", "under the same terms as (?:the )?perl ~ itself"),
    (
        "postgresql",
        "written agreement",
        "for any purpose without fee and without a written agreement is hereby",
    ),
    (
        "proprietary",
        "unauthori",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){0,8}? is strictly prohibited",
    ),
    (
        "proprietary",
        "no part of",
        "no part of this (?:book|publication|work|document) may be reproduced",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "x consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# Names that specify a version or a variant.
_EXACT_NAMES = (
    ("0bsd", "bsd", "zero clause bsd|bsd zero clause"),
    ("afl-2.1", "academic free", f"academic free {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("afl-3.0", "academic free", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("agpl-1.0", "affero", f"affero {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "agpl-3.0",
        "affero",
        f"affero (?:{_GPL}|gpl) (?:agpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}|under(?: the)?) apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apsl-2.0",
        "apple public",
        f"apple public source {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause )?(?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    (
        "busl-1.1",
        "business source",
        f"business source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?",
    ),
    ("cc-by-2.0", "cc by", "cc by 2 0"),
    ("cc-by-2.5", "cc by", "cc by 2 5"),
    ("cc-by-3.0", "cc by", "cc by 3 0"),
    ("cc-by-3.0", "attribution", f"{_CC} (?:{_LICENSE} )?3 0"),
    ("cc-by-4.0", "cc by", "cc by 4 0"),
    ("cc-by-4.0", "attribution", f"{_CC} (?:{_LICENSE} )?4 0"),
    ("cc-by-nc-3.0", "cc by", "cc by nc 3 0"),
    ("cc-by-nc-3.0", "attribution", f"{_CC} {_NC} 3 0"),
    ("cc-by-nc-4.0", "cc by", "cc by nc 4 0"),
    ("cc-by-nc-4.0", "attribution", f"{_CC} {_NC} 4 0"),
    ("cc-by-nc-nd-3.0", "cc by", "cc by nc nd 3 0"),
    ("cc-by-nc-nd-3.0", "attribution", f"{_CC} {_NC} {_ND} 3 0"),
    ("cc-by-nc-nd-4.0", "cc by", "cc by nc nd 4 0"),
    ("cc-by-nc-nd-4.0", "attribution", f"{_CC} {_NC} {_ND} 4 0"),
    ("cc-by-nc-sa-3.0", "cc by", "cc by nc sa 3 0"),
    ("cc-by-nc-sa-3.0", "attribution", f"{_CC} {_NC} {_SA} 3 0"),
    ("cc-by-nc-sa-4.0", "cc by", "cc by nc sa 4 0"),
    ("cc-by-nc-sa-4.0", "attribution", f"{_CC} {_NC} {_SA} 4 0"),
    ("cc-by-nd-4.0", "cc by", "cc by nd 4 0"),
    ("cc-by-nd-4.0", "attribution", f"{_CC} {_ND} 4 0"),
    ("cc-by-sa-2.0", "cc by", "cc by sa 2 0"),
    ("cc-by-sa-3.0", "cc by", "cc by sa 3 0"),
    ("cc-by-sa-3.0", "attribution", f"{_CC} {_SA} (?:{_LICENSE} )?3 0"),
    ("cc-by-sa-4.0", "cc by", "cc by sa 4 0"),
    ("cc-by-sa-4.0", "attribution", f"{_CC} {_SA} (?:{_LICENSE} )?4 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    (
        "cc0-1.0",
        "creative commons",
        "creative commons (?:zero|public domain dedication)",
    ),
    (
        "cddl-1.0",
        "common development",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "common development",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "community data",
        f"community data {_LICENSE} agreement permissive",
    ),
    ("cdla-sharing", "community data", f"community data {_LICENSE} agreement sharing"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cpal-1.0", "common public", f"common public attribution {_LICENSE}"),
    ("cpl-1.0", "common public", f"common public {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-1.0", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("etalab-2.0", "licence ouverte", f"licence ouverte ~ {_VERSION_PREFIX}2 0"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    (
        "eupl-1.2",
        "european union",
        f"european union public {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "free documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "free documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "free documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "general public", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general public", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "general public", f"version 2 of the gnu {_GPL}"),
    ("gpl-2.0", "gpl", f"gpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general public", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "general public", f"version 3 of the gnu {_GPL}"),
    ("gpl-3.0", "gpl", f"gpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("ipl-1.0", "ibm public", f"ibm public {_LICENSE}"),
    (
        "lgpl-2.0",
        "general public",
        f"(?:library|lesser) {_GPL} (?:lgpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-2.0", "lgpl", f"lgpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lesser", f"lesser (?:{_GPL}|gpl) (?:lgpl )?{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl ?{_VERSION_PREFIX}2 1"),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser (?:{_GPL}|gpl) (?:lgpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "classpath-exception",
        "classpath",
        "(?:with|subject to)(?: the)?(?: gnu)? classpath exception",
    ),
    ("lppl-1.3c", "latex", f"latex project public {_LICENSE} ~ {_VERSION_PREFIX}1 3c?"),
    ("mit-0", "mit no", f"mit no attribution(?: {_LICENSE})?"),
    ("mpl-1.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl ?{_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("odbl-1.0", "open database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "open data", f"open data commons attribution {_LICENSE}"),
    ("ofl-1.1", "open font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "ogl-uk-3.0",
        "open government",
        f"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("osl-2.1", "open software", f"open software {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("osl-3.0", "open software", f"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("pddl-1.0", "public domain", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("psf-2.0", "python software", f"python software foundation {_LICENSE}"),
    ("qpl-1.0", "q public", f"q public {_LICENSE}"),
    ("sspl-1.0", "server side", f"server side public {_LICENSE}"),
    ("upl-1.0", "universal permissive", f"universal permissive {_LICENSE}"),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} (?:zpl )?{_VERSION_PREFIX}2 1"),
)

# Names without a version.
_FAMILY_NAMES = (
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", f"gnu agpl|agpl {_LICENSE}d?"),
    ("apache", "apache", "apache license"),
    (
        "apache",
        "apache",
        f"apache (?:licence|licensed|lizenz|software {_LICENSE})|licen(?:ce|cia) apache",
    ),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("beerware", "beer", f"beer ?ware {_LICENSE}"),
    ("blueoak", "blue oak", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("cc-by", "attribution", _CC),
    ("cc-by", "cc by", f"cc by {_LICENSE}d?|under(?: a| the)? cc by(?! nc | nd | sa )"),
    ("cc-by", "creative commons", "creative commons (?:namensnennung|reconocimiento)"),
    ("cc-by-nc", "attribution", f"{_CC} {_NC}"),
    ("cc-by-nc", "cc by", "cc by nc"),
    ("cc-by-nc-nd", "attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd"),
    ("cc-by-nc-sa", "attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa"),
    ("cc-by-nd", "attribution", f"{_CC} {_ND}"),
    ("cc-by-nd", "cc by", "cc by nd"),
    ("cc-by-sa", "attribution", f"{_CC} {_SA}"),
    ("cc-by-sa", "cc by", "cc by sa"),
    ("cddl", "common development", f"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", f"cecill {_LICENSE}|{_LICENSE} cecill"),
    ("cpol", "code project", f"code project open {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("eupl", "european union", f"european union public {_LICENSE}"),
    ("free-art", "free art", f"free art {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gfdl", "free documentation", f"free documentation {_LICENSE}"),
    ("gpl", "general public", "general public license"),
    ("gpl", "general public", "general public licence"),
    ("gpl", "gpl", f"gnu gpl|gpl (?:{_LICENSE}d?|lizenz)|under(?: the)? gpl"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("isc", "isc licen", f"isc {_LICENSE}d?"),
    ("lgpl", "general public", f"(?:lesser|library) {_GPL}"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {_LICENSE}d?|under(?: the)? lgpl"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mit", "mit licen", "mit license"),
    ("mit", "mit li", "mit (?:licence|licensed|lizenz)"),
    (
        "mit",
        "licen",
        "licen(?:se|ce|cia) mit|licensed under(?: the)? mit(?! licen[cs]e )",
    ),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("ofl", "open font", f"open font {_LICENSE}"),
    ("ogl", "open government", f"open government {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("open-publication", "open publication", f"open publication {_LICENSE}"),
    ("openrail", "openrail", f"openrail(?: m)? {_LICENSE}|creativeml openrail"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("osl", "open software", f"open software {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("vim", "vim licen", f"vim {_LICENSE}"),
    ("w3c", "w3c", f"w3c (?:software|document) ~ {_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
)

# Rights statements that do not name a specific license.
_HINTS = (
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "rechte", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", "tous droits r[^ ]{1,2}serv[^ ]{1,2}s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti riservati"),
    ("creative-commons", "creative commons", f"creative commons {_LICENSE}d?"),
    ("creative-commons", "rights reserved", "some rights reserved"),
    (
        "non-commercial",
        "non",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("non-commercial", "commercial use", "not for commercial use"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "end user", f"end user {_LICENSE} agreement"),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)

_TIERS = (
    (_DECLARATIONS, 1.0),
    (_LICENSE_TEXT_PHRASES, 0.95),
    (_EXACT_NAMES, 0.9),
    (_FAMILY_NAMES, 0.75),
    (_HINTS, 0.4),
)

SIGNATURES = tuple(
    Signature(*entry, priority=len(_TIERS) - rank, confidence=confidence)
    for rank, (entries, confidence) in enumerate(_TIERS)
    for entry in entries
)
