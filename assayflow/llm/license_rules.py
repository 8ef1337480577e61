"""License detection rules that map names, URLs, tags and characteristic wording to SPDX-style labels.

Patterns match normalized text (lower-case words joined by single spaces), so "CC BY-NC 4.0" becomes "cc by nc 4 0".
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Evidence:
    """A type of license match. When matches overlap, the one with the higher priority takes precedence."""

    name: str
    priority: int
    confidence: float


HINT = Evidence("hint", 1, 0.3)
NAME = Evidence("name", 2, 0.6)
VERSION = Evidence("version", 3, 0.7)
LINK = Evidence("link", 4, 0.8)
TEXT = Evidence("text", 5, 0.95)
TAG = Evidence("tag", 6, 1.0)
# Known false positives. These have no label and suppress overlapping matches.
DECOY = Evidence("decoy", 7, 0.0)


@dataclass(frozen=True)
class Rule:
    """A whole-word regex rule. Texts are prefiltered on `keyword`, so every match must contain that word."""

    keyword: str
    evidence: Evidence
    label: str | None
    pattern: str


LICENSE_RE = "licen[cs]e"
VERSION_PREFIX_RE = "(?:version |ver |v ?)?"
OR_LATER_RE = "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
PUBLISHED_BY_FSF_RE = "as published by the free software foundation"
SPDX_PREFIX_RE = "spdx license identifier"
CC_DOMAIN_RE = "creativecommons org"
NON_COMMERCIAL_RE = "non ?commercial"
SHARE_ALIKE_RE = "share ?alike"
NO_DERIVATIVES_RE = "no ?deriv(?:s|atives|ative works)"

# Phrases that are always counted and labelled, regardless of context.
BASE_RULES = (
    Rule("mit", NAME, "mit", "mit license"),
    Rule("apache", NAME, "apache", "apache license"),
    Rule("general", NAME, "gpl", "general public license"),
)

_PERMISSIVE_RULES = (
    Rule("mit", NAME, "mit", f"mit (?:x11 |expat |style )?{LICENSE_RE}d?"),
    Rule("mit", HINT, "mit", f"{LICENSE_RE}d? (?:under )?(?:the )?mit"),
    Rule("mit", LINK, "mit", "opensource org licenses? mit"),
    Rule("mit", LINK, "mit", "mit license org"),
    Rule("mit", VERSION, "mit-0", "mit no attribution"),
    Rule("expat", NAME, "mit", f"expat {LICENSE_RE}"),
    Rule(
        "hereby",
        TEXT,
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    Rule(
        "substantial",
        TEXT,
        "mit",
        "shall be included in all copies or substantial portions of the software",
    ),
    Rule("x11", NAME, "x11", f"x11 {LICENSE_RE}"),
    Rule(
        "consortium",
        TEXT,
        "x11",
        "the name of the x consortium shall not be used in advertising",
    ),
    Rule("apache", NAME, "apache", f"apache (?:software )?{LICENSE_RE}d?"),
    Rule(
        "apache",
        VERSION,
        "apache-1.0",
        f"apache (?:software )?{LICENSE_RE} {VERSION_PREFIX_RE}1 0",
    ),
    Rule(
        "apache",
        VERSION,
        "apache-1.1",
        f"apache (?:software )?{LICENSE_RE} {VERSION_PREFIX_RE}1 1",
    ),
    Rule(
        "apache",
        VERSION,
        "apache-2.0",
        f"apache (?:software )?{LICENSE_RE} {VERSION_PREFIX_RE}2(?: 0)?",
    ),
    Rule(
        "apache",
        VERSION,
        "apache-2.0",
        f"apache {VERSION_PREFIX_RE}2(?: 0)? {LICENSE_RE}d?",
    ),
    Rule("apache", LINK, "apache-2.0", "apache org licenses license 2 0"),
    Rule(
        "asf",
        TEXT,
        "apache-2.0",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    Rule(
        "apache",
        TEXT,
        "apache-1.1",
        "this product includes software developed by the apache software foundation",
    ),
    Rule("bsd", NAME, "bsd", f"bsd (?:style |like )?{LICENSE_RE}d?"),
    Rule(
        "bsd",
        VERSION,
        "bsd-2-clause",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE_RE})?",
    ),
    Rule("bsd", VERSION, "bsd-2-clause", f"simplified bsd {LICENSE_RE}"),
    Rule(
        "bsd",
        VERSION,
        "bsd-3-clause",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE_RE})?",
    ),
    Rule("bsd", VERSION, "bsd-3-clause", f"(?:new|modified|revised) bsd {LICENSE_RE}"),
    Rule(
        "bsd",
        VERSION,
        "bsd-4-clause",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {LICENSE_RE})?",
    ),
    Rule("bsd", VERSION, "bsd-4-clause", f"(?:original|old) bsd {LICENSE_RE}"),
    Rule(
        "bsd", VERSION, "0bsd", f"(?:bsd zero clause|zero clause bsd)(?: {LICENSE_RE})?"
    ),
    Rule("bsd", VERSION, "bsd-3-clause-clear", f"clear bsd {LICENSE_RE}"),
    Rule("freebsd", NAME, "bsd-2-clause", f"freebsd {LICENSE_RE}"),
    Rule(
        "redistribution",
        TEXT,
        "bsd",
        "redistribution and use in source and binary forms with or without",
    ),
    Rule(
        "endorse",
        TEXT,
        "bsd-3-clause",
        "be used to endorse or promote products derived from this software",
    ),
    Rule(
        "advertising",
        TEXT,
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software",
    ),
    Rule("isc", NAME, "isc", f"isc {LICENSE_RE}d?"),
    Rule(
        "fee",
        TEXT,
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    Rule(
        "supporting",
        TEXT,
        "hpnd",
        "that copyright notice and this permission notice appear in supporting",
    ),
    Rule("zlib", NAME, "zlib", f"zlib (?:libpng )?{LICENSE_RE}"),
    Rule(
        "misrepresented",
        TEXT,
        "zlib",
        "the origin of this software must not be misrepresented",
    ),
    Rule("libpng", NAME, "libpng", f"libpng {LICENSE_RE}"),
    Rule(
        "boost",
        NAME,
        "bsl-1.0",
        f"boost software {LICENSE_RE}(?: {VERSION_PREFIX_RE}1 0)?",
    ),
    Rule("boost", LINK, "bsl-1.0", "boost org license 1 0 txt"),
    Rule(
        "hereby",
        TEXT,
        "bsl-1.0",
        "is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    Rule("python", NAME, "psf-2.0", f"python software foundation {LICENSE_RE}"),
    Rule("psf", NAME, "psf-2.0", f"psf {LICENSE_RE}(?: agreement)?"),
    Rule("php", NAME, "php", f"php {LICENSE_RE}"),
    Rule(
        "php",
        VERSION,
        "php-3.01",
        f"php {LICENSE_RE} {VERSION_PREFIX_RE}3 01|version 3 01 of the php {LICENSE_RE}",
    ),
    Rule("ruby", NAME, "ruby", f"ruby (?:s )?{LICENSE_RE}"),
    Rule("postgresql", NAME, "postgresql", f"postgresql {LICENSE_RE}"),
    Rule("openssl", NAME, "openssl", f"openssl {LICENSE_RE}"),
    Rule(
        "openssl",
        TEXT,
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    Rule("openldap", NAME, "oldap", f"openldap public {LICENSE_RE}"),
    Rule("ncsa", NAME, "ncsa", f"ncsa (?:open source )?{LICENSE_RE}"),
    Rule("unicode", NAME, "unicode", f"unicode (?:inc )?{LICENSE_RE}(?: agreement)?"),
    Rule("icu", NAME, "icu", f"icu {LICENSE_RE}"),
    Rule(
        "w3c",
        NAME,
        "w3c",
        f"w3c software (?:and document )?(?:notice and )?{LICENSE_RE}",
    ),
    Rule("curl", NAME, "curl", f"curl {LICENSE_RE}"),
    Rule("vim", NAME, "vim", f"vim {LICENSE_RE}"),
    Rule("freetype", NAME, "ftl", f"freetype (?:project )?{LICENSE_RE}"),
    Rule("imagemagick", NAME, "imagemagick", f"imagemagick {LICENSE_RE}"),
    Rule(
        "jpeg", TEXT, "ijg", "based in part on the work of the independent jpeg group"
    ),
    Rule("zope", NAME, "zpl", f"zope public {LICENSE_RE}"),
    Rule("academic", NAME, "afl", f"academic free {LICENSE_RE}"),
    Rule(
        "academic",
        VERSION,
        "afl-3.0",
        f"academic free {LICENSE_RE} (?:afl )?{VERSION_PREFIX_RE}3 0",
    ),
    Rule("educational", NAME, "ecl", f"educational community {LICENSE_RE}"),
    Rule("permissive", NAME, "upl-1.0", f"universal permissive {LICENSE_RE}"),
    Rule("oak", NAME, "blueoak-1.0.0", f"blue oak model {LICENSE_RE}"),
    Rule("mulan", NAME, "mulanpsl", f"mulan (?:psl|permissive software {LICENSE_RE})"),
    Rule("artistic", NAME, "artistic", f"(?:perl|the) artistic {LICENSE_RE}"),
    Rule(
        "artistic",
        VERSION,
        "artistic-1.0",
        f"artistic {LICENSE_RE} {VERSION_PREFIX_RE}1 0",
    ),
    Rule(
        "artistic",
        VERSION,
        "artistic-2.0",
        f"artistic {LICENSE_RE} {VERSION_PREFIX_RE}2 0",
    ),
    Rule(
        "perl",
        TEXT,
        "artistic",
        "under the same terms as (?:the )?perl(?: 5)?(?: itself)?",
    ),
    Rule("microsoft", NAME, "ms-pl", f"microsoft public {LICENSE_RE}"),
    Rule("evil", TEXT, "json", "the software shall be used for good not evil"),
    Rule("beer", TEXT, "beerware", "you can buy me a beer in return"),
    Rule("beerware", NAME, "beerware", f"beerware(?: {LICENSE_RE})?"),
    Rule("wtfpl", NAME, "wtfpl", "wtfpl"),
)

_GNU_RULES = (
    Rule("general", NAME, "gpl", f"(?:gnu )?general public {LICENSE_RE}"),
    Rule(
        "general",
        VERSION,
        "gpl-1.0",
        f"general public {LICENSE_RE} (?:gpl )?{VERSION_PREFIX_RE}1(?: 0)?",
    ),
    Rule(
        "general",
        VERSION,
        "gpl-2.0",
        f"general public {LICENSE_RE} (?:gpl )?{VERSION_PREFIX_RE}2(?: 0)?",
    ),
    Rule(
        "general",
        VERSION,
        "gpl-3.0",
        f"general public {LICENSE_RE} (?:gpl )?{VERSION_PREFIX_RE}3(?: 0)?",
    ),
    Rule(
        "general",
        VERSION,
        "gpl-2.0-or-later",
        f"general public {LICENSE_RE} {VERSION_PREFIX_RE}2(?: 0)? {OR_LATER_RE}",
    ),
    Rule(
        "general",
        VERSION,
        "gpl-3.0-or-later",
        f"general public {LICENSE_RE} {VERSION_PREFIX_RE}3(?: 0)? {OR_LATER_RE}",
    ),
    Rule(
        "gnu", VERSION, "gpl-2.0", f"version 2 of the gnu general public {LICENSE_RE}"
    ),
    Rule(
        "gnu", VERSION, "gpl-3.0", f"version 3 of the gnu general public {LICENSE_RE}"
    ),
    Rule(
        "either",
        TEXT,
        "gpl-2.0-or-later",
        f"gnu general public {LICENSE_RE} {PUBLISHED_BY_FSF_RE} either version 2",
    ),
    Rule(
        "either",
        TEXT,
        "gpl-3.0-or-later",
        f"gnu general public {LICENSE_RE} {PUBLISHED_BY_FSF_RE} either version 3",
    ),
    Rule(
        "copyleft",
        TEXT,
        "gpl-3.0",
        f"gnu general public {LICENSE_RE} is a free copyleft {LICENSE_RE} for software",
    ),
    Rule("gpl", HINT, "gpl", "gpl"),
    Rule("gpl", NAME, "gpl", f"gnu gpl|gpl {LICENSE_RE}d?"),
    Rule("gpl", VERSION, "gpl-2.0", f"gpl {VERSION_PREFIX_RE}2(?: 0)?"),
    Rule("gpl", VERSION, "gpl-3.0", f"gpl {VERSION_PREFIX_RE}3(?: 0)?"),
    Rule(
        "gpl",
        VERSION,
        "gpl-2.0-or-later",
        f"gpl {VERSION_PREFIX_RE}2(?: 0)? {OR_LATER_RE}",
    ),
    Rule(
        "gpl",
        VERSION,
        "gpl-3.0-or-later",
        f"gpl {VERSION_PREFIX_RE}3(?: 0)? {OR_LATER_RE}",
    ),
    Rule("gpl", LINK, "gpl", "gnu org (?:licenses|copyleft) gpl"),
    Rule("gpl", LINK, "gpl-2.0", "gnu org licenses (?:old licenses )?gpl 2 0"),
    Rule("gpl", LINK, "gpl-3.0", "gnu org licenses gpl 3 0"),
    Rule("gplv2", VERSION, "gpl-2.0", "gplv2"),
    Rule("gplv3", VERSION, "gpl-3.0", "gplv3"),
    Rule("classpath", NAME, "classpath-exception-2.0", "classpath exception"),
    Rule("gcc", NAME, "gcc-exception-3.1", "gcc runtime library exception"),
    Rule("lesser", NAME, "lgpl", f"(?:gnu )?lesser (?:general )?public {LICENSE_RE}"),
    Rule("lesser", NAME, "lgpl", "lesser gpl"),
    Rule(
        "lesser",
        VERSION,
        "lgpl-2.1",
        f"lesser general public {LICENSE_RE} (?:lgpl )?{VERSION_PREFIX_RE}2(?: 1)?(?: {OR_LATER_RE})?",
    ),
    Rule(
        "lesser",
        VERSION,
        "lgpl-3.0",
        f"lesser general public {LICENSE_RE} (?:lgpl )?{VERSION_PREFIX_RE}3(?: 0)?(?: {OR_LATER_RE})?",
    ),
    Rule(
        "lesser",
        TEXT,
        "lgpl-2.1",
        f"lesser general public {LICENSE_RE} {PUBLISHED_BY_FSF_RE} either version 2 1",
    ),
    Rule(
        "lesser",
        TEXT,
        "lgpl-3.0",
        f"lesser general public {LICENSE_RE} {PUBLISHED_BY_FSF_RE} either version 3",
    ),
    Rule(
        "library",
        VERSION,
        "lgpl-2.0",
        f"library general public {LICENSE_RE}(?: {VERSION_PREFIX_RE}2(?: 0)?(?: {OR_LATER_RE})?)?",
    ),
    Rule("lgpl", NAME, "lgpl", "lgpl"),
    Rule("lgpl", VERSION, "lgpl-2.1", f"lgpl {VERSION_PREFIX_RE}2 1"),
    Rule("lgpl", VERSION, "lgpl-3.0", f"lgpl {VERSION_PREFIX_RE}3(?: 0)?"),
    Rule("lgplv2", VERSION, "lgpl-2.1", "lgplv2(?: 1)?"),
    Rule("lgplv3", VERSION, "lgpl-3.0", "lgplv3"),
    Rule(
        "affero", NAME, "agpl", f"(?:gnu )?affero (?:gpl|general public {LICENSE_RE})"
    ),
    Rule(
        "affero",
        VERSION,
        "agpl-3.0",
        f"affero (?:gpl|general public {LICENSE_RE}) {VERSION_PREFIX_RE}3(?: 0)?(?: {OR_LATER_RE})?",
    ),
    Rule(
        "affero",
        TEXT,
        "agpl-3.0",
        f"affero general public {LICENSE_RE} {PUBLISHED_BY_FSF_RE} either version 3",
    ),
    Rule("agpl", NAME, "agpl", "agpl"),
    Rule("agpl", VERSION, "agpl-3.0", f"agpl {VERSION_PREFIX_RE}3(?: 0)?"),
    Rule("agplv3", VERSION, "agpl-3.0", "agplv3"),
    Rule("documentation", NAME, "gfdl", f"(?:gnu )?free documentation {LICENSE_RE}"),
    Rule(
        "documentation",
        VERSION,
        "gfdl-1.2",
        f"free documentation {LICENSE_RE} {VERSION_PREFIX_RE}1 2",
    ),
    Rule(
        "documentation",
        VERSION,
        "gfdl-1.3",
        f"free documentation {LICENSE_RE} {VERSION_PREFIX_RE}1 3",
    ),
    Rule("invariant", TEXT, "gfdl", "with no invariant sections no front cover texts"),
    Rule("gfdl", NAME, "gfdl", "gfdl"),
)

_OTHER_COPYLEFT_RULES = (
    Rule("mozilla", NAME, "mpl", f"mozilla public {LICENSE_RE}"),
    Rule(
        "mozilla",
        VERSION,
        "mpl-1.1",
        f"mozilla public {LICENSE_RE} (?:mpl )?{VERSION_PREFIX_RE}1 1",
    ),
    Rule(
        "mozilla",
        VERSION,
        "mpl-2.0",
        f"mozilla public {LICENSE_RE} (?:mpl )?{VERSION_PREFIX_RE}2(?: 0)?",
    ),
    Rule("mozilla", LINK, "mpl-2.0", "mozilla org (?:en us )?mpl 2 0"),
    Rule("mpl", VERSION, "mpl-2.0", f"mpl {VERSION_PREFIX_RE}2 0"),
    Rule(
        "mpl",
        TEXT,
        "mpl-2.0",
        "if a copy of the mpl was not distributed with this file",
    ),
    Rule("netscape", NAME, "npl", f"netscape public {LICENSE_RE}"),
    Rule("eclipse", NAME, "epl", f"eclipse public {LICENSE_RE}"),
    Rule(
        "eclipse",
        VERSION,
        "epl-1.0",
        f"eclipse public {LICENSE_RE} (?:epl )?{VERSION_PREFIX_RE}1 0",
    ),
    Rule(
        "eclipse",
        VERSION,
        "epl-2.0",
        f"eclipse public {LICENSE_RE} (?:epl )?{VERSION_PREFIX_RE}2 0",
    ),
    Rule("eclipse", LINK, "epl-1.0", "eclipse org legal epl v10"),
    Rule("eclipse", LINK, "epl-2.0", "eclipse org legal epl (?:v20|2 0)"),
    Rule("eclipse", NAME, "bsd-3-clause", f"eclipse distribution {LICENSE_RE}"),
    Rule(
        "development", NAME, "cddl", f"common development and distribution {LICENSE_RE}"
    ),
    Rule("cddl", NAME, "cddl", "cddl"),
    Rule("common", NAME, "cpl-1.0", f"common public {LICENSE_RE}"),
    Rule("attribution", NAME, "cpal-1.0", f"common public attribution {LICENSE_RE}"),
    Rule("ibm", NAME, "ipl-1.0", f"ibm public {LICENSE_RE}"),
    Rule("european", NAME, "eupl", f"european union public {LICENSE_RE}"),
    Rule("eupl", NAME, "eupl", "eupl"),
    Rule("eupl", VERSION, "eupl-1.1", f"eupl {VERSION_PREFIX_RE}1 1"),
    Rule("eupl", VERSION, "eupl-1.2", f"eupl {VERSION_PREFIX_RE}1 2"),
    Rule("cecill", NAME, "cecill", "cecill"),
    Rule("cecill", VERSION, "cecill-b", "cecill b"),
    Rule("cecill", VERSION, "cecill-c", "cecill c"),
    Rule("software", NAME, "osl", f"open software {LICENSE_RE}"),
    Rule("reciprocal", NAME, "ms-rl", f"microsoft reciprocal {LICENSE_RE}"),
    Rule("reciprocal", NAME, "rpl", f"reciprocal public {LICENSE_RE}"),
    Rule("apple", NAME, "apsl", f"apple public source {LICENSE_RE}"),
    Rule("latex", NAME, "lppl", f"latex project public {LICENSE_RE}"),
    Rule("erlang", NAME, "erlpl-1.1", f"erlang public {LICENSE_RE}"),
    Rule("sleepycat", NAME, "sleepycat", f"sleepycat (?:public )?{LICENSE_RE}"),
    Rule("nasa", NAME, "nasa-1.3", "nasa open source agreement"),
    Rule("cern", NAME, "cern-ohl", f"cern (?:ohl|open hardware {LICENSE_RE})"),
    Rule("font", NAME, "ofl", f"(?:sil )?open font {LICENSE_RE}"),
    Rule(
        "font",
        VERSION,
        "ofl-1.1",
        f"open font {LICENSE_RE} (?:ofl )?{VERSION_PREFIX_RE}1 1",
    ),
    Rule("ofl", LINK, "ofl", "scripts sil org ofl"),
)

_CONTENT_RULES = (
    Rule("commons", HINT, "cc", f"creative commons(?: {LICENSE_RE})?"),
    Rule("commons", NAME, "cc-by", "creative commons attribution"),
    Rule(
        "attribution",
        VERSION,
        "cc-by-sa",
        f"(?:creative commons )?attribution {SHARE_ALIKE_RE}",
    ),
    Rule(
        "attribution",
        VERSION,
        "cc-by-nc",
        f"(?:creative commons )?attribution {NON_COMMERCIAL_RE}",
    ),
    Rule(
        "attribution",
        VERSION,
        "cc-by-nd",
        f"(?:creative commons )?attribution {NO_DERIVATIVES_RE}",
    ),
    Rule(
        "attribution",
        VERSION,
        "cc-by-nc-sa",
        f"(?:creative commons )?attribution {NON_COMMERCIAL_RE} {SHARE_ALIKE_RE}",
    ),
    Rule(
        "attribution",
        VERSION,
        "cc-by-nc-nd",
        f"(?:creative commons )?attribution {NON_COMMERCIAL_RE} {NO_DERIVATIVES_RE}",
    ),
    Rule("cc", NAME, "cc-by", "cc by"),
    Rule("cc", VERSION, "cc-by-sa", "cc by sa"),
    Rule("cc", VERSION, "cc-by-nc", "cc by nc"),
    Rule("cc", VERSION, "cc-by-nd", "cc by nd"),
    Rule("cc", VERSION, "cc-by-nc-sa", "cc by nc sa"),
    Rule("cc", VERSION, "cc-by-nc-nd", "cc by nc nd"),
    Rule("creativecommons", LINK, "cc-by", f"{CC_DOMAIN_RE} licenses by"),
    Rule("creativecommons", LINK, "cc-by-sa", f"{CC_DOMAIN_RE} licenses by sa"),
    Rule("creativecommons", LINK, "cc-by-nc", f"{CC_DOMAIN_RE} licenses by nc"),
    Rule("creativecommons", LINK, "cc-by-nd", f"{CC_DOMAIN_RE} licenses by nd"),
    Rule("creativecommons", LINK, "cc-by-nc-sa", f"{CC_DOMAIN_RE} licenses by nc sa"),
    Rule("creativecommons", LINK, "cc-by-nc-nd", f"{CC_DOMAIN_RE} licenses by nc nd"),
    Rule("namensnennung", NAME, "cc-by", "creative commons (?:lizenz )?namensnennung"),
    Rule(
        "namensnennung",
        VERSION,
        "cc-by-sa",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    Rule(
        "namensnennung",
        VERSION,
        "cc-by-nc",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    Rule(
        "namensnennung", VERSION, "cc-by-nd", "namensnennung keine ?bearbeitung(?:en)?"
    ),
    Rule(
        "partage", VERSION, "cc-by-sa", "attribution partage dans les mêmes conditions"
    ),
    Rule(
        "commerciale",
        VERSION,
        "cc-by-nc",
        "attribution pas d(?: |’)utilisation commerciale",
    ),
    Rule(
        "compartirigual",
        VERSION,
        "cc-by-sa",
        "(?:atribución|reconocimiento) compartirigual",
    ),
    Rule(
        "nocomercial", VERSION, "cc-by-nc", "(?:atribución|reconocimiento) nocomercial"
    ),
    Rule("database", NAME, "odbl-1.0", f"open database {LICENSE_RE}"),
    Rule("odbl", NAME, "odbl-1.0", "odbl"),
    Rule("commons", NAME, "odc-by-1.0", f"open data commons attribution {LICENSE_RE}"),
    Rule(
        "agreement",
        NAME,
        "cdla-permissive",
        f"community data {LICENSE_RE} agreement permissive",
    ),
    Rule(
        "agreement",
        NAME,
        "cdla-sharing",
        f"community data {LICENSE_RE} agreement sharing",
    ),
    Rule("government", NAME, "ogl", f"open government {LICENSE_RE}"),
    Rule("ouverte", NAME, "etalab-2.0", "licence ouverte"),
    Rule("datenlizenz", NAME, "dl-de", "datenlizenz deutschland"),
    Rule("art", NAME, "lal", f"free art {LICENSE_RE}|licence art libre"),
    Rule("publication", NAME, "opubl-1.0", f"open publication {LICENSE_RE}"),
)

_PUBLIC_DOMAIN_RULES = (
    Rule("cc0", NAME, "cc0-1.0", "cc0(?: 1 0)?(?: universal)?"),
    Rule("zero", VERSION, "cc0-1.0", "(?:creative commons|cc) zero"),
    Rule("creativecommons", LINK, "cc0-1.0", f"{CC_DOMAIN_RE} publicdomain zero"),
    Rule(
        "waived",
        TEXT,
        "cc0-1.0",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    Rule("creativecommons", LINK, "public-domain", f"{CC_DOMAIN_RE} publicdomain mark"),
    Rule("unlicense", NAME, "unlicense", "the unlicense"),
    Rule("unlicense", LINK, "unlicense", "unlicense org"),
    Rule(
        "unencumbered",
        TEXT,
        "unlicense",
        "free and unencumbered software released into the public domain",
    ),
    Rule("dedication", NAME, "pddl-1.0", f"public domain dedication and {LICENSE_RE}"),
    Rule(
        "domain",
        NAME,
        "public-domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    Rule("domain", HINT, "public-domain", "(?:is|are) in the public domain"),
    Rule("gemeinfrei", HINT, "public-domain", "(?:ist|sind) gemeinfrei"),
    Rule(
        "disclaims",
        TEXT,
        "blessing",
        "the author disclaims copyright to this source code",
    ),
)

_RESTRICTED_RULES = (
    Rule("reserved", NAME, "all-rights-reserved", "all rights reserved"),
    Rule("vorbehalten", NAME, "all-rights-reserved", "alle rechte vorbehalten"),
    Rule("droits", NAME, "all-rights-reserved", "tous droits r(?:é|e)serv(?:é|e)s"),
    Rule(
        "reservados",
        NAME,
        "all-rights-reserved",
        "todos (?:los derechos|os direitos) reservados",
    ),
    Rule(
        "riservati", NAME, "all-rights-reserved", "tutti i diritti (?:sono )?riservati"
    ),
    Rule("voorbehouden", NAME, "all-rights-reserved", "alle rechten voorbehouden"),
    Rule(
        "reproduced",
        TEXT,
        "all-rights-reserved",
        "no part of this [a-z]+ may be reproduced",
    ),
    Rule(
        "rewritten",
        TEXT,
        "all-rights-reserved",
        "may not be published broadcast rewritten or redistributed",
    ),
    Rule(
        "proprietary",
        NAME,
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    Rule(
        "copying",
        TEXT,
        "proprietary",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    Rule("agreement", HINT, "proprietary", f"end user {LICENSE_RE} agreement"),
    Rule(
        "only",
        HINT,
        "non-commercial",
        f"for (?:personal (?:and )?)?{NON_COMMERCIAL_RE} (?:use|purposes) only",
    ),
    Rule("business", NAME, "busl-1.1", f"business source {LICENSE_RE}"),
    Rule("server", NAME, "sspl-1.0", f"server side public {LICENSE_RE}"),
    Rule("elastic", NAME, "elastic-2.0", f"elastic {LICENSE_RE}"),
    Rule("functional", NAME, "fsl-1.1", f"functional source {LICENSE_RE}"),
    Rule("clause", NAME, "commons-clause", f"commons clause {LICENSE_RE} condition"),
    Rule("polyform", NAME, "polyform-noncommercial", f"polyform {NON_COMMERCIAL_RE}"),
    Rule("hippocratic", NAME, "hippocratic", f"hippocratic {LICENSE_RE}"),
    Rule("openrail", NAME, "openrail", "openrail(?: m)?"),
)

_TAG_RULES = (
    Rule("spdx", TAG, "mit", f"{SPDX_PREFIX_RE} mit"),
    Rule("spdx", TAG, "mit-0", f"{SPDX_PREFIX_RE} mit 0"),
    Rule("spdx", TAG, "apache-2.0", f"{SPDX_PREFIX_RE} apache 2 0"),
    Rule("spdx", TAG, "bsd-2-clause", f"{SPDX_PREFIX_RE} bsd 2 clause"),
    Rule("spdx", TAG, "bsd-3-clause", f"{SPDX_PREFIX_RE} bsd 3 clause"),
    Rule("spdx", TAG, "0bsd", f"{SPDX_PREFIX_RE} 0bsd"),
    Rule("spdx", TAG, "isc", f"{SPDX_PREFIX_RE} isc"),
    Rule("spdx", TAG, "zlib", f"{SPDX_PREFIX_RE} zlib"),
    Rule("spdx", TAG, "bsl-1.0", f"{SPDX_PREFIX_RE} bsl 1 0"),
    Rule("spdx", TAG, "gpl-2.0", f"{SPDX_PREFIX_RE} gpl 2 0"),
    Rule("spdx", TAG, "gpl-3.0", f"{SPDX_PREFIX_RE} gpl 3 0"),
    Rule("spdx", TAG, "gpl-2.0-or-later", f"{SPDX_PREFIX_RE} gpl 2 0 or later"),
    Rule("spdx", TAG, "gpl-3.0-or-later", f"{SPDX_PREFIX_RE} gpl 3 0 or later"),
    Rule("spdx", TAG, "lgpl-2.1", f"{SPDX_PREFIX_RE} lgpl 2 1"),
    Rule("spdx", TAG, "lgpl-3.0", f"{SPDX_PREFIX_RE} lgpl 3 0"),
    Rule("spdx", TAG, "agpl-3.0", f"{SPDX_PREFIX_RE} agpl 3 0"),
    Rule("spdx", TAG, "mpl-2.0", f"{SPDX_PREFIX_RE} mpl 2 0"),
    Rule("spdx", TAG, "epl-2.0", f"{SPDX_PREFIX_RE} epl 2 0"),
    Rule("spdx", TAG, "unlicense", f"{SPDX_PREFIX_RE} unlicense"),
    Rule("spdx", TAG, "busl-1.1", f"{SPDX_PREFIX_RE} busl 1 1"),
)

_DECOY_RULES = (
    Rule(
        "artistic",
        DECOY,
        None,
        f"(?:took|takes?|taken|taking|forgive|excuse) the artistic {LICENSE_RE}",
    ),
    Rule(
        "compatible",
        DECOY,
        None,
        f"(?:gnu )?[al]?gpl(?: {VERSION_PREFIX_RE}[23](?: [01])?)? compatible",
    ),
    Rule(
        "compatible",
        DECOY,
        None,
        f"compatible with (?:the )?(?:gnu )?[al]?gpl(?: {VERSION_PREFIX_RE}[23](?: [01])?)?",
    ),
    Rule("gpl", DECOY, None, "(?:voitures?|moteurs?|carburant|au|auto a|impianto) gpl"),
    Rule("cc", DECOY, None, "cc by (?:e ?mail|mail|default|mistake)"),
)

# Order matters: if two rules match the same span with equal priority, the earlier rule takes precedence.
RULES = (
    _DECOY_RULES
    + _TAG_RULES
    + _PERMISSIVE_RULES
    + _GNU_RULES
    + _OTHER_COPYLEFT_RULES
    + _CONTENT_RULES
    + _PUBLIC_DOMAIN_RULES
    + _RESTRICTED_RULES
)

# A phrase immediately before a match that either grants the license (raising confidence) or negates it.
GRANT_RE = (
    f"(?P<denial>(?:not|no longer|never) )?(?:{LICENSE_RE}d|released|distributed|available|published|covered) (?:under|by)"
    "(?: the terms of)?(?: the| a| an)?(?: gnu)?"
)
