"""License detection rules, in descending order of priority.

Patterns are regular expressions over normalized text (lowercase words separated by single spaces), so "Apache-2.0"
becomes ``apache 2 0``. A rule's keyword is a word that must appear in every match or its context. Each entry below is
a (label, keyword, pattern) tuple; labels follow the public SPDX license list where an identifier exists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

RuleEntry = tuple[str | None, str, str]


class Rule(NamedTuple):
    """A license detection rule.

    A rule without a ``label`` only suppresses other matches. A ``base`` rule's label is reported even if suppressed.
    ``context`` is a pattern that must immediately precede a match and is excluded from its span.
    """

    label: str | None
    keyword: str
    pattern: str
    priority: int
    score: float
    base: bool = False
    context: str = ""

    @property
    def whole_words(self) -> str:
        """Return a whole-word regex for normalized text, with the context and the pattern as two capture groups."""
        return f" ({self.context})({self.pattern})(?= )"


LICENSE = "licen[sc]e"
VERSION = "(?:version |v ?)?"
GRANTED = "(?:licen[sc]ed|released|distributed|published|available|provided)"
OR_LATER = f"(?: of the {LICENSE})? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
BY_THE_FSF = "(?:as published by the free software foundation )?(?:either )?"

# Context patterns: phrases that precede a license name, and credit lines that precede a Creative Commons license.
LICENSING = f"(?:{GRANTED} under|{LICENSE}[ds]?|{LICENSE} is|lizenz|licencia) (?:the terms of )?(?:the |an? )?"
CREDITS = (
    "(?:photos?|fotos?|images?|pictures?|texts?|music|videos?|source|credits?|under) "
)

# Matches the prefix of an SPDX expression before an operand. An operand is a name followed only by numbers and
# these qualifiers.
QUALIFIER = "(?:[0-9][a-z]?|only|or later|clause|clear|patent|exception|syscall|note|by|sa|nc|nd)"
SPDX_OPERANDS = f"spdx license identifier (?:(?:licenseref )?[^ ]+ (?:{QUALIFIER} ){{0,5}}(?:or|and|with) ){{0,30}}"
# Exception identifiers that are only detected inside SPDX expressions.
SPDX_EXCEPTIONS = (
    "autoconf-exception-3.0",
    "bison-exception-2.2",
    "classpath-exception-2.0",
    "font-exception-2.0",
    "gcc-exception-2.0",
    "gcc-exception-3.1",
    "linux-syscall-note",
    "llvm-exception",
)

# Phrases for the base rules. Every occurrence is counted, even if suppressed.
BASE_PHRASES = (
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
)

# Statements that a license does not apply. Their spans overlap the license name, which suppresses that match.
NEGATIONS = (
    (
        None,
        "under",
        f"(?:not|never|no longer) {GRANTED} under (?:the terms of )?(?:the |an? )?[^ ]+",
    ),
    (None, "domain", "(?:not|never|no longer) (?:in |part of )(?:the )?public domain"),
    (None, "incompatible", "incompatible with (?:the )?[^ ]+"),
    (None, "compatible", "compatible with (?:the )?[^ ]+"),
)

# Excerpts from the license texts.
LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2",
        "irrevocable",
        "non exclusive no charge royalty free irrevocable copyright license to reproduce",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "gpl-2.0",
        "freedom",
        "gnu general public license is intended to guarantee your freedom to share and change free",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "gnu general public license is a free copyleft license for software",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "lgpl-2.1",
        "lesser",
        "lesser general public license applies to some specially designated software packages",
    ),
    (
        "lgpl-3.0",
        "lesser",
        "lesser general public license incorporates the terms and conditions of version 3",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        "accompanying program is provided under the terms of this eclipse public license",
    ),
    (
        "cpl-1.0",
        "accompanying",
        "accompanying program is provided under the terms of this common public license",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "ofl-1.1",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "supporting",
        "that copyright notice and this permission notice appear in supporting documentation",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    (
        "curl",
        "promote",
        "name of a copyright holder shall not be used in advertising or otherwise to promote",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "ftl",
        "freetype",
        "portions of this software are copyright (?:[^ ]+ ){0,3}the freetype project",
    ),
    ("php", "php", "this product includes php software freely available"),
    (
        "psf-2.0",
        "psf",
        "psf hereby grants licensee a nonexclusive royalty free world wide license",
    ),
    (
        "tcl",
        "royalty",
        "no written agreement license or royalty fee is required for any of the authorized uses",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "sleepycat",
        "redistributions",
        "redistributions in any form must be accompanied by information on how to obtain",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("fair", "instrument", "provided that this instrument is retained with the works"),
    ("mpl-1.1", "initial", "the initial developer of the original code is"),
    (
        "busl-1.1",
        "production",
        "create derivative works redistribute and make non production use",
    ),
    ("ogl", "sector", "contains public sector information"),
    (
        "us-government-work",
        "government",
        "work of the (?:united states|u s|us) (?:federal )?government",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium",
    ),
    (
        "cc-by-nc",
        "permits",
        "permits (?:unrestricted )?non ?commercial use distribution and reproduction",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("cc-pdm-1.0", "restrictions", "free of known (?:copyright )?restrictions"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "proprietary",
        "confidential",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,10}prohibited",
    ),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-ai-training",
        "train",
        "(?:may|must|shall) not be used to train (?:ai|artificial intelligence|machine)",
    ),
    (
        "no-ai-training",
        "mining",
        "rights (?:are )?reserved including those for text and data mining",
    ),
)

# Versioned license families, as (label prefix, keyword, name pattern, versions).
VERSIONED_FAMILIES = (
    ("apache", "apache", f"apache (?:software )?{LICENSE}", "1.0 1.1"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}", "1.0 1.1 2.0"),
    ("mpl", "mpl", "mpl", "1.1 2.0"),
    ("epl", "eclipse", f"eclipse public {LICENSE}", "1.0 2.0"),
    ("eupl", "european", f"european union public {LICENSE}", "1.1 1.2"),
    ("eupl", "eupl", "eupl", "1.1 1.2"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {LICENSE}",
        "1.0 1.1",
    ),
    ("cddl", "cddl", "cddl", "1.0 1.1"),
    ("gfdl", "documentation", f"gnu free documentation {LICENSE}", "1.1 1.2 1.3"),
    ("gfdl", "gfdl", "gfdl", "1.2 1.3"),
    ("artistic", "artistic", f"artistic {LICENSE}", "1.0 2.0"),
    ("afl", "academic", f"academic free {LICENSE}", "2.1 3.0"),
    ("osl", "software", f"open software {LICENSE}", "2.1 3.0"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}", "1.0 1.1"),
    ("lppl", "latex", f"latex project public {LICENSE}(?: either)?", "1.2 1.3 1.3c"),
    ("cecill", "cecill", f"cecill(?: {LICENSE})?", "2.0 2.1"),
    ("ecl", "educational", f"educational community {LICENSE}", "1.0 2.0"),
    ("zpl", "zope", f"zope public {LICENSE}", "2.0 2.1"),
    ("ogl-uk", "government", f"open government {LICENSE}", "2.0 3.0"),
    ("odbl", "odbl", "odbl", "1.0"),
)

# GNU license families, as (abbreviation, keyword, name pattern, versions).
GNU_FAMILIES = (
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {LICENSE}|gpl)", "3.0"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:general public {LICENSE}|gpl)", "2.1 3.0"),
    ("lgpl", "library", f"(?:gnu )?library general public {LICENSE}", "2.0"),
    ("gpl", "general", f"(?:gnu )?general public {LICENSE}", "1.0 2.0 3.0"),
)

# Creative Commons conditions mapped to their full names, followed by the valid combinations and versions.
CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
CC_COMBINATIONS = ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by")
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

OTHER_VERSIONED_NAMES = (
    ("apache-2", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE})",
    ),
    ("mit-0", "mit", "mit (?:no attribution|0 license)"),
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("busl-1.1", "business", f"business source {LICENSE} {VERSION}1 1"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION}2(?: 0)?"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        "datenlizenz deutschland (?:[^ ]+ )?namensnennung (?:[^ ]+ )?version 2 0",
    ),
    ("etalab-2.0", "ouverte", f"licence ouverte (?:open licence )?{VERSION}2 0"),
)

# Names with other meanings, such as the Apache web server. They only match when adjacent to a licensing term.
AMBIGUOUS_NAMES = (
    ("apache-1.0", "apache", f"apache {VERSION}1 0"),
    ("apache-1.1", "apache", f"apache {VERSION}1 1"),
    ("apache-2", "apache", f"apache {VERSION}2(?: 0)?"),
    ("artistic-1.0", "artistic", f"artistic {VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic {VERSION}2 0"),
    ("epl-1.0", "epl", f"epl {VERSION}1 0"),
    ("epl-2.0", "epl", f"epl {VERSION}2 0"),
)

# Unversioned license names.
NAMES = (
    ("mit", "mit", f"mit (?:style )?{LICENSE}d?"),
    ("mit", "mit", f"{LICENSE}s? mit"),
    ("mit", "mit", f"{GRANTED} under (?:the )?mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "licencia", "licencia mit"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("0bsd", "0bsd", "0bsd"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("unlicense", "unlicense", "(?:the unlicense|unlicense org|identifier unlicense)"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE}"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cpl-1.0", "common", f"common public {LICENSE}"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia", "licencia pública general(?: de)?(?: gnu)?"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {LICENSE}"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("psf-2.0", "python", f"python software foundation {LICENSE}"),
    ("php", "php", f"the php {LICENSE}"),
    ("ruby", "ruby", f"under the (?:ruby {LICENSE}|same terms as ruby)"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("sspl-1.0", "server", f"server side public {LICENSE}"),
    ("busl", "business", f"business source {LICENSE}"),
    ("commons-clause", "clause", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}"),
    ("cdla", "agreement", f"community data {LICENSE} agreement"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("fal", "art", f"(?:free art {LICENSE}|licence art libre)"),
    ("aal", "assurance", f"attribution assurance {LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("cal-1.0", "autonomy", f"cryptographic autonomy {LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE})"),
    ("shl", "solderpad", f"solderpad (?:hardware )?{LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("ipa", "ipa", f"ipa font {LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {LICENSE}"),
    ("lpl", "lucent", f"lucent public {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("nlod", "norwegian", f"norwegian {LICENSE} for open government data"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("opubl-1.0", "publication", f"open publication {LICENSE}"),
    ("parity", "parity", f"parity public {LICENSE}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("qpl-1.0", "q", f"q public {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("spl-1.0", "sun", f"sun public {LICENSE}"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    ("vim", "vim", f"the vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software and document|software|document) (?:notice and )?{LICENSE}",
    ),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cc-by", "namensnennung", "creative commons (?:lizenz )?namensnennung"),
    (
        "cc-by-sa",
        "weitergabe",
        "creative commons (?:lizenz )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "kommerziell",
        "creative commons (?:lizenz )?namensnennung nicht kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        "creative commons attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "creative commons attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("eula", "agreement", f"end user {LICENSE} agreement"),
)

# Rights-related phrases that do not name a specific license.
HINTS = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "oikeudet", "kaikki oikeudet pidätetään"),
    ("all-rights-reserved", "forbeholdes", "alle rettigheder forbeholdes"),
    ("all-rights-reserved", "fenntartva", "minden jog fenntartva"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("creative-commons", "commons", "creative commons"),
    (
        "non-commercial",
        "commercial",
        "(?:not for commercial|non commercial) (?:use|purposes?)(?: only)?",
    ),
    ("non-commercial", "noncommercial", "noncommercial (?:use|purposes?) only"),
    ("non-commercial", "personal", "for personal use only"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "permission-needed",
        "written",
        "without (?:the )?(?:prior |express ){0,2}written (?:permission|consent)",
    ),
    (
        "used-with-permission",
        "permission",
        "(?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission",
    ),
    ("dual-licensed", "dual", f"dual {LICENSE}d"),
    (
        "unknown-license",
        "licensed",
        "licensed under (?:the terms of )?(?:the |an? )?[^ ]+",
    ),
    ("unknown-license", "spdx", "spdx license identifier [^ ]+"),
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
)


def _normalize_separators(name: str) -> str:
    return name.replace(".", " ").replace("-", " ")


def _expand_cc_conditions(combination: str) -> str:
    return " ".join(CC_CONDITIONS[condition] for condition in combination.split("-"))


def _versioned_names() -> Iterator[RuleEntry]:
    yield from OTHER_VERSIONED_NAMES
    yield from (
        (label, keyword, f"{name} {LICENSE}d?")
        for label, keyword, name in AMBIGUOUS_NAMES
    )
    for prefix, keyword, name, versions in VERSIONED_FAMILIES:
        for version in versions.split():
            yield f"{prefix}-{version}", keyword, f"{name} {VERSION}{_normalize_separators(version)}"
    for abbr, keyword, name, versions in GNU_FAMILIES:
        for version in versions.split():
            major, minor = version.split(".")
            minor_pattern = "(?: 0|(?! 1 ))" if minor == "0" else f" {minor}"
            for label, suffix in (
                (f"{abbr}-{version}-or-later", minor_pattern + OR_LATER),
                (f"{abbr}-{version}", minor_pattern),
            ):
                yield label, keyword, f"{name} {BY_THE_FSF}{VERSION}{major}{suffix}"
                yield label, abbr, f"(?:gnu )?{abbr} {VERSION}{major}{suffix}"
                yield label, f"{abbr}v{major}", f"(?:gnu )?{abbr}v{major}{suffix}"
    for combination in CC_COMBINATIONS:
        for version in CC_VERSIONS:
            label, version_pattern = (
                f"cc-{combination}-{version}",
                _normalize_separators(version),
            )
            yield label, "cc", f"cc {_normalize_separators(combination)} {VERSION}{version_pattern}"
            yield label, "attribution", f"(?:creative commons )?{_expand_cc_conditions(combination)} (?:{LICENSE} )?{version_pattern}"
            yield label, "creativecommons", f"creativecommons org licenses {_normalize_separators(combination)} {version_pattern}"


def _names() -> Iterator[RuleEntry]:
    yield from NAMES
    yield from ((abbr, keyword, name) for abbr, keyword, name, _ in GNU_FAMILIES)
    for abbr in ("agpl", "lgpl", "gpl"):
        yield abbr, abbr, f"(?:gnu {abbr}|{abbr} {LICENSE}d?|under the {abbr})"
    for combination in CC_COMBINATIONS:
        # A bare "cc by" is ambiguous, since "cc" can also mean carbon copy.
        yield f"cc-{combination}", "cc", (
            f"cc by {LICENSE}d?"
            if combination == "by"
            else f"cc {_normalize_separators(combination)}"
        )
        yield f"cc-{combination}", "attribution", f"creative commons {_expand_cc_conditions(combination)}"


def _spdx_operands(rules: Iterable[Rule]) -> Iterator[RuleEntry]:
    """Yield entries that match each label as a full SPDX operand. A trailing major version N also matches N.0."""
    for label in sorted({rule.label for rule in rules}.union(SPDX_EXCEPTIONS)):
        minor_pattern = "(?: 0)?" if label[-1].isdigit() else ""
        yield label, "spdx", f"{_normalize_separators(label)}{minor_pattern}(?: only)?(?! {QUALIFIER} )"


def _build_rules(
    entries: Iterable[RuleEntry],
    priority: int,
    score: float,
    base: bool = False,
    context: str = "",
) -> list[Rule]:
    return [Rule(*entry, priority, score, base, context) for entry in entries]


_NAMING_RULES = (
    *_build_rules(LICENSE_TEXTS, priority=4, score=1.0),
    *_build_rules(_versioned_names(), priority=3, score=0.9),
    *_build_rules(AMBIGUOUS_NAMES, priority=3, score=0.9, context=LICENSING),
    *_build_rules(BASE_PHRASES, priority=2, score=0.8, base=True),
    *_build_rules(_names(), priority=2, score=0.7),
    *_build_rules(
        [("cc-by", "cc", "cc by")],
        priority=2,
        score=0.7,
        context=f"(?:{LICENSING}|{CREDITS})",
    ),
)
RULES = (
    *_build_rules(NEGATIONS, priority=5, score=0.0),
    *_NAMING_RULES,
    *_build_rules(
        _spdx_operands(_NAMING_RULES), priority=3, score=0.9, context=SPDX_OPERANDS
    ),
    *_build_rules(HINTS, priority=1, score=0.4),
)
