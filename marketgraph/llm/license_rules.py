"""The licence table behind the scan's signature rules.

Each row is written by hand: label, keyword, name pattern, SPDX identifiers,
and, where the licence has one, its web address. :func:`signature_rules`
turns every row into one rule per way of naming a licence. Patterns are Java
regular expressions, matched without regard to case; a keyword is a
lower-case string without white space that every match of the name contains.
A space in a name stands for any gap between words, see ``GAP``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# label | keyword | name | SPDX identifiers | web address
LICENSES = [
    ("0bsd", "zero-clause", r"(BSD )?zero-clause( BSD)? licen[sc]e", r"0BSD", r"opensource\.org/licenses?/0BSD"),
    ("afl", "academic", r"academic free licen[sc]e", r"AFL-[123]\.\d", r"opensource\.org/licenses?/AFL"),
    ("agpl", "affero", r"(GNU )?affero general public licen[sc]e", r"AGPL-\d\.\d(-only|-or-later)?", r"gnu\.org/licenses/agpl"),
    ("aladdin", "aladdin", r"aladdin free public licen[sc]e", r"Aladdin", None),
    ("apache", "apache", r"apache( software)? licen[sc]e", r"Apache-\d\.\d", r"apache\.org/licenses"),
    ("apsl", "apple", r"apple public source licen[sc]e", r"APSL-\d\.\d", r"opensource\.apple\.com/apsl"),
    ("artistic", "artistic", r"(the )?artistic licen[sc]e", r"Artistic-\d\.\d(-Perl|-cl8)?", r"opensource\.org/licenses?/Artistic"),
    ("beerware", "beer", r"beer-?ware( licen[sc]e)?", r"Beerware", None),
    ("bittorrent", "bittorrent", r"bittorrent open source licen[sc]e", r"BitTorrent-1\.\d", None),
    ("blueoak", "oak", r"blue oak model licen[sc]e", r"BlueOak-1\.0\.0", r"blueoakcouncil\.org/license"),
    ("bsd-2-clause", "licen", r"((2|two)-clause|simplified|freebsd) (BSD )?licen[sc]e", r"BSD-2-Clause(-Patent|-Views)?", r"opensource\.org/licenses?/BSD-2-Clause"),
    ("bsd-2-clause", "bsd", r"BSD[ -]2-clause( licen[sc]e)?", None, None),
    ("bsd-3-clause", "bsd", r"(new|modified|revised|(3|three)-clause) BSD licen[sc]e|BSD[ -]3-clause( licen[sc]e)?", r"BSD-3-Clause(-Clear|-LBNL)?", r"opensource\.org/licenses?/BSD-3-Clause"),
    ("bsd-4-clause", "bsd", r"(original|(4|four)-clause) BSD licen[sc]e|BSD[ -]4-clause( licen[sc]e)?", r"BSD-4-Clause(-UC)?", None),
    ("bsd", "bsd", r"BSD(-style| style)? licen[sc]e", r"BSD", r"opensource\.org/licenses?/bsd-license"),
    ("bsl", "boost", r"boost software licen[sc]e", r"BSL-1\.0", r"boost\.org/LICENSE"),
    ("busl", "business", r"business source licen[sc]e", r"BUSL-1\.1", r"mariadb\.com/bsl11"),
    ("bzip2", "bzip2", r"bzip2( and libbzip2)? licen[sc]e", r"bzip2-1\.0\.\d", None),
    ("cal", "cryptographic", r"cryptographic autonomy licen[sc]e", r"CAL-1\.0(-Combined-Work-Exception)?", None),
    ("cc-by", "attribution", r"creative commons attribution( \d\.\d| international| generic| unported)*( public)? licen[sc]e", r"CC-BY-\d\.\d", r"creativecommons\.org/licenses/by/"),
    ("cc-by", "cc", r"\bCC[ -]BY[ -]\d\.\d", None, None),
    ("cc-by-nc", "noncommercial", r"attribution-noncommercial( \d\.\d| international| generic| unported)*( public)? licen[sc]e", r"CC-BY-NC-\d\.\d", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nc", "cc", r"\bCC[ -]BY-NC[ -]\d\.\d", None, None),
    ("cc-by-nc-nd", "noderiv", r"attribution-noncommercial-noderiv(ative)?s( \d\.\d| international| generic| unported)*( public)? licen[sc]e", r"CC-BY-NC-ND-\d\.\d", r"creativecommons\.org/licenses/by-nc-nd/"),
    ("cc-by-nc-nd", "cc", r"\bCC[ -]BY-NC-ND[ -]\d\.\d", None, None),
    ("cc-by-nc-sa", "sharealike", r"attribution-noncommercial-sharealike( \d\.\d| international| generic| unported)*( public)? licen[sc]e", r"CC-BY-NC-SA-\d\.\d", r"creativecommons\.org/licenses/by-nc-sa/"),
    ("cc-by-nc-sa", "cc", r"\bCC[ -]BY-NC-SA[ -]\d\.\d", None, None),
    ("cc-by-nd", "noderiv", r"attribution-noderiv(ative)?s( \d\.\d| international| generic| unported)*( public)? licen[sc]e", r"CC-BY-ND-\d\.\d", r"creativecommons\.org/licenses/by-nd/"),
    ("cc-by-nd", "cc", r"\bCC[ -]BY-ND[ -]\d\.\d", None, None),
    ("cc-by-sa", "sharealike", r"attribution-sharealike( \d\.\d| international| generic| unported)*( public)? licen[sc]e", r"CC-BY-SA-\d\.\d", r"creativecommons\.org/licenses/by-sa/"),
    ("cc-by-sa", "cc", r"\bCC[ -]BY-SA[ -]\d\.\d", None, None),
    ("cc0", "cc0", r"\bCC0( 1\.0)?( universal)?( licen[sc]e)?", r"CC0-1\.0", r"creativecommons\.org/publicdomain/zero"),
    ("cddl", "development", r"common development and distribution licen[sc]e", r"CDDL-1\.\d", r"opensource\.org/licenses?/CDDL"),
    ("cecill", "cecill", r"cecill(-[bc])?( free software)? licen[sc]e", r"CECILL-(\d\.\d|B|C)", r"cecill\.info"),
    ("clear-bsd", "clear", r"clear BSD licen[sc]e", None, None),
    ("cpal", "attribution", r"common public attribution licen[sc]e", r"CPAL-1\.0", None),
    ("cpl", "common", r"common public licen[sc]e", r"CPL-1\.0", None),
    ("commons-clause", "commons", r"commons clause( licen[sc]e)?( condition)?", None, r"commonsclause\.com"),
    ("curl", "curl", r"curl licen[sc]e", r"curl", None),
    ("ecl", "educational", r"educational community licen[sc]e", r"ECL-\d\.\d", None),
    ("efl", "eiffel", r"eiffel forum licen[sc]e", r"EFL-\d\.\d", None),
    ("elastic", "elastic", r"elastic licen[sc]e", r"Elastic-2\.0", r"elastic\.co/licensing/elastic-license"),
    ("epl", "eclipse", r"eclipse public licen[sc]e", r"EPL-\d\.\d", r"eclipse\.org/legal/epl"),
    ("edl", "eclipse", r"eclipse distribution licen[sc]e", None, r"eclipse\.org/org/documents/edl"),
    ("eupl", "european", r"european union public licen[sc]e", r"EUPL-1\.\d", r"joinup\.ec\.europa\.eu/.{0,60}eupl"),
    ("fair", "fair", r"fair licen[sc]e", r"Fair", None),
    ("frameworx", "frameworx", r"frameworx open licen[sc]e", r"Frameworx-1\.0", None),
    ("freetype", "freetype", r"freetype( project)? licen[sc]e", r"FTL", r"freetype\.org/license"),
    ("gfdl", "documentation", r"(GNU )?free documentation licen[sc]e", r"GFDL-1\.\d(-only|-or-later)?", r"gnu\.org/(licenses/fdl|copyleft/fdl)"),
    ("gpl", "general", r"(GNU )?general public licen[sc]e", r"GPL-\d\.\d(-only|-or-later|\+)?", r"gnu\.org/(licenses/(old-licenses/)?gpl|copyleft/gpl)"),
    ("gpl", "gpl", r"(GNU )?\bGPL( ?v\d| version \d)?( licen[sc]e)?\b", None, None),
    ("hpnd", "historical", r"historical permission notice and disclaimer", r"HPND(-sell-variant)?", None),
    ("ibm-public", "ibm", r"IBM public licen[sc]e", r"IPL-1\.0", None),
    ("icu", "icu", r"\bICU licen[sc]e", r"ICU", None),
    ("ijg", "jpeg", r"independent jpeg group licen[sc]e", r"IJG", None),
    ("imagemagick", "imagemagick", r"imagemagick licen[sc]e", r"ImageMagick", r"imagemagick\.org/script/license"),
    ("intel", "intel", r"intel open source licen[sc]e", r"Intel", None),
    ("isc", "isc", r"\bISC licen[sc]e", r"ISC", r"opensource\.org/licenses?/ISC"),
    ("jasper", "jasper", r"jasper licen[sc]e", r"JasPer-2\.0", None),
    ("json", "json", r"\bJSON licen[sc]e", r"JSON", r"json\.org/license"),
    ("lgpl", "general", r"(GNU )?(lesser|library) general public licen[sc]e", r"LGPL-\d\.\d(-only|-or-later|\+)?", r"gnu\.org/(licenses/(old-licenses/)?lgpl|copyleft/lesser)"),
    ("lgpl", "lgpl", r"(GNU )?\bLGPL( ?v\d| version \d)?( licen[sc]e)?", None, None),
    ("liliq", "québec", r"licence libre du québec", r"LiLiQ-(P|R|Rplus)-1\.1", None),
    ("llama", "llama", r"llama \d(\.\d)? community licen[sc]e", None, r"llama\.meta\.com/llama\d/license"),
    ("lpl", "lucent", r"lucent public licen[sc]e", r"LPL-1\.0\d?", None),
    ("lppl", "latex", r"latex project public licen[sc]e", r"LPPL-1\.\d[ac]?", r"latex-project\.org/lppl"),
    ("miros", "miros", r"miros licen[sc]e", r"MirOS", None),
    ("mit", "mit", r"\bMIT( software)? licen[sc]e", r"MIT", r"opensource\.org/licenses?/MIT"),
    ("mit", "expat", r"expat licen[sc]e", None, None),
    ("mit-0", "attribution", r"MIT no attribution( licen[sc]e)?", r"MIT-0", None),
    ("motosoto", "motosoto", r"motosoto( open source)? licen[sc]e", r"Motosoto", None),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", r"MPL-\d\.\d(-no-copyleft-exception)?", r"mozilla\.org/(MPL|en-US/MPL)"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", r"MS-PL", r"opensource\.org/licenses?/MS-PL"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", r"MS-RL", None),
    ("mulan", "mulan", r"mulan (permissive software|public) licen[sc]e", r"MulanPSL-\d\.\d", r"license\.coscl\.org\.cn/MulanPSL"),
    ("nasa", "nasa", r"NASA open source agreement", r"NASA-1\.3", None),
    ("ncsa", "ncsa", r"(university of illinois/)?NCSA open source licen[sc]e", r"NCSA", r"opensource\.org/licenses?/NCSA"),
    ("netcdf", "netcdf", r"netcdf licen[sc]e", r"NetCDF", None),
    ("nokia", "nokia", r"nokia open source licen[sc]e", r"Nokia", None),
    ("npl", "netscape", r"netscape public licen[sc]e", r"NPL-1\.\d", None),
    ("odbl", "database", r"open (data commons open )?database licen[sc]e", r"ODbL-1\.0", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", "commons", r"open data commons attribution licen[sc]e", r"ODC-By-1\.0", r"opendatacommons\.org/licenses/by"),
    ("ofl", "font", r"(SIL )?open font licen[sc]e", r"OFL-1\.\d(-RFN|-no-RFN)?", r"scripts\.sil\.org/OFL"),
    ("ogl-uk", "government", r"open government licen[sc]e", r"OGL-UK-\d\.\d", r"nationalarchives\.gov\.uk/doc/open-government-licence"),
    ("openssl", "openssl", r"openssl licen[sc]e", r"OpenSSL", r"openssl\.org/source/license"),
    ("osl", "software", r"open software licen[sc]e", r"OSL-\d\.\d", r"opensource\.org/licenses?/OSL"),
    ("pddl", "dedication", r"public domain dedication and licen[sc]e", r"PDDL-1\.0", r"opendatacommons\.org/licenses/pddl"),
    ("php", "php", r"\bPHP licen[sc]e", r"PHP-3\.0\d?", r"php\.net/license"),
    ("polyform", "polyform", r"polyform (noncommercial|small business|shield|strict|perimeter) licen[sc]e", r"PolyForm-(Noncommercial|Small-Business)-1\.0\.0", r"polyformproject\.org/licenses"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", r"PostgreSQL", r"postgresql\.org/about/licence"),
    ("proprietary", "reserved", r"all rights reserved", None, None),
    ("psf", "python", r"python( software foundation)? licen[sc]e", r"(PSF|Python)-2\.0(\.1)?", r"python\.org/psf/license"),
    ("public-domain", "domain", r"(in|into|to) the public domain", None, r"creativecommons\.org/publicdomain/mark"),
    ("qpl", "public", r"Q public licen[sc]e", r"QPL-1\.0", None),
    ("rail", "responsible", r"(open )?responsible ai licen[sc]e", None, r"licenses\.ai"),
    ("rpl", "reciprocal", r"reciprocal public licen[sc]e", r"RPL-1\.\d", None),
    ("ruby", "ruby", r"\bruby licen[sc]e", r"Ruby", r"ruby-lang\.org/.{0,10}about/license"),
    ("sgi-b", "sgi", r"SGI free software licen[sc]e b", r"SGI-B-\d\.\d", None),
    ("sissl", "industry", r"sun industry standards source licen[sc]e", r"SISSL(-1\.2)?", None),
    ("sleepycat", "sleepycat", r"sleepycat licen[sc]e", r"Sleepycat", None),
    ("sspl", "server", r"server side public licen[sc]e", r"SSPL-1\.0", r"mongodb\.com/licensing/server-side-public-license"),
    ("tcl", "tcl", r"tcl(/tk)? licen[sc]e", r"TCL", None),
    ("unicode", "unicode", r"unicode( terms of use| licen[sc]e( v3)?)", r"Unicode-(3\.0|DFS-201\d|TOU)", r"unicode\.org/(copyright|license)"),
    ("unlicense", "unlicense", r"(the )?unlicense\b", r"Unlicense", r"unlicense\.org"),
    ("upl", "permissive", r"universal permissive licen[sc]e", r"UPL-1\.0", r"oss\.oracle\.com/licenses/upl"),
    ("vim", "vim", r"\bvim licen[sc]e", r"Vim", None),
    ("w3c", "w3c", r"\bW3C software( notice and)? licen[sc]e", r"W3C(-19980720|-20150513)?", r"w3\.org/Consortium/Legal"),
    ("wtfpl", "what", r"do what the f.{2,4} you want to public licen[sc]e", r"WTFPL", r"wtfpl\.net"),
    ("x11", "x11", r"\bX11 licen[sc]e", r"X11", None),
    ("xfree86", "xfree86", r"xfree86 licen[sc]e", r"XFree86-1\.1", r"xfree86\.org/current/LICENSE"),
    ("zend", "zend", r"zend licen[sc]e", r"Zend-2\.0", None),
    ("zlib", "zlib", r"\bzlib(/libpng)? licen[sc]e", r"Zlib", r"zlib\.net/zlib_license"),
    ("zpl", "zope", r"zope public licen[sc]e", r"ZPL-\d\.\d", None),
]

# What may stand between two words of a notice: blanks, or line ends with the comment signs around them.
_MARGIN = r"\h\r*#/;%!|>\-"
GAP = rf"(?:[{_MARGIN}]*+\n[{_MARGIN}\n]*+|[\h\r]++)"
# A character of the same paragraph and sentence.
_INSIDE = rf"(?:[^.\n]|\n(?![{_MARGIN}]*+\n))"
# Words that say a text is put under the licence named after them.
GRANT = rf"(?:licen[sc]ed|released|distributed|published|available|provided|redistribute{GAP}it){_INSIDE}{{0,80}}?\b(?:under|of)\b{_INSIDE}{{0,40}}?"


class Rule(NamedTuple):
    """One signature: a match of ``pattern`` names ``label``; higher ``priority`` wins, ``confidence`` is the score.

    The first group of ``pattern`` is the licence's name, and ends the match.
    Every match contains ``keyword`` and ``word``, in lower case. Many rules
    share a ``word``, so one look at a text can rule them all out.
    """

    label: str
    word: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def _licence_word(name: str) -> str:
    """``licen`` if every match of the name surely has it, else an empty string."""
    while (shorter := re.sub(r"\([^()]*\)[?*]", "", name)) != name:
        name = shorter
    return "licen" if all("licen[sc]e" in part for part in name.split("|")) else ""


def _wrapped(name: str) -> str:
    """The name's pattern with every space widened to a gap."""
    return name.replace("[ -]", f"(?:-|{GAP})").replace(" ", GAP)


def signature_rules() -> list[Rule]:
    """All rules: SPDX tags first, then web addresses, grants, and bare names."""
    rules = []
    for label, keyword, name, spdx, address in LICENSES:
        if spdx:
            tag = rf"SPDX-License-Identifier:\s*\(?(?:[\w.+-]+ (?:AND|OR|WITH) \(?)*({spdx})(?![\w.-])"
            rules.append(Rule(label, "licen", "spdx-license-identifier", tag, 4, 1.0))
        if address:
            host = address.split("/")[0].replace("\\", "").lower()
            rules.append(Rule(label, "://", host, rf"(https?://(?:www\.)?{address})", 3, 0.95))
        word, name = _licence_word(name), _wrapped(name)
        rules.append(Rule(label, word, keyword, rf"{GRANT}({name})", 2, 0.9))
        rules.append(Rule(label, word, keyword, rf"(?<!\w)({name})", 1, 0.6))
    return [rule._replace(pattern=f"(?i){rule.pattern}") for rule in rules]
