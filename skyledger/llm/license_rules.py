"""Signatures of licenses and rights statements. Earlier rules win ties.

A pattern is a regular expression over normalized text: lowercase words without punctuation, separated by single
spaces. It matches whole words only; ``_`` matches any single word and ``#`` matches a year. Every match contains
one of its signature's keywords, so the keywords serve as a prefilter for running the pattern.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A detection rule. ``priority`` (1-100) is the confidence in ``label``. A null label marks a negation."""

    label: str | None
    priority: int
    keywords: str
    pattern: str


# Priorities by match type: a negated license statement, a machine-readable tag or URL, text from the license
# itself, a license grant notice, the full license name, and a bare abbreviation.
DENIAL = 100
TAG = 95
WORDING = 90
NOTICE = 80
NAME = 60
MENTION = 30

MIT_NOTICE = Signature("mit", NOTICE, "mit", "under the mit license")
APACHE_NOTICE = Signature("apache-2", NOTICE, "apache", "apache license version 2")
NON_COMMERCIAL_NAME = Signature("cc-by-nc", NAME, "nc", "cc by nc")

_GPL = "(gnu )?general public licen[cs]e"
_LGPL = "(gnu )?(lesser|library) general public licen[cs]e"
_FSF = "as published by the free software foundation (either )?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"

_RULES_BY_LABEL = {
    None: [
        (
            DENIAL,
            "licensed licenced",
            "(not|never|no longer) licen[cs]ed under (the |an? )?_( _)?",
        ),
        (
            DENIAL,
            "released distributed",
            "(not|never|no longer) (released|distributed) under (the |an? )?_( _)?",
        ),
        (DENIAL, "domain", "(not|no longer) in the public domain"),
        (DENIAL, "covered", "not covered by (the |an? )?_ licen[cs]e"),
    ],
    "mit": [
        MIT_NOTICE[1:],
        (TAG, "spdx", "spdx license identifier mit"),
        (TAG, "opensource", "opensource org licenses? mit( license)?"),
        (
            WORDING,
            "hereby",
            "permission is hereby granted free of charge to any person obtaining a copy",
        ),
        (
            WORDING,
            "substantial",
            "shall be included in all copies or substantial portions of the software",
        ),
        (NOTICE, "terms", "under the terms of the (mit|expat) licen[cs]e"),
        (
            NOTICE,
            "licensed licenced released",
            "(licen[cs]ed|released) under (the )?mit",
        ),
        (NOTICE, "governed", "governed by an? mit style licen[cs]e"),
        (NOTICE, "lizenz", "unter der mit lizenz"),
        (NOTICE, "licence licencia", "(sous (la )?licence|bajo (la )?licencia) mit"),
        (NAME, "license licence licensed licenced", "(mit|expat) licen[cs]ed?"),
    ],
    "mit-0": [
        (TAG, "spdx", "spdx license identifier mit 0"),
        (NAME, "attribution", "mit no attribution( licen[cs]e)?"),
    ],
    "x11": [
        (
            WORDING,
            "consortium",
            "the name of the x consortium shall not be used in advertising",
        ),
        (NAME, "x11", "(mit )?x11 licen[cs]e"),
    ],
    "apache-2": [
        APACHE_NOTICE[1:],
        (TAG, "spdx", "spdx license identifier apache 2 0"),
        (TAG, "apache", "apache org licenses license 2 0"),
        (
            WORDING,
            "asf",
            "licensed to the apache software foundation asf under one or more contributor",
        ),
        (
            WORDING,
            "reproduction",
            "terms and conditions for use reproduction and distribution",
        ),
        (
            NOTICE,
            "apache",
            "under (the )?apache (software )?(licen[cs]e )?(version |v ?)?2( 0)?( licen[cs]e)?",
        ),
        (
            NAME,
            "apache",
            "apache (software )?(licen[cs]e|lizenz) (version |v ?)?2( 0)?",
        ),
        (NAME, "apache", "apache v?2( 0)? licen[cs]ed?"),
        (NAME, "apache", "licen(ce|cia|se) apache (version |versión |v)?2( 0)?"),
        (MENTION, "asl", "asl v?2 0"),
    ],
    "apache-1.1": [
        (TAG, "spdx", "spdx license identifier apache 1 1"),
        (NAME, "apache", "apache (software )?licen[cs]e (version |v)?1 1"),
    ],
    "apache": [(MENTION, "apache", "apache (software |style )?licen[cs]ed?")],
    "bsd-2-clause": [
        (TAG, "spdx", "spdx license identifier bsd 2 clause"),
        (TAG, "opensource", "opensource org licenses? bsd 2 clause"),
        (NAME, "bsd", "(bsd (2|two) clause|(2|two) clause bsd)( licen[cs]e)?"),
        (NAME, "bsd freebsd", "(simplified bsd|freebsd) licen[cs]e"),
    ],
    "bsd-3-clause": [
        (TAG, "spdx", "spdx license identifier bsd 3 clause"),
        (TAG, "opensource", "opensource org licenses? bsd 3 clause"),
        (
            WORDING,
            "endorse",
            "neither the name of (_ ){1,8}nor the names of its contributors may be used to endorse",
        ),
        (NAME, "bsd", "(bsd (3|three) clause|(3|three) clause bsd)( licen[cs]e)?"),
        (NAME, "bsd", "(new|modified|revised) bsd licen[cs]e"),
    ],
    "bsd-4-clause": [
        (TAG, "spdx", "spdx license identifier bsd 4 clause"),
        (
            WORDING,
            "advertising",
            "all advertising materials mentioning features or use of this software must display",
        ),
        (
            NAME,
            "bsd",
            "(bsd (4|four) clause|(4|four) clause bsd|original bsd licen[cs]e)",
        ),
    ],
    "0bsd": [
        (TAG, "spdx", "spdx license identifier 0bsd"),
        (NAME, "bsd 0bsd", "(bsd zero clause|zero clause bsd|0bsd)( licen[cs]e)?"),
    ],
    "bsd": [
        (
            WORDING,
            "redistribution",
            "redistribution and use in source and binary forms with or without modification",
        ),
        (
            WORDING,
            "redistributions",
            "redistributions of source code must retain the above copyright notice",
        ),
        (NOTICE, "governed", "governed by a bsd style licen[cs]e"),
        (MENTION, "bsd", "bsd (style |like )?licen[cs]ed?"),
    ],
    "isc": [
        (TAG, "spdx", "spdx license identifier isc"),
        (
            WORDING,
            "hereby",
            "distribute this software for any purpose with or without fee is hereby granted provided",
        ),
        (NAME, "isc", "isc licen[cs]ed?"),
    ],
    "zlib": [
        (TAG, "spdx", "spdx license identifier zlib"),
        (
            WORDING,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (NAME, "zlib", "zlib (libpng )?licen[cs]e"),
    ],
    "boost-1": [
        (TAG, "spdx", "spdx license identifier bsl 1 0"),
        (TAG, "boost", "boost org license 1 0"),
        (NAME, "boost", "boost software licen[cs]e( version 1 0)?"),
    ],
    "python-2": [
        (TAG, "spdx", "spdx license identifier (python|psf) 2 0"),
        (
            NAME,
            "python psf",
            "(python software foundation|psf) licen[cs]e( agreement)?",
        ),
    ],
    "php": [
        (WORDING, "php", "subject to version 3 0?[01] of the php license"),
        (NAME, "php", "php licen[cs]e"),
    ],
    "ruby": [
        (NAME, "ruby", "ruby( s)? licen[cs]e"),
        (NOTICE, "ruby", "under the same terms as ruby"),
    ],
    "postgresql": [
        (TAG, "spdx", "spdx license identifier postgresql"),
        (NAME, "postgresql", "postgresql licen[cs]e"),
    ],
    "openssl": [
        (WORDING, "openssl", "includes software developed by the openssl project"),
        (NAME, "openssl ssleay", "(openssl|ssleay) licen[cs]e"),
    ],
    "ncsa": [
        (NAME, "ncsa", "(university of illinois )?ncsa (open source )?licen[cs]e")
    ],
    "unicode": [(NAME, "unicode", "unicode (inc )?licen[cs]e( agreement| v3)?")],
    "w3c": [
        (
            NAME,
            "w3c",
            "w3c (software|document|software and document) (notice and )?licen[cs]e",
        )
    ],
    "afl": [
        (TAG, "spdx", "spdx license identifier afl [123] [012]"),
        (NAME, "academic", "academic free licen[cs]e"),
    ],
    "upl-1": [(NAME, "permissive", "universal permissive licen[cs]e")],
    "ecl-2": [(NAME, "educational", "educational community licen[cs]e")],
    "blue-oak-1": [(NAME, "oak", "blue oak model licen[cs]e")],
    "mulan-psl": [(NAME, "mulan", "mulan (psl|permissive software licen[cs]e)")],
    "ms-pl": [
        (TAG, "spdx", "spdx license identifier ms pl"),
        (NAME, "microsoft", "microsoft public licen[cs]e"),
    ],
    "ms-rl": [(NAME, "reciprocal", "microsoft reciprocal licen[cs]e")],
    "artistic-2": [
        (TAG, "spdx", "spdx license identifier artistic 2 0"),
        (NAME, "artistic", "artistic licen[cs]e (version |v)?2( 0)?"),
    ],
    "artistic": [
        (NOTICE, "perl", "under the same terms as perl( 5)?( itself)?"),
        (MENTION, "artistic", "(perl|under the) artistic licen[cs]e"),
    ],
    "agpl-3": [
        (TAG, "spdx", "spdx license identifier agpl 3 0( only| or later)?"),
        (TAG, "gnu", "gnu org licenses agpl( 3 0)?"),
        (
            WORDING,
            "interaction",
            "remote network interaction use with the gnu general public license",
        ),
        (NOTICE, "affero", f"(gnu )?affero {_GPL}( ({_FSF})?(version |v ?)3( 0)?)?"),
        (NAME, "agpl agplv3 agpl3", "(gnu )?agpl( version | ?v?)3( 0)?"),
        (MENTION, "agpl affero", "(agpl|affero gpl( ?v?3)?)"),
    ],
    "lgpl-3": [
        (TAG, "spdx", "spdx license identifier lgpl 3 0( only| or later)?"),
        (TAG, "gnu", "gnu org licenses lgpl 3 0"),
        (NOTICE, "lesser library", f"{_LGPL} ({_FSF})?(version |v ?)3( 0)?"),
        (NAME, "lgpl lgplv3 lgpl3", "(gnu )?lgpl( version | ?v?)3( 0)?"),
    ],
    "lgpl-2.1": [
        (TAG, "spdx", "spdx license identifier lgpl 2 1( only| or later)?"),
        (TAG, "gnu", "gnu org licenses (old licenses )?lgpl 2 1"),
        (NOTICE, "lesser library", f"{_LGPL} ({_FSF})?(version |v ?)2 1"),
        (NAME, "lgpl lgplv2 lgpl2", "(gnu )?lgpl( version | ?v?)2 1"),
    ],
    "lgpl-2": [
        (TAG, "spdx", "spdx license identifier lgpl 2 0( only| or later)?"),
        (NOTICE, "lesser library", f"{_LGPL} ({_FSF})?(version |v ?)2( 0)?"),
        (NAME, "lgpl lgplv2 lgpl2", "(gnu )?lgpl( version | ?v?)2( 0)?"),
    ],
    "lgpl": [
        (NAME, "lesser library", _LGPL),
        (MENTION, "lgpl lesser", "(gnu )?(lgpl|lesser gpl)"),
    ],
    "gpl-3": [
        (TAG, "spdx", "spdx license identifier gpl 3 0( only| or later)?"),
        (TAG, "gnu", "gnu org licenses gpl 3 0"),
        (
            WORDING,
            "copyleft",
            f"{_GPL} is a free copyleft license for software and other kinds of works",
        ),
        (NOTICE, "license licence", f"{_GPL} ({_FSF}|gpl )?(version |v ?)3( 0)?"),
        (NAME, "gpl gplv3 gpl3", "(gnu )?gpl( version | ?v?)3( 0)?"),
    ],
    "gpl-2": [
        (TAG, "spdx", "spdx license identifier gpl 2 0( only| or later)?"),
        (TAG, "gnu", "gnu org licenses (old licenses )?gpl 2 0"),
        (NOTICE, "license licence", f"{_GPL} ({_FSF}|gpl )?(version |v ?)2( 0)?"),
        (NOTICE, "license licence", f"version 2 of the {_GPL}"),
        (NAME, "gpl gplv2 gpl2", "(gnu )?gpl( version | ?v?)2( 0)?"),
    ],
    "gpl": [
        (NAME, "license licence", _GPL),
        (NAME, "publique", "licence publique générale( gnu)?"),
        (NAME, "licencia", "licencia pública general( de)? gnu"),
        (MENTION, "gpl", "(gnu gpl|gpl licen[cs]ed?|under the gpl)"),
    ],
    "classpath-exception": [(NAME, "classpath", "classpath exception")],
    "gcc-exception": [(NAME, "gcc", "gcc runtime library exception")],
    "llvm-exception": [(NAME, "llvm", "with (the )?llvm exceptions?")],
    "gfdl": [
        (TAG, "gnu", "gnu org (licenses|copyleft) fdl"),
        (WORDING, "invariant", "with no invariant sections no front cover texts"),
        (NAME, "documentation", "gnu free documentation licen[cs]e"),
        (NAME, "dokumentation", "gnu lizenz für freie dokumentation"),
        (MENTION, "gfdl", "gfdl"),
    ],
    "mpl-2": [
        (TAG, "spdx", "spdx license identifier mpl 2 0"),
        (TAG, "mozilla", "mozilla org (en us )?mpl 2 0"),
        (NOTICE, "mozilla", "mozilla public licen[cs]e (version |v ?)?2( 0)?"),
        (NAME, "mpl", "mpl v?2 0"),
    ],
    "mpl-1.1": [
        (TAG, "spdx", "spdx license identifier mpl 1 1"),
        (NOTICE, "mozilla", "mozilla public licen[cs]e (version |v ?)?1 1"),
        (NAME, "mpl", "mpl v?1 1"),
    ],
    "mpl": [(NAME, "mozilla", "mozilla public licen[cs]e")],
    "epl-2": [
        (TAG, "spdx", "spdx license identifier epl 2 0"),
        (TAG, "eclipse", "eclipse org legal epl (2 0|v20)"),
        (NOTICE, "eclipse", "eclipse public licen[cs]e (version |v ?)?2( 0)?"),
    ],
    "epl-1": [
        (TAG, "spdx", "spdx license identifier epl 1 0"),
        (TAG, "eclipse", "eclipse org legal epl v10"),
        (NOTICE, "eclipse", "eclipse public licen[cs]e (version |v ?)?1( 0)?"),
    ],
    "epl": [(NAME, "eclipse", "eclipse public licen[cs]e")],
    "cddl": [
        (TAG, "spdx", "spdx license identifier cddl 1 [01]"),
        (NAME, "license licence", "common development and distribution licen[cs]e"),
        (MENTION, "cddl", "cddl (header start|licen[cs]e|1 [01])"),
    ],
    "cpl-1": [(NAME, "license licence", "common public licen[cs]e")],
    "eupl": [
        (TAG, "spdx", "spdx license identifier eupl 1 [012]"),
        (NOTICE, "eupl", "under the eupl"),
        (NAME, "license licence", "european union public licen[cs]e"),
    ],
    "osl": [
        (TAG, "spdx", "spdx license identifier osl [123] [01]"),
        (NAME, "license", "open software license"),
    ],
    "cecill": [(NAME, "cecill", "(cecill( [bc])? licen[cs]e|licence cecill( [bc])?)")],
    "lppl": [
        (NAME, "latex", "latex project public licen[cs]e"),
        (MENTION, "lppl", "lppl"),
    ],
    "ofl": [
        (TAG, "sil", "scripts sil org ofl"),
        (WORDING, "font", "with reserved font names?"),
        (NAME, "font", "(sil )?open font licen[cs]e"),
    ],
    "cc-by-nc-nd": [
        (TAG, "creativecommons", "creativecommons org licenses by nc nd"),
        (TAG, "spdx", "spdx license identifier cc by nc nd"),
        (NOTICE, "attribution", f"(creative commons )?attribution {_NC} {_ND}"),
        (
            NOTICE,
            "namensnennung",
            "(creative commons )?namensnennung nicht ?kommerziell keine ?bearbeitung(en)?",
        ),
        (
            NOTICE,
            "commerciale",
            "(creative commons )?attribution pas d utilisation commerciale pas de modification",
        ),
        (NAME, "nc", "(cc|creative commons) by nc nd"),
    ],
    "cc-by-nc-sa": [
        (TAG, "creativecommons", "creativecommons org licenses by nc sa"),
        (TAG, "spdx", "spdx license identifier cc by nc sa"),
        (NOTICE, "attribution", f"(creative commons )?attribution {_NC} {_SA}"),
        (
            NOTICE,
            "namensnennung",
            "(creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen",
        ),
        (
            NOTICE,
            "atribución",
            "(creative commons )?atribución no ?comercial compartir ?igual",
        ),
        (NAME, "nc", "(cc|creative commons) by nc sa"),
    ],
    "cc-by-nc": [
        NON_COMMERCIAL_NAME[1:],
        (TAG, "creativecommons", "creativecommons org licenses by nc"),
        (TAG, "spdx", "spdx license identifier cc by nc"),
        (NOTICE, "attribution", f"(creative commons )?attribution {_NC}"),
        (
            NOTICE,
            "namensnennung",
            "(creative commons )?namensnennung nicht ?kommerziell",
        ),
        (
            NOTICE,
            "commerciale",
            "(creative commons )?attribution pas d utilisation commerciale",
        ),
        (NOTICE, "atribución", "(creative commons )?atribución no ?comercial"),
        (NAME, "commons", "creative commons by nc"),
    ],
    "cc-by-nd": [
        (TAG, "creativecommons", "creativecommons org licenses by nd"),
        (TAG, "spdx", "spdx license identifier cc by nd"),
        (NOTICE, "attribution", f"(creative commons )?attribution {_ND}"),
        (NAME, "cc commons", "(cc|creative commons) by nd"),
    ],
    "cc-by-sa": [
        (TAG, "creativecommons", "creativecommons org licenses by sa"),
        (TAG, "spdx", "spdx license identifier cc by sa"),
        (NOTICE, "attribution", f"(creative commons )?attribution {_SA}"),
        (
            NOTICE,
            "namensnennung",
            "(creative commons )?namensnennung weitergabe unter gleichen bedingungen",
        ),
        (
            NOTICE,
            "attribution",
            "(creative commons )?attribution partage dans les mêmes conditions",
        ),
        (NOTICE, "atribución", "(creative commons )?atribución compartir ?igual"),
        (NAME, "cc commons", "(cc|creative commons) by sa"),
    ],
    "cc-by": [
        (TAG, "creativecommons", "creativecommons org licenses by"),
        (TAG, "spdx", "spdx license identifier cc by"),
        (NAME, "commons", f"{_CC}( [1-4] [05])?"),
        (
            NAME,
            "commons",
            "creative commons (namensnennung|atribución|reconocimiento|paternité)",
        ),
        (NAME, "cc", "cc by ([1-4] [05]|licen[cs]ed?)"),
        (MENTION, "cc", "under (an? |the )?cc by"),
    ],
    "cc0": [
        (TAG, "creativecommons", "creativecommons org publicdomain zero"),
        (TAG, "spdx", "spdx license identifier cc0 1 0"),
        (
            WORDING,
            "waived",
            "has waived all copyright and related or neighbou?ring rights",
        ),
        (
            NAME,
            "cc0 commons",
            "(cc0|creative commons (cc0|zero))( 1 0)?( universal)?( public domain dedication)?",
        ),
    ],
    "creative-commons": [
        (MENTION, "commons", "creative commons (licen[cs]ed?|lizenz)"),
        (MENTION, "commons", "licenc(e|ia) creative commons"),
    ],
    "odbl": [
        (TAG, "opendatacommons", "opendatacommons org licenses odbl"),
        (NAME, "database odbl", "(open database licen[cs]e|odbl)"),
    ],
    "odc-by": [
        (TAG, "opendatacommons", "opendatacommons org licenses by"),
        (NAME, "commons odc", "(open data commons attribution licen[cs]e|odc by)"),
    ],
    "pddl": [(NAME, "dedication", "public domain dedication and licen[cs]e")],
    "cdla": [
        (
            NAME,
            "cdla license",
            "(community data license agreement|cdla (permissive|sharing))",
        )
    ],
    "ogl": [
        (
            TAG,
            "nationalarchives",
            "nationalarchives gov uk doc open government licence",
        ),
        (NAME, "license licence", "open government licen[cs]e"),
    ],
    "etalab": [(NAME, "ouverte", "licence ouverte( open licence)?( etalab)?")],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "unlicense": [
        (TAG, "unlicense", "(spdx license identifier unlicense|unlicense org)"),
        (
            WORDING,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
        (NAME, "unlicense", "the unlicense"),
    ],
    "wtfpl": [(NAME, "wtfpl", "wtfpl")],
    "beerware": [
        (WORDING, "beer", "you can buy me a beer in return"),
        (NAME, "beer beerware", "beer ?ware licen[cs]e"),
    ],
    "public-domain": [
        (TAG, "creativecommons", "creativecommons org publicdomain mark"),
        (WORDING, "disclaims", "the author disclaims copyright to this source code"),
        (
            NOTICE,
            "domain",
            "(released|placed|dedicated|donated) (in|into|to) the public domain",
        ),
        (
            NOTICE,
            "domain",
            "this (work|file|code|text|image|software) is in the public domain",
        ),
        (NOTICE, "gemeinfrei", "(ist|sind) gemeinfrei"),
        (
            NOTICE,
            "domaine dominio",
            "(est dans le domaine public|(es de|está en el) dominio público)",
        ),
    ],
    "sspl": [
        (TAG, "spdx", "spdx license identifier sspl 1 0"),
        (NAME, "license", "server side public license"),
    ],
    "busl": [
        (TAG, "spdx", "spdx license identifier busl 1 1"),
        (NAME, "license", "business source license"),
    ],
    "elastic": [
        (TAG, "spdx", "spdx license identifier elastic 2 0"),
        (NAME, "elastic", "elastic licen[cs]e"),
    ],
    "commons-clause": [(NAME, "commons", "commons clause( license condition)?")],
    "polyform": [
        (
            NAME,
            "polyform",
            "polyform (noncommercial|strict|shield|perimeter|small business|free trial)",
        )
    ],
    "json": [(WORDING, "evil", "the software shall be used for good not evil")],
    "hippocratic": [(NAME, "hippocratic", "hippocratic licen[cs]e")],
    "openrail": [(NAME, "openrail rail", "open ?rail( m)? licen[cs]e")],
    "non-commercial": [
        (
            NOTICE,
            "commercial noncommercial",
            f"for (personal (and |or )?)?{_NC} (use|purposes) only",
        ),
        (
            NOTICE,
            "commercial",
            "(not for commercial use|commercial use is (strictly )?(prohibited|forbidden))",
        ),
        (NOTICE, "purposes", "for (academic|research|educational) purposes only"),
    ],
    "no-machine-learning": [
        (
            NOTICE,
            "train training",
            "may not be used (to train|for training) (ai|machine learning|language models)",
        ),
        (
            NOTICE,
            "mining",
            "text and data mining (is |are |rights are )?(prohibited|reserved|not permitted)",
        ),
        (TAG, "noai", "robots content noai"),
    ],
    "proprietary": [
        (
            NOTICE,
            "proprietary",
            "(proprietary and confidential|confidential and proprietary)",
        ),
        (
            NOTICE,
            "prohibited",
            "unauthori[sz]ed (copying|reproduction|distribution) (_ ){0,10}prohibited",
        ),
        (NOTICE, "reproduced", "no part of this _ may be reproduced"),
        (
            NOTICE,
            "permission",
            "may not be (copied|reproduced|redistributed) (_ ){0,8}without (_ ){0,4}permission",
        ),
        (NAME, "agreement", "end user licen[cs]e agreement"),
    ],
    "all-rights-reserved": [
        (NAME, "reserved", "(copyright (c |© )?# (_ ){0,8})?all rights reserved"),
        (NAME, "vorbehalten", "alle rechte vorbehalten"),
        (NAME, "réservés", "tous droits réservés"),
        (NAME, "reservados", "todos (los derechos|os direitos) reservados"),
        (NAME, "riservati", "tutti i diritti (sono )?riservati"),
        (NAME, "voorbehouden", "alle rechten voorbehouden"),
    ],
    "copyright": [(MENTION, "copyright", "copyright (c |© )?#"), (MENTION, "©", "© #")],
}

SIGNATURES = tuple(
    Signature(label, *rule)
    for label, rules in _RULES_BY_LABEL.items()
    for rule in rules
)
