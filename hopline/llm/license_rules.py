"""Signatures of licences and rights notices, in order of precedence.

A line of ``SIGNATURES`` holds a label, a strength, and a regular expression over
words in lower case, each parted from the next by one space; punctuation has
gone, so ``2.0`` is ``2 0``.  Each needs some text that all its matches hold, as
this is the rule's keyword.  Strengths:
3 for a licence with its version or its own wording, 2 for a licence by name,
1 for a notice that names none.  ``COMMONS`` has the parts of the Creative
Commons licences, whose signatures are made from them.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    strength: int
    pattern: str

    @property
    def keyword(self) -> str:
        """The longest text that every match holds."""
        fixed, before = self.pattern, None
        while fixed != before:
            before, fixed = fixed, re.sub(r"\([^()]*\)(\?|\{[^}]*\}\??)?", "\n", fixed)
        return max((part.strip() for part in re.sub(r"\[[^]]*\][+?]?|.\?", "\n", fixed).split("\n")), key=len)


#: Phrases that are counted wherever they stand, and whose labels always stay.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(ative)?s",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(ative)?s",
}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

SIGNATURES = r"""
agpl-3.0 | 3 | (gnu )?affero general public license( agpl)? (version |v )?3( 0)?
agpl-3.0 | 3 | agpl (v )?3( 0)?( only| or later)?
agpl-3.0 | 3 | (gnu )?agplv3
agpl-3.0 | 3 | all users interacting with it remotely through a computer network
agpl | 2 | (gnu )?affero general public license
agpl | 2 | (gnu )?agpl( license)?
lgpl-3.0 | 3 | (gnu )?lesser general public license( lgpl)? (version |v )?3( 0)?
lgpl-3.0 | 3 | lgpl (v )?3( 0)?( only| or later)?
lgpl-3.0 | 3 | lgplv3
lgpl-2.1 | 3 | (gnu )?lesser general public license( lgpl)? (version |v )?2 1
lgpl-2.1 | 3 | lgpl (v )?2 1( only| or later)?
lgpl-2.0 | 3 | (gnu )?library general public license (version |v )?2( 0)?
lgpl-2.0 | 3 | lgpl (v )?2 0( only| or later)?
lgpl | 2 | (gnu )?lesser general public license
lgpl | 2 | (gnu )?library general public license
lgpl | 2 | (gnu )?lgpl( license)?
gpl-3.0 | 3 | (gnu )?general public license( gpl)? (version |v )?3( 0)?
gpl-3.0 | 3 | gnu general public license as published by the free software foundation either version 3
gpl-3.0 | 3 | (gnu )?gpl (version |v )?3( 0)?( only| or later)?
gpl-3.0 | 3 | (gnu )?gplv3
gpl-3.0 | 3 | corresponding source conveyed under this section must be accompanied by the installation information
gpl-2.0 | 3 | (gnu )?general public license( gpl)? (version |v )?2( 0)?
gpl-2.0 | 3 | gnu general public license as published by the free software foundation either version 2
gpl-2.0 | 3 | (gnu )?gpl (version |v )?2( 0)?( only| or later)?
gpl-2.0 | 3 | (gnu )?gplv2
gpl-1.0 | 3 | (gnu )?general public license (version |v )?1( 0)?
gpl | 2 | (gnu )?gpl( license| licensed)?
gpl | 2 | gnu public license
gfdl-1.3 | 3 | (gnu )?free documentation license( gfdl)? version 1 3
gfdl-1.2 | 3 | (gnu )?free documentation license( gfdl)? version 1 2
gfdl | 2 | (gnu )?free documentation license
gfdl | 2 | gfdl
gfdl | 2 | with no invariant sections no front cover texts and no back cover texts
apache-2.0 | 3 | apache (software )?license (version |v )?2( 0)?
apache-2.0 | 3 | apache (license )?2 0( license)?
apache-2.0 | 3 | www apache org licenses license 2 0
apache-2.0 | 3 | distributed on an as is basis without warranties or conditions of any kind either express or implied
apache-1.1 | 3 | apache (software )?license (version )?1 1
apache-1.0 | 3 | apache (software )?license (version )?1 0
apache | 2 | apache (software )?licen[cs]ed?
apache | 2 | licensed to the apache software foundation asf under one or more contributor license agreements
mit-0 | 3 | mit no attribution( license)?
mit-0 | 3 | mit 0( license)?
mit | 3 | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 3 | the warranties of merchantability fitness for a particular purpose and noninfringement
mit | 3 | opensource org licenses mit( license)?( php)?
mit | 2 | (released |licensed |distributed |available )?under (the )?(terms of the )?mit licen[cs]e
mit | 2 | (the )?mit licen[cs]ed?
mit | 2 | expat licen[cs]e
x11 | 2 | x11 licen[cs]e
isc | 3 | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 2 | isc licen[cs]e
0bsd | 3 | bsd zero clause( license)?
0bsd | 3 | zero clause bsd( license)?
0bsd | 3 | 0bsd( license)?
bsd-1-clause | 3 | bsd 1 clause( license)?
bsd-1-clause | 3 | 1 clause bsd( license)?
bsd-2-clause | 3 | bsd (2|two) clause( license)?
bsd-2-clause | 3 | (2|two) clause bsd( license)?
bsd-2-clause | 3 | simplified bsd( license)?
bsd-2-clause | 3 | freebsd license
bsd-3-clause | 3 | bsd (3|three) clause( license)?
bsd-3-clause | 3 | (3|three) clause bsd( license)?
bsd-3-clause | 3 | (new|modified|revised) bsd license
bsd-4-clause | 3 | bsd (4|four) clause( license)?
bsd-4-clause | 3 | (4|four) clause bsd( license)?
bsd-4-clause | 3 | original bsd license
bsd-3-clause | 3 | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | 3 | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause-clear | 3 | clear bsd( license)?
bsd | 3 | redistribution and use in source and binary forms with or without modification are permitted
bsd | 2 | bsd (style )?licen[cs]ed?
mpl-2.0 | 3 | mozilla public license (version |v )?2( 0)?
mpl-2.0 | 3 | mozilla org mpl 2 0
mpl-2.0 | 3 | mpl 2 0
mpl-1.1 | 3 | mozilla public license (version |v )?1 1
mpl-1.0 | 3 | mozilla public license (version |v )?1 0
mpl | 2 | mozilla public licen[cs]e
epl-2.0 | 3 | eclipse public license (version |v )?2( 0)?
epl-1.0 | 3 | eclipse public license (version |v )?1( 0)?
epl | 2 | eclipse public licen[cs]e
edl-1.0 | 3 | eclipse distribution license (version |v )?1 0
eupl-1.2 | 3 | european union public licen[cs]e (version |v )?1 2
eupl-1.1 | 3 | european union public licen[cs]e (version |v )?1 1
eupl | 2 | european union public licen[cs]e
eupl | 2 | eupl( v?1 [0-2])?
cddl-1.1 | 3 | common development and distribution license (version |v )?1 1
cddl-1.0 | 3 | common development and distribution license (version |v )?1 0
cddl | 2 | common development and distribution licen[cs]e
cddl | 2 | cddl( 1 [01])?
cpl-1.0 | 3 | common public license (version |v )?1 0
ipl-1.0 | 3 | ibm public license (version |v )?1 0
artistic-2.0 | 3 | artistic license (version |v )?2( 0)?
artistic-1.0 | 3 | artistic license (version |v )?1( 0)?
artistic | 2 | artistic licen[cs]e
perl | 2 | under the same terms as perl itself
ruby | 2 | ruby( s)? licen[cs]e
python-2.0 | 3 | python software foundation license version 2
psf | 2 | python software foundation licen[cs]e
psf | 2 | psf licen[cs]e
php-3.01 | 3 | php license (version |v )?3 01
php | 2 | php licen[cs]e
postgresql | 2 | postgresql licen[cs]e
sleepycat | 2 | sleepycat licen[cs]e
openssl | 2 | openssl licen[cs]e
openssl | 3 | this product includes software developed by the openssl project
zlib | 3 | the origin of this software must not be misrepresented
zlib | 2 | zlib( libpng)? licen[cs]e
libpng | 2 | libpng licen[cs]e
curl | 2 | curl licen[cs]e
boost-1.0 | 3 | boost software license (version |v )?1 0
boost-1.0 | 2 | boost software licen[cs]e
boost-1.0 | 3 | boost software license bsl( 1 0)?
busl-1.1 | 3 | business source license (version |v )?1 1
busl | 2 | business source licen[cs]e
sspl-1.0 | 3 | server side public license (version |v )?1
sspl | 2 | server side public licen[cs]e
elastic-2.0 | 3 | elastic license (version |v )?2( 0)?
elastic | 2 | elastic licen[cs]e
commons-clause | 3 | commons clause( license condition)?( v1 0)?
polyform | 2 | polyform (noncommercial|small business|shield|strict|perimeter|free trial) license( 1 0 0)?
prosperity | 2 | prosperity public licen[cs]e
parity | 2 | parity public licen[cs]e
hippocratic | 2 | hippocratic licen[cs]e
wtfpl | 3 | do what the fuck you want to public licen[cs]e
wtfpl | 2 | wtfpl
beerware | 2 | (the )?beerware licen[cs]e
beerware | 2 | beer ware licen[cs]e
json | 3 | the software shall be used for good not evil
unlicense | 3 | this is free and unencumbered software released into the public domain
unlicense | 2 | (the )?unlicense
cc0-1.0 | 3 | cc0 1 0( universal)?
cc0-1.0 | 3 | creativecommons org publicdomain zero 1 0
cc0 | 2 | (creative commons )?(zero )?cc0( license| waiver)?
cc0 | 2 | creative commons (zero|public domain dedication)
cc-pdm-1.0 | 3 | creativecommons org publicdomain mark 1 0
pddl-1.0 | 3 | (open data commons )?public domain dedication and license
odbl-1.0 | 3 | (open data commons )?open database license( odbl)?( v?1 0)?
odbl-1.0 | 2 | odbl( 1 0)?
odc-by-1.0 | 3 | open data commons attribution licen[cs]e
ogl-uk-3.0 | 3 | open government licen[cs]e v?(ersion )?3 0
ogl-uk | 2 | open government licen[cs]e
etalab-2.0 | 3 | licence ouverte etalab( 2 0)?
etalab-2.0 | 3 | open licence etalab( 2 0)?
etalab-2.0 | 2 | licence ouverte( version 2 0)?
dl-de-by-2.0 | 3 | datenlizenz deutschland namensnennung (version )?2 0
dl-de-zero-2.0 | 3 | datenlizenz deutschland zero (version )?2 0
cdla-permissive | 3 | community data license agreement permissive( version [12] 0)?
cdla-sharing | 3 | community data license agreement sharing( version 1 0)?
ofl-1.1 | 3 | (sil )?open font license (version )?1 1
ofl-1.1 | 3 | sil ofl( 1 1)?
ofl-1.1 | 2 | (sil )?open font licen[cs]e
ncsa | 2 | university of illinois( ncsa)? open source licen[cs]e
ms-pl | 2 | microsoft public licen[cs]e( ms pl)?
ms-rl | 2 | microsoft reciprocal licen[cs]e( ms rl)?
afl-3.0 | 3 | academic free license (version |v )?3( 0)?
afl | 2 | academic free licen[cs]e
ecl-2.0 | 3 | educational community license (version |v )?2( 0)?
osl-3.0 | 3 | open software license (version |v )?3( 0)?
upl-1.0 | 3 | universal permissive license( upl)?( (version |v )?1 0)?
cecill-2.1 | 3 | (licence )?cecill (version |v )?2 1
cecill-b | 3 | (licence )?cecill b
cecill-c | 3 | (licence )?cecill c
cecill | 2 | (licence )?cecill
mulan-2.0 | 3 | mulan (psl|permissive software license) v?(ersion )?2
naist | 2 | naist licen[cs]e
vim | 2 | vim licen[cs]e
tex-lppl | 2 | latex project public licen[cs]e( version 1 3c?)?
w3c | 2 | w3c software( notice and)? licen[cs]e
unicode-dfs | 2 | unicode (data files and software )?licen[cs]e
icu | 2 | icu licen[cs]e
bigscience-openrail | 2 | ((bigscience|bigcode|creativeml) )?openrail( m)?( license)?
bigscience-openrail | 2 | creativeml open rail( m)?( license)?
llama | 2 | llama [1-4]( [0-9])? community licen[cs]e( agreement)?
gemma | 2 | gemma terms of use
public-domain | 2 | (released |dedicated |placed )?(in|into|to) the public domain
public-domain | 2 | gemeinfrei(es|e|er)?( werk)?
public-domain | 2 | (dans le |du )domaine public
public-domain | 2 | (en el|de) dominio p(ú|u)blico
reserved | 3 | copyright (c |© )?([^ ]+ ){1,8}?all rights reserved
reserved | 2 | alle rechte vorbehalten
reserved | 2 | tous droits r(é|e)serv(é|e)s
reserved | 2 | todos los derechos reservados
reserved | 2 | tutti i diritti riservati
reserved | 2 | todos os direitos reservados
reserved | 2 | alle rechten voorbehouden
some-rights-reserved | 1 | some rights reserved
no-redistribution | 2 | no part of this (publication|book|work|document|site) may be reproduced
no-redistribution | 2 | may not be (published broadcast rewritten or |copied or )?redistributed
no-redistribution | 2 | (unauthori[sz]ed )?reproduction in whole or in part is (strictly )?prohibited
no-redistribution | 2 | unauthori[sz]ed reproduction is (strictly )?prohibited
non-commercial | 1 | non ?commercial use only
proprietary | 2 | proprietary and confidential
proprietary | 2 | confidential and proprietary
proprietary | 2 | proprietary (software |commercial )?licen[cs]e
proprietary | 2 | property of [^ ]+( [^ ]+)? and its licensors
eula | 2 | end user licen[cs]e agreement( eula)?
free-art-1.3 | 2 | free art license( 1 3)?
free-art-1.3 | 2 | licence art libre( 1 3)?
copyleft | 1 | copyleft
spdx | 1 | spdx license identifier
copyright | 1 | copyright (c |© )?(19|20)[0-9][0-9]
copyright | 1 | copyrighted (material|work|content)
licensed | 1 | (licensed|released|distributed|available) under the terms of
licensed | 1 | see the (accompanying )?license file
licensed | 1 | (lizenziert|ver(ö|o)ffentlicht) unter (der|einer) lizenz
licensed | 1 | (publi|distribu)(é|e) sous licence
licensed | 1 | (publicado|distribuido) bajo (la )?licencia
"""


def _commons() -> list[Rule]:
    rules = []
    for code, name in COMMONS.items():
        short = code.replace("-", " ")
        for version in COMMONS_VERSIONS:
            number = version.replace(".", " ")
            rules.append(Rule(f"cc-{code}-{version}", 3, f"cc {short} {number}( international| unported)?"))
            rules.append(Rule(f"cc-{code}-{version}", 3, f"creativecommons org licenses {short} {number}"))
            rules.append(Rule(f"cc-{code}-{version}", 3, f"creative commons {name} {number}( international| unported)?( license)?"))
        rules.append(Rule(f"cc-{code}", 2, f"cc {short}"))
        rules.append(Rule(f"cc-{code}", 2, f"creative commons {name}"))
    return [*rules, Rule("cc", 2, "creative commons( license)?")]


def _written() -> list[Rule]:
    parts = [[part.strip() for part in line.split(" | ")] for line in SIGNATURES.strip().splitlines()]
    return [Rule(label, int(strength), pattern) for label, strength, pattern in parts]


#: All signatures; of two with the same match and strength, the first counts.
RULES: tuple[Rule, ...] = (*_written(), *_commons())
