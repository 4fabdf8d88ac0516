"""Signature rules for licenses, one to a line: label, kind, keyword, pattern.

Patterns match lower-case words with one blank between them, so "GPL-2.0"
reads "gpl 2 0".  The keyword is a part of every match.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

#: Phrases that always give their label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Kinds from the highest down, with the confidence of a detection.
KINDS = {"text": 1.0, "tag": 0.98, "name": 0.9, "url": 0.85, "clue": 0.5}


class Rule(NamedTuple):
    label: str
    kind: int
    keyword: str
    pattern: str


RULES = """
mit text | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit text | the above copyright notice and this permission notice | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit tag | identifier mit | spdx license identifier mit
mit name | mit licen | (the )?mit licen[cs]ed?( terms)?
mit name | expat licen | (the )?expat licen[cs]e
mit url | licenses mit | opensource org licenses mit( license)?( php| html)?
mit-0 tag | identifier mit 0 | spdx license identifier mit 0
mit-0 name | mit no attribution | mit no attribution( licen[cs]e)?
apache-2.0 text | licensed under the apache | licensed under the apache license version 2( 0)? the license you may not use this file except in compliance
apache-2.0 text | unless required by applicable law | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0 tag | identifier apache 2 | spdx license identifier apache 2 0
apache-2.0 name | apache | apache (software )?licen[cs]e( v| version)? ?2( 0)?
apache-2.0 name | apache 2 | apache 2 0( licen[cs]e[ds]?)?
apache-2.0 name | asl 2 | asl 2 0
apache-2.0 url | licenses license 2 0 | apache org licenses license 2 0( txt| html)?
apache-1.1 tag | identifier apache 1 1 | spdx license identifier apache 1 1
apache-1.1 name | apache | apache software licen[cs]e( version)? 1 1
apache-1.1 url | licenses license 1 1 | apache org licenses license 1 1
apache-1.0 tag | identifier apache 1 0 | spdx license identifier apache 1 0
apache-1.0 name | apache | apache (software )?licen[cs]e( version)? 1 0
gpl-1.0 tag | identifier gpl 1 0 | spdx license identifier gpl 1 0( only| or later)?
gpl-1.0 name | general public licen | gnu general public licen[cs]e( v| version)? ?1( 0)?
gpl-2.0 text | the gnu general public license as published | under the terms of the gnu general public license as published by the free software foundation either version 2
gpl-2.0 text | the gnu general public license version 2 | under the terms (and conditions )?of the gnu general public license version 2
gpl-2.0 tag | identifier gpl 2 0 | spdx license identifier gpl 2 0( only| or later)?
gpl-2.0 name | general public licen | gnu general public licen[cs]e( gpl)?( v| version)? ?2( 0)?
gpl-2.0 name | gpl | (gnu )?gpl ?v?( version)? ?2( 0)?( or later| only)?
gpl-2.0 url | licenses gpl 2 | (gnu|opensource) org licenses (old licenses )?gpl 2 0( txt| html)?
gpl-3.0 text | the gnu general public license as published | under the terms of the gnu general public license as published by the free software foundation either version 3
gpl-3.0 text | the gnu general public license version 3 | under (the terms of )?the gnu general public license version 3
gpl-3.0 tag | identifier gpl 3 0 | spdx license identifier gpl 3 0( only| or later)?
gpl-3.0 name | general public licen | gnu general public licen[cs]e( gpl)?( v| version)? ?3( 0)?
gpl-3.0 name | gpl | (gnu )?gpl ?v?( version)? ?3( 0)?( or later| only)?
gpl-3.0 url | licenses gpl 3 | (gnu|opensource) org licenses gpl 3 0( txt| html)?
gpl clue | general public licen | (gnu )?general public licen[cs]e
gpl clue | gnu gpl | (the )?gnu gpl
gpl url | gnu org | gnu org (licenses|copyleft) gpl( txt| html)?
lgpl-2.0 tag | identifier lgpl 2 0 | spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.0 name | library general public licen | gnu library general public licen[cs]e( version 2( 0)?)?
lgpl-2.1 text | the gnu lesser general public license as published | under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-2.1 tag | identifier lgpl 2 1 | spdx license identifier lgpl 2 1( only| or later)?
lgpl-2.1 name | lesser general public licen | gnu lesser general public licen[cs]e( lgpl)?( v| version)? ?2 1
lgpl-2.1 name | lgpl | (gnu )?lgpl ?v?( version)? ?2 1
lgpl-2.1 url | licenses lgpl 2 1 | (gnu|opensource) org licenses (old licenses )?lgpl 2 1
lgpl-3.0 text | the gnu lesser general public license as published | under the terms of the gnu lesser general public license as published by the free software foundation either version 3
lgpl-3.0 tag | identifier lgpl 3 0 | spdx license identifier lgpl 3 0( only| or later)?
lgpl-3.0 name | lesser general public licen | gnu lesser general public licen[cs]e( lgpl)?( v| version)? ?3( 0)?
lgpl-3.0 name | lgpl | (gnu )?lgpl ?v?( version)? ?3( 0)?
lgpl-3.0 url | licenses lgpl 3 | (gnu|opensource) org licenses lgpl 3 0
lgpl clue | lesser general public licen | (gnu )?lesser general public licen[cs]e
agpl-3.0 text | the gnu affero general public license as published | under the terms of the gnu affero general public license as published by the free software foundation
agpl-3.0 tag | identifier agpl 3 0 | spdx license identifier agpl 3 0( only| or later)?
agpl-3.0 name | affero general public licen | (gnu )?affero general public licen[cs]e( agpl)?(( v| version)? ?3( 0)?)?
agpl-3.0 name | agpl | (gnu )?agpl ?v?( version)? ?3( 0)?
agpl-3.0 url | licenses agpl | (gnu|opensource) org licenses agpl( 3 0)?
gfdl text | the gnu free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl tag | identifier gfdl | spdx license identifier gfdl 1 [123]( only| or later)?
gfdl name | free documentation licen | (gnu )?free documentation licen[cs]e( version 1 [123])?
gfdl url | gnu org | gnu org (licenses|copyleft) fdl( 1 [123])?
bsd-2-clause tag | identifier bsd 2 | spdx license identifier bsd 2 clause
bsd-2-clause name | bsd | (simplified|freebsd|2 clause|two clause) bsd licen[cs]e
bsd-2-clause name | bsd 2 | bsd 2 clause( licen[cs]e)?
bsd-2-clause url | licenses bsd license 2 | opensource org licenses bsd license 2 clause
bsd-2-clause url | licenses bsd 2 clause | opensource org licenses bsd 2 clause
bsd-3-clause text | to endorse or promote products derived from this software | neither the name of .{1,200}? nor the names of its contributors may be used to endorse or promote products derived from this software
bsd-3-clause tag | identifier bsd 3 | spdx license identifier bsd 3 clause( clear| lbnl)?
bsd-3-clause name | bsd | (new|revised|modified|3 clause|three clause) bsd licen[cs]e
bsd-3-clause name | bsd 3 | bsd 3 clause( licen[cs]e)?
bsd-3-clause url | licenses bsd 3 clause | opensource org licenses bsd 3 clause
bsd-4-clause text | all advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-4-clause tag | identifier bsd 4 | spdx license identifier bsd 4 clause( uc)?
bsd-4-clause name | bsd | (original|4 clause|four clause) bsd licen[cs]e
bsd text | redistribution and use in source and binary forms | redistribution and use in source and binary forms with or without modification are permitted
bsd clue | bsd licen | (the )?bsd licen[cs]ed?
bsd clue | bsd style licen | (a )?bsd style licen[cs]e
0bsd tag | identifier 0bsd | spdx license identifier 0bsd
0bsd name | bsd | (zero clause|0 clause|free public) bsd( licen[cs]e)?
isc text | permission to use copy modify and | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc tag | identifier isc | spdx license identifier isc
isc name | isc licen | (the )?isc licen[cs]e
isc url | licenses isc | opensource org licenses isc( license)?
mpl-1.0 tag | identifier mpl 1 0 | spdx license identifier mpl 1 0
mpl-1.0 name | mozilla public licen | mozilla public licen[cs]e( v| version)? ?1 0
mpl-1.1 text | the contents of this file are subject to the mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-1.1 tag | identifier mpl 1 1 | spdx license identifier mpl 1 1
mpl-1.1 name | mozilla public licen | mozilla public licen[cs]e( v| version)? ?1 1
mpl-1.1 url | mpl 1 1 | mozilla org mpl mpl 1 1
mpl-2.0 text | this source code form is subject to the terms | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 tag | identifier mpl 2 0 | spdx license identifier mpl 2 0( no copyleft exception)?
mpl-2.0 name | mozilla public licen | mozilla public licen[cs]e( mpl)?( v| version)? ?2( 0)?
mpl-2.0 name | mpl 2 | mpl 2 0
mpl-2.0 url | mozilla org mpl 2 | mozilla org mpl 2 0
mpl clue | mozilla public licen | mozilla public licen[cs]e
epl-1.0 tag | identifier epl 1 | spdx license identifier epl 1 0
epl-1.0 name | eclipse public licen | eclipse public licen[cs]e( v| version)? ?1( 0)?
epl-1.0 url | epl v10 | eclipse org legal epl v10( html)?
epl-2.0 text | the terms of the eclipse public license | made available under the terms of the eclipse public license( v)? 2 0
epl-2.0 tag | identifier epl 2 | spdx license identifier epl 2 0
epl-2.0 name | eclipse public licen | eclipse public licen[cs]e( v| version)? ?2( 0)?
epl-2.0 url | epl 2 0 | eclipse org legal epl 2 0
epl clue | eclipse public licen | eclipse public licen[cs]e
edl-1.0 name | eclipse distribution licen | eclipse distribution licen[cs]e( v| version)?( 1 0)?
cpl-1.0 tag | identifier cpl | spdx license identifier cpl 1 0
cpl-1.0 name | common public licen | common public licen[cs]e( v| version)?( 1 0)?
ipl-1.0 name | ibm public licen | ibm public licen[cs]e( version 1 0)?
cddl-1.0 text | the terms of the common development | subject to the terms of the common development and distribution license
cddl-1.0 tag | identifier cddl 1 0 | spdx license identifier cddl 1 0
cddl-1.1 tag | identifier cddl 1 1 | spdx license identifier cddl 1 1
cddl clue | common development and distribution licen | common development and distribution licen[cs]e( cddl)?( v| version)?( 1 [01])?
cc0-1.0 text | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc0-1.0 tag | identifier cc0 | spdx license identifier cc0 1 0
cc0-1.0 name | cc0 | (creative commons )?cc0( 1 0)?( universal)?
cc0-1.0 url | publicdomain zero | creativecommons org publicdomain zero 1 0
cc-pdm url | publicdomain mark | creativecommons org publicdomain mark 1 0
cc-by tag | identifier cc by | spdx license identifier cc by [1-4] [05]
cc-by name | cc by | cc by( [1-4] [05])?
cc-by name | creative commons attribution | creative commons attribution( [1-4] [05])?( international| unported| generic)?( public)?( licen[cs]e)?
cc-by url | licenses by | creativecommons org licenses by [1-4] [05]
cc-by-sa tag | identifier cc by sa | spdx license identifier cc by sa [1-4] [05]
cc-by-sa name | cc by sa | cc by sa( [1-4] [05])?
cc-by-sa name | creative commons attribution share | creative commons attribution share ?alike( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?
cc-by-sa url | licenses by sa | creativecommons org licenses by sa [1-4] [05]
cc-by-nd tag | identifier cc by nd | spdx license identifier cc by nd [1-4] [05]
cc-by-nd name | cc by nd | cc by nd( [1-4] [05])?
cc-by-nd name | creative commons attribution no | creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] [05])?( licen[cs]e)?
cc-by-nd url | licenses by nd | creativecommons org licenses by nd [1-4] [05]
cc-by-nc tag | identifier cc by nc | spdx license identifier cc by nc [1-4] [05]
cc-by-nc name | cc by nc | cc by nc( [1-4] [05])?
cc-by-nc name | creative commons attribution non | creative commons attribution non ?commercial( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?
cc-by-nc url | licenses by nc | creativecommons org licenses by nc [1-4] [05]
cc-by-nc-sa tag | identifier cc by nc sa | spdx license identifier cc by nc sa [1-4] [05]
cc-by-nc-sa name | cc by nc sa | cc by nc sa( [1-4] [05])?
cc-by-nc-sa name | creative commons attribution non | creative commons attribution non ?commercial share ?alike( [1-4] [05])?( licen[cs]e)?
cc-by-nc-sa url | licenses by nc sa | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd tag | identifier cc by nc nd | spdx license identifier cc by nc nd [1-4] [05]
cc-by-nc-nd name | cc by nc nd | cc by nc nd( [1-4] [05])?
cc-by-nc-nd name | creative commons attribution non | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] [05])?( licen[cs]e)?
cc-by-nc-nd url | licenses by nc nd | creativecommons org licenses by nc nd [1-4] [05]
unlicense text | this is free and unencumbered software | this is free and unencumbered software released into the public domain
unlicense tag | identifier unlicense | spdx license identifier unlicense
unlicense name | the unlicense | (under )?the unlicense
unlicense url | unlicense org | (http )?unlicense org
public-domain name | into the public domain | (released|placed|dedicated|put) into the public domain
public-domain clue | public domain software | public domain software
wtfpl text | do what the fuck you want | everyone is permitted to copy and distribute verbatim or modified copies .{0,80}?do what the fuck you want to public licen[cs]e
wtfpl tag | identifier wtfpl | spdx license identifier wtfpl
wtfpl name | wtfpl | (the )?wtfpl( v| version)?( 2)?
zlib text | this software is provided as is without any express | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib tag | identifier zlib | spdx license identifier zlib
zlib name | zlib | (the )?zlib( libpng)? licen[cs]e
libpng name | libpng licen | (the )?libpng licen[cs]e( version 2)?
bsl-1.0 text | permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
bsl-1.0 tag | identifier bsl | spdx license identifier bsl 1 0
bsl-1.0 name | boost software licen | boost software licen[cs]e( v| version)?( 1 0)?
bsl-1.0 url | license 1 0 | boost org license 1 0( txt)?
busl-1.1 tag | identifier busl | spdx license identifier busl 1 1
busl-1.1 name | business source licen | business source licen[cs]e( v| version)?( 1 1)?
sspl-1.0 tag | identifier sspl | spdx license identifier sspl 1 0
sspl-1.0 name | server side public licen | server side public licen[cs]e( v| version)?( 1)?
elastic-2.0 tag | identifier elastic | spdx license identifier elastic 2 0
elastic-2.0 name | elastic licen | elastic licen[cs]e( v| version)?( 2 0)?
artistic-1.0 tag | identifier artistic 1 | spdx license identifier artistic 1 0( perl| cl8)?
artistic-2.0 tag | identifier artistic 2 | spdx license identifier artistic 2 0
artistic-2.0 name | artistic licen | artistic licen[cs]e( v| version)? ?2( 0)?
artistic clue | artistic licen | (the )?artistic licen[cs]e
perl name | as perl itself | (under )?the same terms as perl itself
python-2.0 tag | identifier python | spdx license identifier python 2 0( 1)?
python-2.0 name | python software foundation licen | python software foundation licen[cs]e( version 2)?
python-2.0 name | psf licen | (the )?psf licen[cs]e
php-3.01 tag | identifier php | spdx license identifier php 3 0 ?1?
php-3.01 name | php licen | (the )?php licen[cs]e( v| version)?( 3 0 ?1)?
ruby tag | identifier ruby | spdx license identifier ruby
ruby name | ruby licen | (the )?ruby licen[cs]e
postgresql tag | identifier postgresql | spdx license identifier postgresql
postgresql name | postgresql licen | (the )?postgresql licen[cs]e
openssl tag | identifier openssl | spdx license identifier openssl
openssl text | this product includes software developed by the openssl | this product includes software developed by the openssl project
openssl name | openssl licen | (the )?openssl licen[cs]e
curl tag | identifier curl | spdx license identifier curl
curl name | curl licen | (the )?curl licen[cs]e
x11 tag | identifier x11 | spdx license identifier x11
x11 name | x11 licen | (the )?x11 licen[cs]e
ncsa tag | identifier ncsa | spdx license identifier ncsa
ncsa name | open source licen | university of illinois( ncsa)? open source licen[cs]e
w3c tag | identifier w3c | spdx license identifier w3c
w3c name | w3c software | w3c software( notice| and document)?( notice)?( and)? licen[cs]e
unicode tag | identifier unicode | spdx license identifier unicode (dfs 2015|dfs 2016|3 0)
unicode name | unicode licen | (the )?unicode licen[cs]e( agreement)?( v3)?
eupl-1.1 tag | identifier eupl 1 1 | spdx license identifier eupl 1 1
eupl-1.2 tag | identifier eupl 1 2 | spdx license identifier eupl 1 2
eupl clue | european union public licen | european union public licen[cs]e( v| version)?( 1 [0-2])?
cecill tag | identifier cecill | spdx license identifier cecill( [bc12]( [01])?)?
cecill name | cecill | (licence )?cecill( [bc])?( licen[cs]e)?
osl-3.0 tag | identifier osl | spdx license identifier osl [123] [01]
osl-3.0 name | open software licen | open software licen[cs]e( v| version)?( [123] [01])?
afl-3.0 tag | identifier afl | spdx license identifier afl [123] [012]
afl-3.0 name | academic free licen | academic free licen[cs]e( v| version)?( [123] [012])?
ms-pl tag | identifier ms pl | spdx license identifier ms pl
ms-pl name | microsoft public licen | microsoft public licen[cs]e( ms pl)?
ms-rl tag | identifier ms rl | spdx license identifier ms rl
ms-rl name | microsoft reciprocal licen | microsoft reciprocal licen[cs]e( ms rl)?
odbl-1.0 tag | identifier odbl | spdx license identifier odbl 1 0
odbl-1.0 name | open database licen | (odc )?open database licen[cs]e( odbl)?( v| version)?( 1 0)?
odc-by-1.0 tag | identifier odc by | spdx license identifier odc by 1 0
odc-by-1.0 name | open data commons attribution | open data commons attribution licen[cs]e
pddl-1.0 tag | identifier pddl | spdx license identifier pddl 1 0
pddl-1.0 name | public domain dedication | (open data commons )?public domain dedication( and)? licen[cs]e
ofl-1.1 text | this font software is licensed | this font software is licensed under the sil open font license version 1 1
ofl-1.1 tag | identifier ofl | spdx license identifier ofl 1 [01]
ofl-1.1 name | open font licen | (sil )?open font licen[cs]e( v| version)?( 1 [01])?
ofl-1.1 url | scripts sil org ofl | scripts sil org ofl
openrail name | openrail | (creativeml |bigscience )?(open )?openrail ?m?( licen[cs]e)?
llama name | llama | llama [23]( [123])? community licen[cs]e( agreement)?
qpl-1.0 name | q public licen | q public licen[cs]e( version 1 0)?
sleepycat name | sleepycat licen | (the )?sleepycat licen[cs]e
vim name | vim licen | (the )?vim licen[cs]e
upl-1.0 tag | identifier upl | spdx license identifier upl 1 0
upl-1.0 name | universal permissive licen | universal permissive licen[cs]e( v| version)?( 1 0)?
blueoak-1.0.0 name | blue oak model licen | blue oak model licen[cs]e( 1 0 0)?
json text | the software shall be used for good | the software shall be used for good not evil
beerware text | buy me a beer | if we meet some day and you think this stuff is worth it you can buy me a beer
beerware name | beerware | (the )?beerware licen[cs]e
proprietary text | strictly prohibited | unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary name | proprietary and confidential | proprietary and confidential
proprietary clue | all rights reserved | all rights reserved
"""


@cache
def rules() -> tuple[Rule, ...]:
    """The rules in order, with patterns that match whole words only."""
    found = []
    for line in RULES.strip().splitlines():
        head, keyword, pattern = line.split(" | ")
        label, kind = head.split(" ")
        found.append(Rule(label, list(KINDS).index(kind), keyword, f"(?<= )(?:{pattern})(?= )"))
    return tuple(found)
