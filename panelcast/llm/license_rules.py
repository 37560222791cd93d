"""Signature rules for licence notices.

One rule a line: label, tier, keyword, pattern. Tier 1 names an exact licence
and version or quotes its text, tier 2 names a licence, tier 3 is a hint. The
keyword stands in every match, so most patterns are never run. A blank in a
keyword or pattern stands for any run of white space and punctuation. Patterns
are matched against text whose A-Z are lower case.
"""

from __future__ import annotations

import re

RULES = r"""
gpl-3.0 | 1 | gnu general public | gnu general public license v(ersion)? ?3(\.0)?
gpl-3.0 | 1 | gpl | gpl ?v?3(\.0)?\b
gpl-2.0 | 1 | gnu general public | gnu general public license v(ersion)? ?2(\.0)?
gpl-2.0 | 1 | gpl | gpl ?v?2(\.0)?\b
gpl-1.0 | 1 | gnu general public | gnu general public license v(ersion)? ?1(\.0)?
gpl-3.0-or-later | 1 | any later version | version 3 of the license or (at your option )?any later version
gpl-2.0-or-later | 1 | any later version | version 2 of the license or (at your option )?any later version
gpl | 2 | gnu general public | gnu general public licen[cs]e
gpl | 2 | gnu gpl | gnu gpl
gpl | 3 | without any warranty | distributed in the hope that it will be useful but without any warranty
lgpl-3.0 | 1 | lesser general | (gnu )?lesser general public license v(ersion)? ?3(\.0)?
lgpl-2.1 | 1 | lesser general | (gnu )?lesser general public license v(ersion)? ?2\.1
lgpl-2.0 | 1 | library general | (gnu )?library general public license v(ersion)? ?2(\.0)?
lgpl | 2 | lesser general | (gnu )?lesser general public licen[cs]e
lgpl | 2 | library general | (gnu )?library general public licen[cs]e
lgpl-3.0 | 1 | lgpl | lgpl ?v?3(\.0)?
lgpl-2.1 | 1 | lgpl | lgpl ?v?2\.1
lgpl-2.0 | 1 | lgpl | lgpl ?v?2(\.0)?
lgpl | 2 | lgpl | \blgpl\b
agpl-3.0 | 1 | affero general | (gnu )?affero general public license v(ersion)? ?3(\.0)?
agpl | 2 | affero general | (gnu )?affero general public licen[cs]e
agpl-3.0 | 1 | agpl | agpl ?v?3(\.0)?
agpl | 2 | agpl | \bagpl\b
gfdl-1.3 | 1 | free documentation | (gnu )?free documentation license v(ersion)? ?1\.3
gfdl-1.2 | 1 | free documentation | (gnu )?free documentation license v(ersion)? ?1\.2
gfdl | 2 | free documentation | (gnu )?free documentation licen[cs]e
gpl-exception | 2 | classpath exception | classpath exception
gpl-exception | 2 | linking exception | linking exception
apache-2.0 | 1 | apache | apache (software )?license (v(ersion)? ?)?2(\.0)?
apache-2.0 | 1 | apache-2.0 | apache-2\.0
apache-2.0 | 1 | apache.org/licenses | apache\.org/licenses/license-2\.0
apache-1.1 | 1 | apache | apache (software )?license v(ersion)? ?1\.1
apache-1.0 | 1 | apache | apache (software )?license v(ersion)? ?1\.0
apache | 2 | apache | apache (software )?licen[cs]e
apache | 3 | without warranties | distributed on an as is basis without warranties or conditions of any kind
mit | 1 | free of charge | permission is hereby granted free of charge to any person obtaining a copy
mit | 1 | opensource.org | opensource\.org/licenses/mit
mit | 2 | mit licen | mit licen[cs]e
mit | 2 | expat | expat licen[cs]e
mit | 3 | without restriction | deal in the software without restriction
mit-0 | 1 | no attribution | mit no attribution
x11 | 2 | x11 | x11 licen[cs]e
isc | 1 | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee
isc | 2 | isc licen | isc licen[cs]e
bsd-4-clause | 1 | advertising materials | all advertising materials mentioning features or use of this software
bsd-3-clause | 1 | endorse or promote | may be used to endorse or promote products derived from this software
bsd-3-clause | 1 | bsd | (3|three) clause bsd( licen[cs]e)?
bsd-3-clause | 1 | bsd | bsd (3|three) clause
bsd-3-clause | 1 | new bsd | new bsd licen[cs]e
bsd-2-clause | 1 | bsd | (2|two) clause bsd( licen[cs]e)?
bsd-2-clause | 1 | bsd | bsd (2|two) clause
bsd-2-clause | 1 | simplified bsd | simplified bsd licen[cs]e
bsd-2-clause | 1 | freebsd | freebsd licen[cs]e
bsd | 2 | bsd | bsd (style )?licen[cs]e
bsd | 3 | source and binary forms | redistribution and use in source and binary forms with or without modification
0bsd | 1 | zero | zero clause bsd
cc0-1.0 | 1 | cc0 | cc0 ?1\.0
cc0-1.0 | 1 | publicdomain/zero | publicdomain/zero/1\.0
cc0 | 2 | cc0 | \bcc0\b
cc0 | 2 | creative commons zero | creative commons zero
cc-by-4.0 | 1 | cc | \bcc by 4\.0
cc-by-3.0 | 1 | cc | \bcc by 3\.0
cc-by-2.0 | 1 | cc | \bcc by 2\.0
cc-by-4.0 | 1 | licenses/by/ | licenses/by/4\.0
cc-by-3.0 | 1 | licenses/by/ | licenses/by/3\.0
cc-by-sa-4.0 | 1 | cc | \bcc by sa 4\.0
cc-by-sa-3.0 | 1 | cc | \bcc by sa 3\.0
cc-by-sa-4.0 | 1 | licenses/by-sa/ | licenses/by-sa/4\.0
cc-by-sa-3.0 | 1 | licenses/by-sa/ | licenses/by-sa/3\.0
cc-by-nc-4.0 | 1 | cc | \bcc by nc 4\.0
cc-by-nc-3.0 | 1 | cc | \bcc by nc 3\.0
cc-by-nc-4.0 | 1 | licenses/by-nc/ | licenses/by-nc/4\.0
cc-by-nd-4.0 | 1 | cc | \bcc by nd 4\.0
cc-by-nd-4.0 | 1 | licenses/by-nd/ | licenses/by-nd/4\.0
cc-by-nc-sa-4.0 | 1 | cc | \bcc by nc sa 4\.0
cc-by-nc-sa-3.0 | 1 | cc | \bcc by nc sa 3\.0
cc-by-nc-sa-4.0 | 1 | licenses/by-nc-sa/ | licenses/by-nc-sa/4\.0
cc-by-nc-nd-4.0 | 1 | cc | \bcc by nc nd 4\.0
cc-by-nc-nd-4.0 | 1 | licenses/by-nc-nd/ | licenses/by-nc-nd/4\.0
cc-by-nc-nd | 2 | cc | \bcc by nc nd\b
cc-by-nc-sa | 2 | cc | \bcc by nc sa\b
cc-by-nc | 2 | cc | \bcc by nc\b
cc-by-nd | 2 | cc | \bcc by nd\b
cc-by-sa | 2 | cc | \bcc by sa\b
cc-by-nc-nd | 2 | noderiv | attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa | 2 | alike | attribution non ?commercial share ?alike
cc-by-sa | 2 | alike | attribution share ?alike
cc-by-nc | 2 | commercial | attribution non ?commercial
cc-by-nd | 2 | deriv | attribution no ?deriv(ative)?s
cc-by | 2 | creative commons attribution | creative commons attribution( licen[cs]e)?
creative-commons | 3 | creative commons | creative commons
creative-commons | 3 | creativecommons.org | creativecommons\.org
mpl-2.0 | 1 | mozilla public | mozilla public license v(ersion)? ?2(\.0)?
mpl-1.1 | 1 | mozilla public | mozilla public license v(ersion)? ?1\.1
mpl-1.0 | 1 | mozilla public | mozilla public license v(ersion)? ?1\.0
mpl | 2 | mozilla public | mozilla public licen[cs]e
epl-2.0 | 1 | eclipse public | eclipse public license v(ersion)? ?2(\.0)?
epl-1.0 | 1 | eclipse public | eclipse public license v(ersion)? ?1(\.0)?
epl | 2 | eclipse public | eclipse public licen[cs]e
edl-1.0 | 2 | eclipse distribution | eclipse distribution licen[cs]e
eupl-1.2 | 1 | european union public | european union public licen[cs]e v(ersion)? ?1\.2
eupl-1.1 | 1 | european union public | european union public licen[cs]e v(ersion)? ?1\.1
eupl | 2 | european union public | european union public licen[cs]e
cddl-1.1 | 1 | common development | common development and distribution license v(ersion)? ?1\.1
cddl-1.0 | 1 | common development | common development and distribution license v(ersion)? ?1\.0
cddl | 2 | common development | common development and distribution licen[cs]e
cpl-1.0 | 2 | common public licen | common public licen[cs]e
ipl-1.0 | 2 | ibm public | ibm public licen[cs]e
ms-pl | 2 | microsoft public | microsoft public licen[cs]e
ms-rl | 2 | microsoft reciprocal | microsoft reciprocal licen[cs]e
artistic-2.0 | 1 | artistic | artistic license v?(ersion )?2(\.0)?
artistic-1.0 | 1 | artistic | artistic license v?(ersion )?1(\.0)?
artistic | 2 | artistic | artistic licen[cs]e
perl | 2 | perl | same terms as perl( itself)?
bsl-1.0 | 1 | boost software | boost software license v?(ersion )?1(\.0)?
bsl-1.0 | 2 | boost software | boost software licen[cs]e
zlib | 1 | misrepresented | the origin of this software must not be misrepresented
zlib | 2 | zlib | zlib( libpng)? licen[cs]e
libpng | 2 | libpng | libpng licen[cs]e
unlicense | 1 | unencumbered | free and unencumbered software released into the public domain
unlicense | 2 | unlicense | \bunlicense\b
wtfpl | 2 | wtfpl | \bwtfpl\b
wtfpl | 1 | what the | do what the f\S+ you want to public licen[cs]e
public-domain | 2 | public domain | (dedicated|released|placed|is) (to|into|in) the public domain
public-domain | 3 | public domain | public domain
psf-2.0 | 2 | python software foundation | python software foundation licen[cs]e
python | 2 | python licen | python licen[cs]e
php-3.01 | 1 | php | php license v(ersion)? ?3\.01
php | 2 | php licen | php licen[cs]e
ruby | 2 | ruby licen | ruby licen[cs]e
openssl | 2 | openssl | openssl licen[cs]e
ssleay | 2 | ssleay | ssleay licen[cs]e
postgresql | 2 | postgresql licen | postgresql licen[cs]e
ncsa | 2 | ncsa | (university of illinois )?ncsa( open source)? licen[cs]e
afl-3.0 | 1 | academic free | academic free license v(ersion)? ?3(\.0)?
afl | 2 | academic free | academic free licen[cs]e
osl-3.0 | 1 | open software licen | open software license v(ersion)? ?3(\.0)?
osl | 2 | open software licen | open software licen[cs]e
odbl-1.0 | 2 | open database | open database licen[cs]e
odc-by-1.0 | 2 | open data commons | open data commons attribution licen[cs]e
pddl-1.0 | 2 | public domain dedication | public domain dedication and licen[cs]e
ofl-1.1 | 1 | open font | (sil )?open font license v(ersion)? ?1\.1
ofl | 2 | open font | (sil )?open font licen[cs]e
cecill-2.1 | 1 | cecill | cecill v(ersion)? ?2\.1
cecill-b | 2 | cecill-b | cecill-b\b
cecill | 2 | cecill | \bcecill\b
sspl-1.0 | 2 | server side public | server side public licen[cs]e
busl-1.1 | 2 | business source | business source licen[cs]e
elastic-2.0 | 2 | elastic licen | elastic licen[cs]e
commons-clause | 2 | commons clause | commons clause
polyform | 2 | polyform | polyform (noncommercial|small business|perimeter|shield) licen[cs]e
openrail | 2 | openrail | \b(creativeml |bigscience )?openrail( m)?\b
upl-1.0 | 2 | universal permissive | universal permissive licen[cs]e
vim | 2 | vim licen | vim licen[cs]e
w3c | 2 | w3c | w3c( software)?( notice and)? licen[cs]e
qpl-1.0 | 2 | q public | q public licen[cs]e
sleepycat | 2 | sleepycat | sleepycat licen[cs]e
ogl-uk-3.0 | 1 | open government | open government licen[cs]e v(ersion)? ?3(\.0)?
ogl | 2 | open government | open government licen[cs]e
etalab-2.0 | 2 | licence ouverte | licence ouverte
mulan-2.0 | 2 | mulan | mulan (permissive|psl)( software)? licen[cs]e
json | 1 | not evil | the software shall be used for good not evil
beerware | 2 | beer | beer ?ware licen[cs]e
proprietary | 2 | all rights reserved | all rights reserved
proprietary | 2 | proprietary and confidential | proprietary and confidential
proprietary | 2 | do not distribute | do not distribute
proprietary | 3 | may not be reproduced | may not be reproduced
dual | 3 | dual licen | dual licen[cs]ed?
"""

BETWEEN_WORDS = r"[^a-z0-9]+"
# A match starts a word, and a version number in its end is whole: neither "submit license" nor "GPL 2.1" counts.
WORD_START, VERSION_END = r"(?<![a-z0-9])", r"(?!\.?[0-9])"


def signature_rules() -> list[tuple[str, int, str, str]]:
    """``(label, tier, keyword, regular expression)`` in order of precedence.

    Keywords are in the form that ``BETWEEN_WORDS`` replaced by a blank gives a text.
    Every label also gets a rule for its tag ``SPDX-License-Identifier: <label>``.
    """
    rules = []
    for line in RULES.strip().splitlines():
        label, tier, keyword, pattern = (part.strip() for part in line.split(" | "))
        pattern = pattern.replace(" ?", "[^a-z0-9]*").replace(" ", BETWEEN_WORDS)
        end = VERSION_END if re.search(r"[0-9](\)\?)?(\\b)?$", pattern) else ""
        rules.append((label, int(tier), keyword, WORD_START + pattern + end))
    for label in dict.fromkeys(r[0] for r in rules):
        tag = label.replace(".", r"\.")
        rules.append((label, 1, "spdx-license-identifier", rf"spdx-license-identifier:\s*{tag}(?![a-z0-9.-])"))
    return [(label, tier, re.sub(BETWEEN_WORDS, " ", keyword), pattern) for label, tier, keyword, pattern in rules]
