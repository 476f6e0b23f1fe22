"""Signature rules for licences, most specific first within each family.

A rule is one line: label; rank; keywords; pattern. Texts are matched as lower-case words with one
blank between them, so ``Version 2.0`` reads ``version 2 0``. Each match of a rule holds one of its
keywords, and texts without them never meet its pattern. Ranks: 4 an identifier or a grant with all
details, 3 a licence with its version, 2 a licence by name, 1 a mere hint.

``{v}`` stands for each version listed in angle brackets at the start of the line, ``LICENSE`` for its
spellings, and ``...`` for up to eight words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

RULES = """
<1.0 2.0 3.0> gpl-{v}-or-later; 4; later; (gnu )?(gpl|general public LICENSE)... v?{v}( of the LICENSE)? or( at your option)?( any)? later( version)?
<1.0 2.0 3.0> gpl-{v}-or-later; 4; gpl; gpl {v} (or later|plus)
<1.0 2.0 3.0> gpl-{v}-only; 4; gpl; gpl {v} only
<1.0 2.0 3.0> gpl-{v}; 3; gpl general; (gnu )?(gpl|general public LICENSE)( gpl)?( as published by the free software foundation)?( either)? (version |v ?)?{v}
<1 2 3> gpl-{v}.0; 3; gplv{v}; (gnu )?gplv{v}
gpl; 2; gpl general; gnu (gpl|general public LICENSE)
gpl; 2; gpl; (under|with|is|the) (the )?gpl
gpl-with-classpath-exception; 4; classpath; classpath exception( 2 0)?
gpl-with-gcc-exception; 4; gcc; gcc (runtime library )?exception
<2.0 2.1 3.0> lgpl-{v}-or-later; 4; later; (gnu )?(lgpl|(lesser|library) general public LICENSE)... v?{v}( of the LICENSE)? or( at your option)?( any)? later( version)?
<2.0 2.1 3.0> lgpl-{v}-or-later; 4; lgpl; lgpl {v} (or later|plus)
<2.0 2.1 3.0> lgpl-{v}-only; 4; lgpl; lgpl {v} only
<2.0 2.1 3.0> lgpl-{v}; 3; lgpl lesser library; (gnu )?(lgpl|(lesser|library) general public LICENSE)( lgpl)?( as published by the free software foundation)?( either)? (version |v ?)?{v}
<2 3> lgpl-{v}.0; 3; lgplv{v}; (gnu )?lgplv{v}
lgpl; 2; lgpl lesser library; (gnu )?(lgpl|(lesser|library) general public LICENSE)
<1.0 3.0> agpl-{v}-or-later; 4; later; (gnu )?(agpl|affero general public LICENSE)... v?{v}( of the LICENSE)? or( at your option)?( any)? later( version)?
<1.0 3.0> agpl-{v}-or-later; 4; agpl; agpl {v} (or later|plus)
<1.0 3.0> agpl-{v}-only; 4; agpl; agpl {v} only
<1.0 3.0> agpl-{v}; 3; agpl affero; (gnu )?(agpl|affero general public LICENSE)( agpl)?( as published by the free software foundation)?( either)? (version |v ?)?{v}
<3> agpl-{v}.0; 3; agplv{v}; (gnu )?agplv{v}
agpl; 2; agpl affero; (gnu )?(agpl|affero general public LICENSE)
<1.1 1.2 1.3> gfdl-{v}; 3; gfdl documentation; (gnu )?(gfdl|free documentation LICENSE) (version |v ?)?{v}
gfdl; 2; gfdl documentation; (gnu )?(gfdl|free documentation LICENSE)
<1.0 1.1 2.0> apache-{v}; 4; identifier; spdx LICENSE identifier apache {v}
<1.0 1.1 2.0> apache-{v}; 3; apache; apache( software)?( LICENSE)? (version |v ?)?{v}
apache-2.0; 3; apache; apache org licenses LICENSE 2 0
apache; 2; apache; apache( software)? LICENSE
mit; 4; identifier; spdx LICENSE identifier mit
mit; 3; license licence; (under|with|by|is)( the)?( terms of)?( the)? (mit|expat|x11) LICENSE
mit; 3; charge; permission is hereby granted free of charge to any person obtaining a copy of this software
mit; 3; opensource; opensource org licenses mit
mit; 2; license licence; (mit|expat) LICENSE
mit; 2; licensed licenced; mit licen[sc]ed
mit-0; 4; attribution; mit no attribution
x11; 3; x11; x11 LICENSE
isc; 4; identifier; spdx LICENSE identifier isc
isc; 3; fee; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc; 2; isc; isc LICENSE
<0 1 2 3 4> bsd-{v}-clause; 4; clause; (bsd {v}|{v} clause bsd|bsd {v} clause) (clause|LICENSE)
0bsd; 4; 0bsd; 0bsd
bsd-2-clause; 3; simplified freebsd; (simplified|freebsd)( bsd)? LICENSE
bsd-3-clause; 3; revised modified new; (revised|modified|new) bsd LICENSE
bsd-4-clause; 3; acknowledgement; all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause; 3; endorse; neither the name of... nor the names of( its)? contributors may be used to endorse
bsd; 3; redistribution; redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause-clear; 3; clear; clear bsd LICENSE
bsd; 2; bsd; bsd( style| type)? LICENSE
<1.0 1.1 2.0> mpl-{v}; 4; mpl; mpl {v}
<1.0 1.1 2.0> mpl-{v}; 3; mozilla; mozilla public LICENSE (version |v ?)?{v}
mpl; 2; mozilla; mozilla public LICENSE
npl; 2; netscape; netscape public LICENSE( version)?( 1 [01])?
<1.0 2.0> epl-{v}; 4; epl; epl {v}
<1.0 2.0> epl-{v}; 3; eclipse; eclipse public LICENSE (version |v ?)?{v}
epl; 2; eclipse; eclipse public LICENSE
edl-1.0; 3; eclipse; eclipse distribution LICENSE( version| v)?( 1 0)?
<1.0 1.1> cddl-{v}; 3; cddl distribution; (cddl|common development and distribution LICENSE)( cddl)? (version |v ?)?{v}
cddl; 2; cddl distribution; cddl|common development and distribution LICENSE
cpl-1.0; 3; common; common public LICENSE( version| v)?( 1 0)?
cpal-1.0; 3; cpal attribution; cpal( 1 0)?|common public attribution LICENSE( version| v)?( 1 0)?
ipl-1.0; 3; ibm; ibm public LICENSE( version| v)?( 1 0)?
<1.0 1.1 1.2> eupl-{v}; 3; eupl european; (eupl|european union public licen[sc]e)( eupl)? (version |v ?)?{v}
eupl; 2; eupl european; eupl|european union public LICENSE
<1.0 2.0 2.1> cecill-{v}; 3; cecill; cecill( free software LICENSE)?( agreement)? (version |v ?)?{v}
<b c> cecill-{v}; 3; cecill; cecill {v}
cecill; 2; cecill; cecill
<1.0 2.0> artistic-{v}; 3; artistic; artistic( LICENSE)? (version |v ?)?{v}
artistic; 2; artistic; artistic LICENSE
perl; 3; perl; (under )?the same terms as perl( itself)?
python-2.0; 3; python; (python software foundation|psf) LICENSE( version| v)?( 2)?
ruby; 3; ruby; ruby( s)? LICENSE
<3.0 3.01> php-{v}; 3; php; php LICENSE (version |v ?)?{v}
php; 2; php; php LICENSE
zlib; 3; zlib; (zlib|zlib libpng) LICENSE
zlib; 3; misrepresented; the origin of this software must not be misrepresented
libpng; 2; libpng; libpng LICENSE
boost-1.0; 3; boost bsl; boost software LICENSE( version| v)?( 1 0)?|bsl 1 0
bsl-1.1; 3; business busl; business source LICENSE( version| v)?( 1 1)?|busl 1 1
sspl-1.0; 3; sspl side; sspl( version| v)?( 1( 0)?)?|server side public LICENSE( version| v)?( 1)?
elastic-2.0; 3; elastic; elastic LICENSE( version| v)?( 2( 0)?)?
commons-clause; 3; commons; commons clause( LICENSE)?( condition)?
polyform; 3; polyform; polyform (noncommercial|small business|shield|strict|perimeter)( LICENSE)?( 1 0 0)?
unlicense; 3; unlicense; (the )?unlicense
unlicense; 3; unencumbered; this is free and unencumbered software released into the public domain
wtfpl; 3; wtfpl; wtfpl
wtfpl; 3; fuck; do what the fuck you want to public LICENSE
beerware; 3; beerware beer; beerware( LICENSE)?|beer ware LICENSE
<1.0 1.1 2.0> osl-{v}; 3; osl open; (osl|open software LICENSE) (version |v ?)?{v}
<2.0 2.1 3.0> afl-{v}; 3; afl academic; (afl|academic free LICENSE) (version |v ?)?{v}
ecl-2.0; 3; educational; educational community LICENSE( version| v)?( 2 0)?
ms-pl; 3; microsoft; microsoft public LICENSE( ms pl)?
ms-rl; 3; microsoft; microsoft reciprocal LICENSE( ms rl)?
apsl-2.0; 3; apple; apple public source LICENSE( version| v)?( 2( 0)?)?
qpl-1.0; 3; qpl q; qpl( 1 0)?|q public LICENSE( version| v)?( 1 0)?
sleepycat; 3; sleepycat; sleepycat( public)? LICENSE
openssl; 3; openssl; openssl( and ssleay)? LICENSE
postgresql; 3; postgresql; postgresql LICENSE
ncsa; 3; ncsa illinois; (university of illinois )?ncsa( open source)? LICENSE
w3c; 3; w3c; w3c( software)?( notice and)? LICENSE
unicode; 3; unicode; unicode( inc)? LICENSE( agreement)?
blueoak-1.0.0; 3; blue; blue oak model LICENSE( 1 0 0)?
<1.0 1.1> ofl-{v}; 3; ofl sil; (ofl|(sil )?open font LICENSE) (version |v ?)?{v}
ofl; 2; font; (sil )?open font LICENSE
<2.0 2.1> mulanpsl-{v}; 3; mulan; mulan psl( version| v)? ?{v}
upl-1.0; 3; upl universal; upl 1 0|universal permissive LICENSE( version| v)?( 1 0)?
vim; 3; vim; vim LICENSE
curl; 3; curl; curl LICENSE
fsfap; 3; copying; copying and distribution of this file with or without modification are permitted in any medium without royalty
<1.0 2.0 2.5 3.0 4.0> cc-by-nc-sa-{v}; 4; cc creative; (cc|creative commons) (by nc sa|attribution non ?commercial share ?alike)( LICENSE)? (version |v ?)?{v}
<1.0 2.0 2.5 3.0 4.0> cc-by-nc-nd-{v}; 4; cc creative; (cc|creative commons) (by nc nd|attribution non ?commercial no ?deriv(ative)?s?( works)?)( LICENSE)? (version |v ?)?{v}
<1.0 2.0 2.5 3.0 4.0> cc-by-nc-{v}; 4; cc creative; (cc|creative commons) (by nc|attribution non ?commercial)( LICENSE)? (version |v ?)?{v}
<1.0 2.0 2.5 3.0 4.0> cc-by-nd-{v}; 4; cc creative; (cc|creative commons) (by nd|attribution no ?deriv(ative)?s?( works)?)( LICENSE)? (version |v ?)?{v}
<1.0 2.0 2.5 3.0 4.0> cc-by-sa-{v}; 4; cc creative; (cc|creative commons) (by sa|attribution share ?alike)( LICENSE)? (version |v ?)?{v}
<1.0 2.0 2.5 3.0 4.0> cc-by-{v}; 4; cc creative; (cc|creative commons) (by|attribution)( LICENSE)? (version |v ?)?{v}
<by by-sa by-nc by-nd by-nc-sa by-nc-nd> cc-{v}; 3; creativecommons; creativecommons org licenses {v}( [1-4] [05])?
cc-by-nc-sa; 3; cc creative; (cc|creative commons) (by nc sa|attribution non ?commercial share ?alike)
cc-by-nc-nd; 3; cc creative; (cc|creative commons) (by nc nd|attribution non ?commercial no ?deriv(ative)?s?)
cc-by-nc; 3; cc creative; (cc|creative commons) (by nc|attribution non ?commercial)
cc-by-nd; 3; cc creative; (cc|creative commons) (by nd|attribution no ?deriv(ative)?s?)
cc-by-sa; 3; cc creative; (cc|creative commons) (by sa|attribution share ?alike)
cc-by; 2; cc creative; (cc by|creative commons attribution)( LICENSE)?
cc0-1.0; 4; cc0; cc0( 1 0)?( universal)?
cc0-1.0; 3; creativecommons; creativecommons org publicdomain zero( 1 0)?
creative-commons; 1; commons; creative commons( LICENSE)?
public-domain; 3; domain; (released|placed|dedicated|is|are)( in| into| to)? the public domain
public-domain; 1; domain; public domain
<1.0> odbl-{v}; 3; odbl database; (odbl|open database LICENSE)( odbl)?( version| v)?( {v})?
odc-by-1.0; 3; odc; odc (by|attribution LICENSE)( 1 0)?
pddl-1.0; 3; pddl dedication; pddl( 1 0)?|public domain dedication and LICENSE
<1.0 2.0> cdla-permissive-{v}; 3; cdla; cdla permissive {v}
<1.0 2.0 3.0> ogl-uk-{v}; 3; ogl government; (ogl|open government LICENSE)( version)? v?{v}
ogl-uk; 2; government; open government LICENSE
llama; 3; llama; llama( [234]( [0-9])?)? community LICENSE( agreement)?
openrail; 3; openrail rail; (creativeml )?(open ?rail)( m)?( LICENSE)?
reserved; 2; reserved; all rights( are)? reserved
reserved; 2; vorbehalten; alle rechte vorbehalten
reserved; 2; réservés; tous droits réservés
reserved; 2; reservados; todos (los derechos|os direitos) reservados
proprietary; 3; proprietary; (is |are )?(confidential and proprietary|proprietary and confidential)
proprietary; 3; reproduction; unauthori[sz]ed (copying|reproduction|use|distribution)... (is )?(strictly )?prohibited
proprietary; 3; reproduced; (may|must) not be reproduced... without( the)?( prior)?( express)?( written)? (permission|consent)
proprietary; 2; eula user; end user LICENSE agreement|eula
copyright; 1; copyright; copyright( c)?( 19[0-9]{2}| 20[0-9]{2})
license-notice; 1; licensed licenced; licen[sc]ed under
license-notice; 1; license licence; see( the)?( file)? LICENSE( txt| md)? for( more)? (details|information|terms)
"""

#: How sure a match of each rank makes that the text is under a licence.
CONFIDENCE = {1: 0.3, 2: 0.6, 3: 0.9, 4: 0.98}


@dataclass(frozen=True)
class Rule:
    """A signature: the words of which every match holds one, and the pattern over normalised text."""

    label: str
    rank: int
    keywords: tuple[str, ...]
    pattern: str


def _version(text: str) -> str:
    """``2.0`` as ``2`` or ``2 0``, with no other number beside it; other versions and names as words."""
    if not text[0].isdigit():
        return text.replace("-", " ")
    whole, _, part = text.partition(".")
    return r"(?<![0-9] )" + (f"{whole}( 0)?" if part == "0" else f"{whole} {part}" if part else whole) + "(?! [0-9]+( |$))"


def parse_rules(table: str = RULES) -> list[Rule]:
    """The rules in their order, one for each version of a line."""
    rules = []
    for line in filter(None, map(str.strip, table.splitlines())):
        versions, line = re.fullmatch(r"(?:<(.*?)> )?(.*)", line).groups()
        label, rank, keywords, pattern = line.split("; ")
        pattern = pattern.replace("LICENSE", "licen[sc]es?").replace("...", "( [^ ]+){0,8}?")
        for v in (versions or "-").split(" "):
            own = keywords.replace("{v}", v).split(" ")
            rules.append(Rule(label.replace("{v}", v), int(rank), tuple(own), pattern.replace("{v}", _version(v))))
    return rules
