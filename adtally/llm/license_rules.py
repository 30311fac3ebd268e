"""Detection rules for licenses and rights statements.

Patterns are matched against whole lowercase words separated by single spaces, so "Apache-2.0" is
normalised to "apache 2 0". Uppercase words in a signature are the rule's prefilter keywords: every
match contains at least one, so the rule is only evaluated on texts that contain one.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A detection rule. Without a ``label`` it reports nothing and only suppresses other rules.

    The label of a ``pinned`` rule is reported even when its match is suppressed.
    """

    label: str | None
    signature: str
    priority: int
    confidence: float
    pinned: bool = False

    @property
    def keywords(self) -> list[str]:
        return sorted(
            {word.lower() for word in re.findall(r"[A-Z][A-Z0-9]*", self.signature)}
        )

    @property
    def pattern(self) -> str:
        return self.signature.lower()


def _parse_rules(
    priority: int, confidence: float, table: str, pinned: bool = False
) -> list[Rule]:
    """Expand macros and parse each ``label signature`` line into a rule; ``-`` means no label."""
    for macro, pattern in _PATTERN_MACROS.items():
        table = table.replace(macro, pattern)
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [
        Rule(None if label == "-" else label, signature, priority, confidence, pinned)
        for label, signature in rows
    ]


_PATTERN_MACROS = {
    "<spdx>": "SPDX <license> identifier",
    "<cc>": "(?:CC|creative COMMONS)(?: <license>)? (?:by|attribution)",
    "<nc>": "(?:nc|non ?commercial)",
    "<nd>": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "<sa>": "(?:sa|share ?alike)",
    "<ccurl>": "CREATIVECOMMONS org licenses",
    "<osi>": "OPENSOURCE org licenses?",
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<gnu>": "(?:gnu )?(?:lesser |library |affero )?",
    "<license>": "licen[cs]e",
    "<v>": "(?:v ?|ver |version )?",
}

# Wording that names a license without granting it.
_NEGATIONS = r"""
-  not (?:licen[cs]ed|released|distributed|available|covered) (?:under|by) (?:the )?<gnu>GENERAL public <license>
-  not (?:licen[cs]ed|released|distributed|available|covered) (?:under|by) (?:the |an? )?(?:gnu )?(?:GPL|LGPL|AGPL|MIT|BSD|APACHE|MOZILLA|CC|creative COMMONS)
-  no longer (?:licen[cs]ed |available )?under (?:the )?(?:gnu )?(?:GPL|LGPL|AGPL|MIT|BSD|APACHE)
-  (?:in)?compatible with (?:the )?<gnu>(?:GENERAL public <license>|GPL|GPLV2|GPLV3|MIT|BSD|APACHE)
-  (?:not|never) (?:yet )?(?:in|part of) the public DOMAIN
-  (?:unlike|instead of|rather than) (?:the )?(?:gnu )?(?:GPL|LGPL|AGPL|MIT|BSD|APACHE) <license>
-  public DOMAIN name
"""

# Machine-readable SPDX tags and license URLs.
_SPDX_IDENTIFIERS = r"""
0bsd            <spdx> 0bsd
afl-3.0         <spdx> afl 3 0
agpl-3.0        <spdx> agpl 3 0
apache-1.1      <spdx> apache 1 1
apache-2.0      <spdx> apache 2 0
artistic-2.0    <spdx> artistic 2 0
bsd-2-clause    <spdx> bsd 2 clause
bsd-3-clause    <spdx> bsd 3 clause
bsd-4-clause    <spdx> bsd 4 clause
bsl-1.0         <spdx> bsl 1 0
busl-1.1        <spdx> busl 1 1
cc-by           <spdx> cc by [1-4] [05]
cc-by-nc        <spdx> cc by nc [1-4] [05]
cc-by-nc-nd     <spdx> cc by nc nd [1-4] [05]
cc-by-nc-sa     <spdx> cc by nc sa [1-4] [05]
cc-by-nd        <spdx> cc by nd [1-4] [05]
cc-by-sa        <spdx> cc by sa [1-4] [05]
cc0             <spdx> cc0 1 0
cddl            <spdx> cddl 1 [01]
epl-1.0         <spdx> epl 1 0
epl-2.0         <spdx> epl 2 0
eupl            <spdx> eupl 1 [0-2]
gfdl            <spdx> gfdl 1 [1-3]
gpl-2.0         <spdx> gpl 2 0
gpl-3.0         <spdx> gpl 3 0
isc             <spdx> isc
lgpl-2.0        <spdx> lgpl 2 0
lgpl-2.1        <spdx> lgpl 2 1
lgpl-3.0        <spdx> lgpl 3 0
mit             <spdx> mit
mit-0           <spdx> mit 0
mpl-1.1         <spdx> mpl 1 1
mpl-2.0         <spdx> mpl 2 0
ms-pl           <spdx> ms pl
ncsa            <spdx> ncsa
odbl            <spdx> odbl 1 0
ofl             <spdx> ofl 1 [01]
postgresql      <spdx> postgresql
python          <spdx> (?:python|psf) 2 0
unlicense       <spdx> unlicense
wtfpl           <spdx> wtfpl
zlib            <spdx> zlib
cc-by           <ccurl> by [1-4] [05]
cc-by-nc        <ccurl> by nc [1-4] [05]
cc-by-nc-nd     <ccurl> by (?:nc nd|nd nc) [1-4] [05]
cc-by-nc-sa     <ccurl> by nc sa [1-4] [05]
cc-by-nd        <ccurl> by nd [1-4] [05]
cc-by-sa        <ccurl> by sa [1-4] [05]
cc0             CREATIVECOMMONS org publicdomain zero
public-domain   CREATIVECOMMONS org publicdomain mark
apache-2.0      APACHE org licenses license 2 0
agpl            GNU org licenses agpl
agpl-3.0        GNU org licenses agpl 3 0
gfdl            GNU org (?:licenses|copyleft) fdl
gpl             GNU org (?:licenses|copyleft) gpl
gpl-2.0         GNU org licenses (?:old licenses )?gpl 2 0
gpl-3.0         GNU org licenses gpl 3 0
lgpl            GNU org licenses lgpl
lgpl-2.1        GNU org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0        GNU org licenses lgpl 3 0
bsd-2-clause    <osi> bsd 2 clause
bsd-3-clause    <osi> bsd 3 clause
isc             <osi> isc
mit             <osi> mit
bsl-1.0         BOOST org license 1 0 txt
epl-1.0         ECLIPSE org legal epl v10
epl-2.0         ECLIPSE org legal epl (?:2 0|v20)
mpl-2.0         MOZILLA org mpl 2 0
odbl            OPENDATACOMMONS org licenses odbl
odc-by          OPENDATACOMMONS org licenses by
pddl            OPENDATACOMMONS org licenses pddl
ofl             scripts SIL org ofl
ogl-uk          NATIONALARCHIVES gov uk doc open government licence
unlicense       UNLICENSE org
"""

# Sentences from the license texts and from their standard notices.
_LICENSE_TEXTS = r"""
mit             permission is HEREBY granted free of charge to any person obtaining a copy of this software
bsl-1.0         permission is HEREBY granted free of charge to any person or organization obtaining a copy of the software
ofl             permission is HEREBY granted free of charge to any person obtaining a copy of the font software
unicode         permission is HEREBY granted free of charge to any person obtaining a copy of (?:the unicode )?data files
0bsd            distribute this software for any purpose with or without fee is HEREBY granted the software is provided
isc             distribute this software for any purpose with or without fee is HEREBY granted provided that
postgresql      for any purpose without fee and without a written agreement is HEREBY granted
hpnd            software and its documentation for any purpose (?:and without fee is HEREBY granted|is HEREBY granted without fee)
bsd             REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd-3-clause    nor the names of (?:its|their) contributors may be used to ENDORSE or promote products
bsd-4-clause    all advertising materials MENTIONING features or use of this software must display
apache-2.0      licensed to the APACHE software foundation asf under one or more contributor license agreements
apache-1.1      this product includes software developed by the APACHE software foundation
openssl         this product includes software developed by the OPENSSL project
zlib            the origin of this software must not be MISREPRESENTED
unlicense       this is free and UNENCUMBERED software released into the public domain
mpl-2.0         if a copy of the MPL was not distributed with this file
gpl-3.0         the gnu general public <license> is a free COPYLEFT <license> for software
agpl-3.0        the gnu affero general public <license> is a free COPYLEFT <license> for software
gfdl            with no INVARIANT sections (?:with )?no front cover texts
fsfap           are permitted in any medium without ROYALTY provided the copyright notice and this notice are preserved
json            the software shall be used for good not EVIL
beerware        you think this stuff is worth it you can buy me a BEER in return
cc0             (?:has|have) WAIVED all copyright and related or neighbou?ring rights
lppl            may be distributed and or modified under the conditions of the LATEX project
artistic        under the same terms as PERL(?: 5)? itself
us-government   work of the (?:united states|u s|us) (?:federal )?government and is not subject to COPYRIGHT
proprietary     (?:UNAUTHORIZED|UNAUTHORISED) copying of this file via any medium is strictly prohibited
proprietary     no part of this (?:publication|book|document|work|website) may be REPRODUCED
proprietary     may not be (?:published broadcast rewritten or|copied or) REDISTRIBUTED
"""

# License names. A versioned match contains the unversioned one and therefore suppresses it.
_LICENSE_NAMES = r"""
cc-by-nc-nd     <cc> <nc> <nd>
cc-by-nc-sa     <cc> <nc> <sa>
cc-by-nc        <cc> <nc>
cc-by-nd        <cc> <nd>
cc-by-sa        <cc> <sa>
cc-by           <cc> (?:<v>[1-4] [05]|<license>)
cc0             CC0 (?:1 0|universal|<license>|public domain)
cc0             (?:CC|creative COMMONS) zero
agpl-3.0        (?:gnu )?AFFERO general public <license> <fsf><v>3
agpl            (?:gnu )?AFFERO (?:general public <license>|gpl)
lgpl-3.0        (?:gnu )?LESSER general public <license> <fsf><v>3
lgpl-2.1        (?:gnu )?LESSER general public <license> <fsf><v>2 1
lgpl-2.0        (?:gnu )?library GENERAL public <license> <fsf><v>2
lgpl            (?:gnu )?(?:lesser|library) (?:GENERAL public <license>|GPL)
gpl-3.0         (?:gnu )?GENERAL public <license> (?:gpl )?<fsf><v>3
gpl-2.0         (?:gnu )?GENERAL public <license> (?:gpl )?<fsf><v>2
gpl-1.0         (?:gnu )?GENERAL public <license> <fsf>version 1
gpl-3.0         version 3 of the GNU general public <license>
gpl-2.0         version 2 of the GNU general public <license>
gpl             GNU (?:general public <license>|gpl)
agpl-3.0        (?:gnu )?(?:AGPLV3|AGPL3|AGPL <v>3)
lgpl-3.0        (?:gnu )?(?:LGPLV3|LGPL3|LGPL <v>3)
lgpl-2.1        (?:gnu )?(?:LGPLV2|LGPL <v>2) 1
gpl-3.0         (?:gnu )?(?:GPLV3|GPL3|GPL <v>3)
gpl-2.0         (?:gnu )?(?:GPLV2|GPL2|GPL <v>2)
gfdl            GNU free documentation <license>
apache-2.0      APACHE (?:software )?<license> <v>2(?: 0)?
apache-2.0      APACHE <v>2(?: 0)? licen[cs]ed?
apache-1.1      APACHE (?:software )?<license> <v>1 1
apache          APACHE (?:software )?<license>
mit-0           MIT no attribution
mit             MIT (?:x11 |expat |style )?licen[cs]ed?
mit             (?:licen[cs]ed|released|distributed) under (?:the terms of )?(?:the )?MIT
mit             EXPAT <license>
x11             X11 <license>
0bsd            (?:BSD zero clause|zero clause BSD)(?: <license>)?
bsd-2-clause    (?:BSD (?:2|two) clause|(?:2|two) clause BSD)(?: <license>)?
bsd-2-clause    (?:simplified BSD|FREEBSD) <license>
bsd-3-clause    (?:BSD (?:3|three) clause|(?:3|three) clause BSD)(?: <license>)?
bsd-3-clause    (?:new|modified|revised) BSD <license>
bsd-4-clause    (?:BSD (?:4|four) clause|(?:4|four) clause BSD|original BSD) <license>
bsd             BSD (?:style |like )?licen[cs]ed?
isc             ISC <license>
mpl-2.0         (?:MOZILLA public <license>|MPL) <v>2 0
mpl-1.1         (?:MOZILLA public <license>|MPL) <v>1 1
mpl             MOZILLA public <license>
npl             NETSCAPE public <license>
epl-2.0         ECLIPSE public <license> <v>2 0
epl-1.0         ECLIPSE public <license> <v>1 0
epl             ECLIPSE public <license>
edl             ECLIPSE distribution <license>
cddl            common development and DISTRIBUTION <license>
cpl             common public (?:LICENSE|LICENCE)
cpal            common public ATTRIBUTION <license>
ipl             IBM public <license>
eupl            european UNION public <license>
eupl            EUPL <v>1 [0-2]
cecill          CECILL (?:b |c )?(?:free software )?<license>
cecill          licence CECILL
artistic-2.0    ARTISTIC <license> <v>2 0
artistic        (?:perl|clarified) ARTISTIC <license>
afl             ACADEMIC free <license>
osl             open SOFTWARE <license> <v>[1-3] [01]
ecl             EDUCATIONAL community <license>
bsl-1.0         BOOST software <license>
zlib            ZLIB (?:libpng )?<license>
python          PYTHON software foundation <license>
php             PHP <license> <v>3
ruby            under the (?:terms of the )?RUBY <license>
postgresql      POSTGRESQL <license>
openssl         OPENSSL <license>
openldap        OPENLDAP public <license>
ncsa            (?:university of illinois )?NCSA open source <license>
ms-pl           MICROSOFT public <license>
ms-rl           MICROSOFT reciprocal <license>
apsl            APPLE public source <license>
upl             universal PERMISSIVE <license>
zpl             ZOPE public <license>
w3c             W3C (?:software|document)(?: and document)?(?: notice and)? <license>
lppl            LATEX project public <license>
ofl             (?:sil )?open FONT <license>
mulan           MULAN (?:permissive software <license>|psl)
blueoak         blue OAK model <license>
sleepycat       SLEEPYCAT (?:public )?<license>
nasa            NASA open source agreement
unlicense       (?:under )?the UNLICENSE
wtfpl           WTFPL
beerware        (?:BEERWARE|beer WARE) <license>
sspl            SERVER side public <license>
busl-1.1        business source (?:LICENSE|LICENCE)
elastic         ELASTIC <license>
commons-clause  COMMONS clause (?:<license> condition|restriction)
polyform        POLYFORM (?:noncommercial|strict|shield|perimeter|small business|free trial)
hippocratic     HIPPOCRATIC <license>
openrail        (?:OPENRAIL|open RAIL m|responsible AI <license>)
odbl            open DATABASE <license>
odc-by          open data COMMONS attribution <license>
pddl            public domain DEDICATION and <license>
cdla            community data <license> AGREEMENT
ogl-uk          open GOVERNMENT licence <v>[1-3] 0
ogl-canada      open government licence CANADA
etalab          licence OUVERTE
dl-de           DATENLIZENZ deutschland
free-art        (?:free art (?:LICENSE|LICENCE)|licence art LIBRE)
opl             open PUBLICATION <license>
public-domain   (?:released|placed|dedicated|put) (?:in|into|to) the public DOMAIN
public-domain   this (?:work|file|code|image|text|software) is in the public DOMAIN
eula            end user <license> AGREEMENT
proprietary     (?:PROPRIETARY and confidential|confidential and PROPRIETARY)
reserved        alle rechte VORBEHALTEN
reserved        tous DROITS r[eéÉ]serv[eéÉ]s
reserved        todos los derechos RESERVADOS
reserved        todos os direitos RESERVADOS
reserved        tutti i diritti (?:sono )?RISERVATI
reserved        alle rechten VOORBEHOUDEN
"""

# Literal phrases that are always reported, regardless of context.
_PHRASES = r"""
cc-by           CC by
gpl             GENERAL public license
reserved        all rights RESERVED
"""

# Low-confidence mentions suggesting that license terms apply.
_MENTIONS = r"""
agpl            AGPL
lgpl            LGPL
gpl             GPL
gfdl            GFDL
cddl            CDDL
odbl            ODBL
cc0             CC0
cc              creative COMMONS
cc              some rights RESERVED
copyleft        COPYLEFT
public-domain   public DOMAIN
public-domain   no rights RESERVED
copyright       COPYRIGHT (?:c |© ?)?(?:19|20)[0-9]{2}
non-commercial  for (?:personal (?:and )?)?(?:NONCOMMERCIAL|non COMMERCIAL) (?:use|purposes) only
no-ai-training  (?:may|must) not be used (?:to train|for training) (?:AI|ARTIFICIAL intelligence)
by-permission   (?:REPRINTED|REPRODUCED) (?:with|by) (?:kind )?permission
"""

RULES = (
    *_parse_rules(4, 0.0, _NEGATIONS),
    *_parse_rules(3, 1.0, _SPDX_IDENTIFIERS),
    *_parse_rules(3, 0.95, _LICENSE_TEXTS),
    *_parse_rules(2, 0.85, _LICENSE_NAMES),
    *_parse_rules(1, 0.6, _PHRASES, pinned=True),
    *_parse_rules(1, 0.4, _MENTIONS),
)
