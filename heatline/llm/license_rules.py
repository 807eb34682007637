"""License detection rules, in priority order.

Each pattern is a Java regular expression that matches whole words in text normalized to lowercase
words separated by single spaces: "GPL-3.0" becomes ``gpl 3 0``. A rule's keyword is a word that
every match contains. Each table below has one rule per line: label, keyword and pattern.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A license pattern and the confidence that a matching text is under that license."""

    label: str
    keyword: str
    pattern: str
    confidence: float


# Macros for regex fragments shared by many patterns.
_PATTERN_MACROS = {
    "<v>": "(?:version |ver |v ?)?",
    "<license>": "licen[cs]e",
    "<later>": "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "<fsf>": "(?:as published by the free software foundation (?:either )?)?",
    "<cc>": "(?:creative commons )?attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
    "<edition>": "(?: [1-4] [05])?",
    "<granted>": "(?:licen[cs]ed|released|distributed|available|published) under (?:the |an? )?",
}

# Excerpts from license texts and standard notices.
_LICENSE_TEXT_TABLE = r"""
mit            permission      permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0        permission      permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1        font            to any person obtaining a copy of the font software
unicode        unicode         to any person obtaining a copy of the unicode data files
ncsa           deal            to deal with the software without restriction
x11            consortium      the name of the x consortium shall not be used in advertising
json           evil            the software shall be used for good not evil
isc            fee             distribute this software for any purpose with or without fee is hereby granted provided that
0bsd           fee             for any purpose with or without fee is hereby granted the software is provided
postgresql     fee             for any purpose without fee and without a written agreement is hereby granted
hpnd           fee             and its documentation for any purpose and without fee is hereby granted
bsd-4-clause   advertising     all advertising materials mentioning features or use of this software must display
bsd-3-clause   endorse         may (?:not )?be used to endorse or promote products derived from this software
bsd            redistribution  redistribution and use in source and binary forms with or without modification are permitted
zlib           misrepresented  the origin of this software must not be misrepresented
unlicense      unencumbered    this is free and unencumbered software released into the public domain
apache-2.0     asf             licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0     apache          apache license version 2 0 january 2004
mpl-2.0        mozilla         this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1        mozilla         the contents of this file are subject to the mozilla public license version 1 1
gpl-3.0        copyleft        the gnu general public license is a free copyleft license for software
agpl-3.0       affero          the gnu affero general public license is a free copyleft license
gfdl           invariant       with no invariant sections no front cover texts
cc0-1.0        waived          has waived all copyright and related or neighbou?ring rights
fsfap          royalty         are permitted in any medium without royalty provided the copyright notice
beerware       beer            you can buy me a beer in return
blessing       blessing        in place of a legal notice here is a blessing
wtfpl          want            do what the \S+ you want to public <license>
artistic-1.0   perl            under the same terms as perl itself
ruby           ruby            under the same terms as ruby(?: itself)?
ogl-uk         sector          contains public sector information licensed under the open government licence
public-domain  restrictions    identified as being free of known restrictions under copyright law
"""

# URLs where the licenses are published.
_URL_TABLE = r"""
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd<edition>
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa<edition>
cc-by-nc       creativecommons  creativecommons org licenses by nc<edition>
cc-by-nd       creativecommons  creativecommons org licenses by nd<edition>
cc-by-sa       creativecommons  creativecommons org licenses by sa<edition>
cc-by          creativecommons  creativecommons org licenses by<edition>
cc0-1.0        creativecommons  creativecommons org publicdomain zero(?: 1 0)?
public-domain  creativecommons  creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-2.0     apache           apache org licenses license 2 0
agpl           gnu              gnu org licenses agpl
lgpl           gnu              gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)
gpl            gnu              gnu org (?:licenses (?:old licenses )?|copyleft )gpl
gfdl           gnu              gnu org (?:licenses|copyleft) fdl
mpl-2.0        mozilla          mozilla org (?:en us )?mpl 2 0
epl-1.0        eclipse          eclipse org legal epl v10
epl-2.0        eclipse          eclipse org legal epl (?:v20|2 0)
mit            opensource       opensource org licenses? mit(?: license)?
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
isc            opensource       opensource org licenses? isc
bsl-1.0        boost            boost org license 1 0
unlicense      unlicense        unlicense org
odbl-1.0       opendatacommons  opendatacommons org licenses odbl
odc-by-1.0     opendatacommons  opendatacommons org licenses by
pddl-1.0       opendatacommons  opendatacommons org licenses pddl
ofl-1.1        sil              scripts sil org ofl
lppl           latex            latex project org lppl
wtfpl          wtfpl            wtfpl net
"""

# License names and identifiers that specify a version or variant.
_VERSIONED_NAME_TABLE = r"""
agpl-3.0-or-later  affero        (?:gnu )?affero general public <license> <fsf><v>3(?: 0)?(?: of the <license>)? <later>
agpl-3.0           affero        (?:gnu )?affero general public <license> <fsf><v>3(?: 0)?
agpl-3.0-or-later  agpl          agpl <v>3(?: 0)? <later>
agpl-3.0           agpl          agpl <v>3(?: 0)?
agpl-3.0           agplv3        agplv3
lgpl-3.0-or-later  lesser        (?:gnu )?lesser general public <license> <fsf><v>3(?: 0)?(?: of the <license>)? <later>
lgpl-2.1-or-later  lesser        (?:gnu )?lesser general public <license> <fsf><v>2 1(?: of the <license>)? <later>
lgpl-3.0           lesser        (?:gnu )?lesser general public <license> <fsf><v>3(?: 0)?
lgpl-2.1           lesser        (?:gnu )?lesser general public <license> <fsf><v>2 1
lgpl-2.0           library       (?:gnu )?library general public <license> <fsf><v>2(?: 0)?
lgpl-3.0-or-later  lgpl          lgpl <v>3(?: 0)? <later>
lgpl-2.1-or-later  lgpl          lgpl <v>2 1 <later>
lgpl-3.0           lgpl          (?:gnu )?lgpl <v>3(?: 0)?
lgpl-2.1           lgpl          (?:gnu )?lgpl <v>2 1
lgpl-3.0           lgplv3        lgplv3
lgpl-2.1           lgplv2        lgplv2 1
gpl-3.0-or-later   gnu           gnu general public <license> <fsf><v>3(?: 0)?(?: of the <license>)? <later>
gpl-2.0-or-later   gnu           gnu general public <license> <fsf><v>2(?: 0)?(?: of the <license>)? <later>
gpl-3.0            gnu           gnu general public <license> <fsf><v>3(?: 0)?
gpl-2.0            gnu           gnu general public <license> <fsf><v>2(?: 0)?
gpl-1.0            gnu           gnu general public <license> <fsf>version 1
gpl-3.0            gnu           version 3 of the gnu general public <license>
gpl-2.0            gnu           version 2 of the gnu general public <license>
gpl-3.0-or-later   gpl           (?:gnu )?gpl <v>3(?: 0)? <later>
gpl-2.0-or-later   gpl           (?:gnu )?gpl <v>2(?: 0)? <later>
gpl-3.0            gpl           (?:gnu )?gpl <v>3(?: 0)?
gpl-2.0            gpl           (?:gnu )?gpl <v>2(?: 0)?
gpl-3.0-or-later   gplv3         gplv3 <later>
gpl-2.0-or-later   gplv2         gplv2 <later>
gpl-3.0            gplv3         gplv3
gpl-2.0            gplv2         gplv2
gfdl-1.3           gnu           gnu free documentation <license> <v>1 3
gfdl-1.2           gnu           gnu free documentation <license> <v>1 2
gfdl-1.3           gfdl          gfdl <v>1 3
apache-2.0         apache        apache (?:software )?<license> <v>2(?: 0)?
apache-1.1         apache        apache (?:software )?<license> <v>1 1
apache-2.0         apache        apache <v>2(?: 0)? <license>
apache-2.0         apache        (?:identifier |<license> |<granted>)apache <v>2 0
mpl-2.0            mozilla       mozilla public <license> <v>2(?: 0)?
mpl-1.1            mozilla       mozilla public <license> <v>1 1
mpl-2.0            mpl           mpl <v>2 0
mpl-1.1            mpl           mpl <v>1 1
epl-2.0            eclipse       eclipse public <license> <v>2 0
epl-1.0            eclipse       eclipse public <license> <v>1 0
epl-2.0            epl           epl <v>2 0
epl-1.0            epl           epl <v>1 0
eupl-1.2           eupl          eupl <v>1 2
eupl-1.1           eupl          eupl <v>1 1
cddl-1.1           cddl          cddl <v>1 1
cddl-1.0           cddl          cddl <v>1 0
bsd-4-clause       bsd           (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: <license>)?
bsd-3-clause       bsd           (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <license>)?
bsd-2-clause       bsd           (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <license>)?
0bsd               bsd           (?:bsd zero clause|zero clause bsd)(?: <license>)?
bsd-4-clause       bsd           (?:original|old) bsd <license>
bsd-3-clause       bsd           (?:new|modified|revised) bsd <license>
bsd-2-clause       bsd           simplified bsd <license>
bsd-2-clause       freebsd       freebsd <license>
0bsd               0bsd          0bsd
mit-0              attribution   mit no attribution(?: <license>)?
mit                spdx          spdx license identifier mit
isc                spdx          spdx license identifier isc
zlib               spdx          spdx license identifier zlib
artistic-2.0       artistic      artistic (?:<license> )?<v>2 0
artistic-1.0       artistic      artistic (?:<license> )?<v>1 0
afl-3.0            academic      academic free <license> <v>3 0
osl-3.0            software      open software <license> <v>3 0
lppl-1.3           latex         latex project public <license> (?:either )?<v>1 3c?
cecill-2.1         cecill        cecill <v>2 1
cecill-b           cecill        cecill b
cecill-c           cecill        cecill c
cc-by-nc-nd        cc            cc by nc nd<edition>
cc-by-nc-sa        cc            cc by nc sa<edition>
cc-by-nc           cc            cc by nc<edition>
cc-by-nd           cc            cc by nd<edition>
cc-by-sa           cc            cc by sa<edition>
cc-by              cc            cc by [1-4] [05]
cc-by-nc-nd        attribution   <cc> <nc> <nd><edition>
cc-by-nc-sa        attribution   <cc> <nc> <sa><edition>
cc-by-nc           attribution   <cc> <nc><edition>
cc-by-nd           attribution   <cc> <nd><edition>
cc-by-sa           attribution   <cc> <sa><edition>
cc-by              attribution   creative commons attribution<edition>
cc-by              attribution   attribution [1-4] [05] (?:international|unported|generic)
cc-by-nc           namensnennung namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa           namensnennung namensnennung weitergabe unter gleichen bedingungen
cc-by-nd           namensnennung namensnennung keine bearbeitung(?:en)?
cc-by-nc           attribution   <cc> pas d[ ’]utilisation commerciale
cc-by-sa           attribution   <cc> partage dans les mêmes conditions
cc-by-nd           attribution   <cc> pas de modification
cc-by-nc           atribución    atribución no ?comercial
cc-by-sa           atribución    atribución compartir ?igual
cc-by-nd           atribución    atribución sin ?derivadas
cc0-1.0            cc0           cc0(?: 1 0)?(?: universal)?
cc0-1.0            commons       creative commons zero
cdla-permissive    cdla          cdla permissive
cdla-sharing       cdla          cdla sharing
busl-1.1           business      business source <license>(?: <v>1 1)?
elastic-2.0        elastic       elastic <license> <v>2(?: 0)?
polyform-nc        polyform      polyform noncommercial
polyform-shield    polyform      polyform shield
ogl-uk-3.0         government    open government licence <v>3(?: 0)?
ogl-canada         government    open government licence canada
dl-de-by-2.0       datenlizenz   datenlizenz deutschland namensnennung
dl-de-zero-2.0     datenlizenz   datenlizenz deutschland zero
"""

# Unversioned names of the four most common licenses.
_COMMON_NAME_TABLE = r"""
gpl     gnu     gnu general public license
apache  apache  apache license
cc-by   cc      cc by
mit     license mit license
"""

# Other unversioned license names.
_NAME_TABLE = r"""
agpl            affero      (?:gnu )?affero (?:general public <license>|gpl)
agpl            agpl        agpl
lgpl            general     (?:gnu )?(?:lesser|library) general public <license>
lgpl            lgpl        lgpl
gpl             gnu         gnu (?:general public licence|public <license>|gpl)
gpl             gpl         <granted>gpl|gpl <license>d?
gpl             publique    licence publique générale gnu
gpl             gnu         licencia pública general (?:de )?gnu
gfdl            gnu         gnu (?:free documentation <license>|fdl)
gfdl            gfdl        gfdl
apache          apache      apache (?:software <license>|licence|licensed|lizenz)
mit             licence     mit licence|licence mit
mit             licensed    mit licensed
mit             licencia    licencia mit
mit             under       <granted>mit
mit             expat       expat <license>
x11             x11         x11 <license>
bsd             bsd         bsd (?:style |like )?<license>d?
isc             isc         isc <license>d?
zlib            zlib        zlib (?:libpng )?<license>
bsl-1.0         boost       boost software <license>(?: <v>1 0)?
unlicense       unlicense   unlicense
wtfpl           wtfpl       wtfpl
mpl             mozilla     mozilla public <license>
npl             netscape    netscape public <license>
epl             eclipse     eclipse public <license>
edl             eclipse     eclipse distribution <license>
cpl             common      common public <license>
cpal            common      common public attribution <license>
cddl            common      common development and distribution <license>
ipl             ibm         ibm public <license>
eupl            european    european union public <license>
ms-pl           microsoft   microsoft public <license>
ms-rl           microsoft   microsoft reciprocal <license>
apsl            apple       apple public source <license>
artistic        artistic    (?:perl|the) artistic <license>
afl             academic    academic free <license>
osl             software    open software <license>
upl             permissive  universal permissive <license>
ecl             educational educational community <license>
ncsa            ncsa        ncsa open source <license>
nasa-1.3        nasa        nasa open source agreement
psf             python      python software foundation <license>
php             php         php <license>
postgresql      postgresql  postgresql <license>
openssl         openssl     openssl <license>
openldap        openldap    openldap public <license>
zpl             zope        zope public <license>
sleepycat       sleepycat   sleepycat <license>
vim             vim         vim <license>
w3c             w3c         w3c (?:software|document) (?:notice and )?<license>
lppl            latex       latex project public <license>
ofl-1.1         font        (?:sil )?open font <license>
mulanpsl        mulan       mulan (?:psl|permissive software <license>)
blueoak-1.0     oak         blue oak model <license>
cern-ohl        cern        cern (?:ohl|open hardware <license>)
sspl            server      server side public <license>
commons-clause  commons     commons clause (?:<license>|restriction)
hippocratic     hippocratic hippocratic <license>
openrail        openrail    openrail(?: m)?
openrail        responsible responsible ai <license>
odbl-1.0        database    open database <license>
odbl-1.0        odbl        odbl
odc-by-1.0      commons     open data commons attribution <license>
pddl-1.0        dedication  public domain dedication and <license>
cdla            community   community data <license> agreement
ogl-uk          government  open government licence
etalab          ouverte     licence ouverte
fal             art         free art <license>|licence art libre
opl             publication open publication <license>
cc              commons     creative commons (?:public )?<license>d?
"""

# Statements that waive or reserve rights without naming a license.
_RIGHTS_STATEMENT_TABLE = r"""
public-domain   domain        (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain   domain        this (?:work|file|code|text|software|document) is in the public domain
public-domain   government    work of the (?:united states|u s) (?:federal )?government
public-domain   gemeinfrei    (?:ist|sind) gemeinfrei
public-domain   domaine       (?:est|placé|placée) dans le domaine public
public-domain   dominio       (?:es de|está en el) dominio público
no-ai-training  train         (?:may|must|shall) not be used to train (?:ai|artificial intelligence|machine learning|language models?)
no-ai-training  mining        rights (?:are reserved including those )?for text and data mining
non-commercial  commercial    for (?:personal (?:and )?)?non commercial (?:use|purposes) only
non-commercial  commercial    commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted)
research-only   research      for (?:academic )?research (?:use|purposes) only
proprietary     reserved      all rights (?:are )?reserved
proprietary     vorbehalten   alle rechte vorbehalten
proprietary     droits        tous droits r[ée]serv[ée]s
proprietary     derechos      todos los derechos reservados
proprietary     direitos      todos os direitos reservados
proprietary     diritti       tutti i diritti (?:sono )?riservati
proprietary     voorbehouden  alle rechten voorbehouden
proprietary     prawa         wszelkie prawa zastrzeżone
proprietary     защищены      [Вв]се права защищены
proprietary     reproduced    no part of this (?:publication|book|document|work|website) may be reproduced
proprietary     prohibited    unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:of this \S+ )?(?:via any medium )?is (?:strictly )?prohibited
proprietary     rewritten     may not be published broadcast rewritten or redistributed
proprietary     confidential  proprietary and confidential|confidential and proprietary
proprietary     agreement     end user <license> agreement
cc              reserved      some rights reserved
"""


def parse_rules(table: str, confidence: float) -> list[Rule]:
    """Expand macros in a table and parse each line (label, keyword, pattern) into a rule."""
    for macro, pattern in _PATTERN_MACROS.items():
        table = table.replace(macro, pattern)
    return [
        Rule(*line.split(None, 2), confidence) for line in table.strip().splitlines()
    ]


COMMON_NAME_RULES = tuple(parse_rules(_COMMON_NAME_TABLE, 0.7))

RULES = (
    *parse_rules(_LICENSE_TEXT_TABLE, 1.0),
    *parse_rules(_VERSIONED_NAME_TABLE, 0.9),
    *parse_rules(_URL_TABLE, 0.85),
    *COMMON_NAME_RULES,
    *parse_rules(_NAME_TABLE, 0.7),
    *parse_rules(_RIGHTS_STATEMENT_TABLE, 0.5),
)
