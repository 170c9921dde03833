"""Detection rules for the license scan: names, URLs and well-known text of public licenses.

Each line holds a label, a keyword and a pattern. Patterns are regular expressions over lowercase words separated by
single spaces, so "GPL-2.0" becomes ``gpl 2 0``, and they match whole words only. ``\\S+`` matches any word. The keyword
is a word that every match contains. Labels follow the SPDX identifiers where a version is known.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Rule types ranked by strength of evidence. A denial reports no license and suppresses matches within its span."""

    MENTION = 0
    NAME = 1
    VARIANT = 2
    ADDRESS = 3
    WORDING = 4
    DENIAL = 5


CONFIDENCE = dict(zip(Priority, (0.3, 0.6, 0.8, 0.9, 1.0, 0.0), strict=True))


class Rule(NamedTuple):
    """A detection rule. Base rule matches are always reported, even when another detection suppresses them."""

    label: str
    keyword: str
    pattern: str
    priority: Priority
    is_base: bool = False


_BASE = r"""
gpl                 gnu             gnu general public license
apache              apache          apache license
cc-by               cc              cc by
mit                 mit             mit license
"""

_DENIALS = r"""
denial              not             not (licen[cs]ed|released|distributed|available) under (the |an? )?(gnu )?[al]?gpl(v?\d| v?\d( \d)?)?
denial              not             not (licen[cs]ed|released|distributed|available) under (\S+ ){1,5}?licen[cs]e
denial              not             not (licen[cs]ed|released|distributed|available) under (an? )?(cc by|creative commons)
denial              longer          no longer (licen[cs]ed|released|distributed|available) under (\S+ ){1,5}?licen[cs]e
denial              incompatible    incompatible with the ((gnu )?[al]?gpl|(\S+ ){1,4}?licen[cs]e)
denial              nicht           nicht unter der (\S+ ){1,4}?(lizenz|license)
"""

_LICENSE_TEXTS = r"""
mit                 hereby          permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0             organization    permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1             font            to any person obtaining a copy of the font software
unicode             unicode         to any person obtaining a copy of (the )?unicode data files
isc                 fee             permission to use copy modify and (or )?distribute this software for any purpose with or without fee
postgresql          fee             for any purpose without fee and without a written agreement is hereby granted
hpnd                fee             for any purpose and without fee is hereby granted provided that the above copyright notice
bsd                 redistribution  redistribution and use in source and binary forms with or without modification
bsd-3-clause        endorse         may (not )?be used to endorse or promote products derived from this software
bsd-4-clause        advertising     all advertising materials mentioning features or use of this software
x11                 consortium      the name of the x consortium shall not be used in advertising
zlib                misrepresented  the origin of this software must not be misrepresented
unlicense           unencumbered    this is free and unencumbered software released into the public domain
beerware            beer            you can buy me a beer in return
json                evil            the software shall be used for good not evil
sqlite-blessing     disclaims       the author disclaims copyright to this source code
fsfap               royalty         are permitted in any medium without royalty provided the copyright notice
fsful               unlimited       the free software foundation gives unlimited permission to copy
apache-2.0          asf             licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0          reproduction    terms and conditions for use reproduction and distribution
apache-1.1          apache          this product includes software developed by the apache software foundation
gpl-3.0             copyleft        the gnu general public license is a free copyleft license for software
agpl-3.0            affero          the gnu affero general public license is a free copyleft license
gpl-2.0-or-later    later           gnu general public licen[cs]e as published by the free software foundation either version 2 (of the licen[cs]e )?or at your option any later version
gpl-3.0-or-later    later           gnu general public licen[cs]e as published by the free software foundation either version 3 (of the licen[cs]e )?or at your option any later version
lgpl-2.1-or-later   later           lesser general public licen[cs]e as published by the free software foundation either version 2 1 (of the licen[cs]e )?or at your option any later version
lgpl-3.0-or-later   later           lesser general public licen[cs]e as published by the free software foundation either version 3 (of the licen[cs]e )?or at your option any later version
agpl-3.0-or-later   later           affero general public licen[cs]e as published by the free software foundation either version 3 (of the licen[cs]e )?or at your option any later version
gfdl                invariant       with no invariant sections no front cover texts and no back cover texts
classpath-exception independent     give you permission to link this library with independent modules
mpl-2.0             mpl             if a copy of the mpl was not distributed with this file
epl                 accompanying    the accompanying program is provided under the terms of this eclipse public license
openssl             openssl         this product includes software developed by the openssl project
php                 php             this product includes php software freely available from
cc0-1.0             waived          has waived all copyright and related or neighbou?ring rights
cc0-1.0             dedicated       dedicated all copyright and related and neighbou?ring rights to this \S+ to the public domain
public-domain-mark  restrictions    free of known (copyright restrictions|restrictions under copyright law)
us-government       government      is a work of the (united states|u s|us) (federal )?government
gutenberg           ebook           this ebook is for the use of anyone anywhere
proprietary         reproduced      no part of this (\S+ ){1,2}may be reproduced
proprietary         prohibited      unauthori[sz]ed (copying|reproduction|distribution|use) (\S+ ){0,8}?is (strictly )?prohibited
proprietary         rewritten       may not be published broadcast rewritten or redistributed
"""

_IDENTIFIERS = r"""
mit                 spdx            spdx license identifier mit
mit-0               spdx            spdx license identifier mit 0
apache-2.0          spdx            spdx license identifier apache 2 0
isc                 spdx            spdx license identifier isc
0bsd                spdx            spdx license identifier 0bsd
bsd-2-clause        spdx            spdx license identifier bsd 2 clause
bsd-3-clause        spdx            spdx license identifier bsd 3 clause
bsd-4-clause        spdx            spdx license identifier bsd 4 clause
gpl-2.0             spdx            spdx license identifier gpl 2 0
gpl-2.0-or-later    spdx            spdx license identifier gpl 2 0 or later
gpl-3.0             spdx            spdx license identifier gpl 3 0
gpl-3.0-or-later    spdx            spdx license identifier gpl 3 0 or later
lgpl-2.1            spdx            spdx license identifier lgpl 2 1
lgpl-3.0            spdx            spdx license identifier lgpl 3 0
agpl-3.0            spdx            spdx license identifier agpl 3 0
mpl-2.0             spdx            spdx license identifier mpl 2 0
epl-2.0             spdx            spdx license identifier epl 2 0
eupl-1.2            spdx            spdx license identifier eupl 1 2
bsl-1.0             spdx            spdx license identifier bsl 1 0
busl-1.1            spdx            spdx license identifier busl 1 1
cc0-1.0             spdx            spdx license identifier cc0 1 0
unlicense           spdx            spdx license identifier unlicense
zlib                spdx            spdx license identifier zlib
proprietary         spdx            spdx license identifier (unlicensed|licenseref proprietary)
cc-by               creativecommons creativecommons org licenses by
cc-by-sa            creativecommons creativecommons org licenses by sa
cc-by-nd            creativecommons creativecommons org licenses by nd
cc-by-nc            creativecommons creativecommons org licenses by nc
cc-by-nc-sa         creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd         creativecommons creativecommons org licenses by (nc nd|nd nc)
cc0-1.0             creativecommons creativecommons org publicdomain zero
public-domain-mark  creativecommons creativecommons org publicdomain mark
apache-2.0          apache          apache org licenses license 2 0
gpl                 gnu             gnu org (licenses|copyleft) gpl
gpl-2.0             gnu             gnu org licenses (old licenses )?gpl 2 0
gpl-3.0             gnu             gnu org licenses gpl 3 0
lgpl                gnu             gnu org (licenses (old licenses )?lgpl|copyleft lesser)
agpl                gnu             gnu org licenses agpl
gfdl                gnu             gnu org (licenses|copyleft) fdl
mit                 opensource      opensource org licenses? mit
bsd                 opensource      opensource org licenses? bsd license
bsd-2-clause        opensource      opensource org licenses? bsd 2 clause
bsd-3-clause        opensource      opensource org licenses? bsd 3 clause
isc                 opensource      opensource org licenses? isc
mpl-2.0             mozilla         mozilla org (en us )?mpl 2 0
epl-1.0             eclipse         eclipse org legal epl v10
epl-2.0             eclipse         eclipse org legal epl (2 0|v20)
bsl-1.0             boost           boost org license 1 0
unlicense           unlicense       unlicense org
wtfpl               wtfpl           wtfpl net
ofl                 sil             scripts sil org ofl
odbl                opendatacommons opendatacommons org licenses odbl
odc-by              opendatacommons opendatacommons org licenses by
pddl                opendatacommons opendatacommons org licenses pddl
ogl-uk              nationalarchives nationalarchives gov uk doc open government licence
lppl                latex           latex project org lppl
"""

_VARIANTS = r"""
apache-2.0          apache          apache (software )?(licen[cs]e |lizenz )?(version |v |v)?2 0
apache-2.0          apache          apache (licen[cs]e (version |v)2|v?2 licen[cs]ed?)
apache-1.1          apache          apache (software )?licen[cs]e (version |v |v)?1 1
apache-1.0          apache          apache (software )?licen[cs]e (version |v |v)?1 0
gpl-1.0             general         general public licen[cs]e (gpl )?(version |v |v)1
gpl-2.0             general         general public licen[cs]e (gpl )?(version |v |v)2
gpl-3.0             general         general public licen[cs]e (gpl )?(version |v |v)3
gpl-2.0             gnu             version 2 of the gnu general public licen[cs]e
gpl-3.0             gnu             version 3 of the gnu general public licen[cs]e
gpl-2.0             gpl             gpl (version |v |v)?2
gpl-3.0             gpl             gpl (version |v |v)?3
gpl-2.0-or-later    gpl             gpl (version |v |v)?2 (0 )?or (any )?(later|newer|higher)
gpl-3.0-or-later    gpl             gpl (version |v |v)?3 (0 )?or (any )?(later|newer|higher)
gpl-2.0             gplv2           gplv2
gpl-3.0             gplv3           gplv3
gpl-2.0-or-later    gplv2           gplv2 or (any )?later
gpl-3.0-or-later    gplv3           gplv3 or (any )?later
lgpl-2.0            library         library general public licen[cs]e (lgpl )?(version |v |v)2
lgpl-2.0            lesser          lesser general public licen[cs]e (lgpl )?(version |v |v)2
lgpl-2.1            lesser          lesser general public licen[cs]e (lgpl )?(version |v |v)2 1
lgpl-3.0            lesser          lesser general public licen[cs]e (lgpl )?(version |v |v)3
lgpl-2.1            lgpl            lgpl (version |v |v)?2 1
lgpl-3.0            lgpl            lgpl (version |v |v)?3
lgpl-2.1            lgplv2          lgplv2 1
lgpl-3.0            lgplv3          lgplv3
agpl-1.0            affero          affero general public licen[cs]e (agpl )?(version |v |v)1
agpl-3.0            affero          affero (general public licen[cs]e (agpl )?|gpl )(version |v |v)3
agpl-3.0            agpl            agpl (version |v |v)?3
agpl-3.0            agplv3          agplv3
gfdl-1.2            documentation   free documentation licen[cs]e (version |v |v)?1 2
gfdl-1.3            documentation   free documentation licen[cs]e (version |v |v)?1 3
mit-0               mit             mit (no attribution|0 licen[cs]e)
0bsd                bsd             (zero|0) clause bsd|bsd (zero|0) clause
bsd-2-clause        bsd             (two|2) clause bsd|bsd (two|2) clause
bsd-2-clause        simplified      simplified bsd licen[cs]e
bsd-3-clause        bsd             (three|3) clause bsd|bsd (three|3) clause
bsd-3-clause        bsd             (new|modified|revised) bsd licen[cs]e
bsd-4-clause        bsd             (four|4) clause bsd|bsd (four|4) clause|(original|old) bsd licen[cs]e
bsd-3-clause-clear  clear           clear bsd licen[cs]e|bsd 3 clause clear
mpl-1.1             mozilla         mozilla public licen[cs]e (version |v |v)?1 1
mpl-2.0             mozilla         mozilla public licen[cs]e (version |v |v)?2
mpl-1.1             mpl             mpl v?1 1
mpl-2.0             mpl             mpl v?2 0
epl-1.0             eclipse         eclipse public licen[cs]e (version |v |v)?1
epl-2.0             eclipse         eclipse public licen[cs]e (version |v |v)?2
cddl-1.0            cddl            cddl (version |v |v)?1 0
cddl-1.1            cddl            cddl (version |v |v)?1 1
eupl-1.1            eupl            eupl (version |v |v)?1 1
eupl-1.2            eupl            eupl (version |v |v)?1 2
artistic-1.0        artistic        artistic licen[cs]e (version |v |v)?1
artistic-2.0        artistic        artistic licen[cs]e (version |v |v)?2
afl-3.0             academic        academic free licen[cs]e (afl )?(version |v |v)?3
osl-3.0             open            open software licen[cs]e (osl )?(version |v |v)?3
ofl-1.1             font            open font licen[cs]e (version |v |v)?1 1
cecill-b            cecill          cecill b
cecill-c            cecill          cecill c
cecill-2.1          cecill          cecill (version |v |v)?2 1
cc-by-sa            cc              cc by sa
cc-by-nd            cc              cc by nd
cc-by-nc            cc              cc by nc
cc-by-nc-sa         cc              cc by nc sa
cc-by-nc-nd         cc              cc by (nc nd|nd nc)
cc-by-2.0           cc              cc by 2 0
cc-by-3.0           cc              cc by 3 0
cc-by-4.0           cc              cc by 4 0
cc-by-3.0           attribution     commons attribution (licen[cs]e )?3 0
cc-by-4.0           attribution     commons attribution (licen[cs]e )?4 0
cc-by-sa            attribution     attribution share ?alike
cc-by-nd            attribution     attribution no ?deriv(s|atives|ative works)
cc-by-nc            attribution     attribution non ?commercial
cc-by-nc-sa         attribution     attribution non ?commercial share ?alike
cc-by-nc-nd         attribution     attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-sa            namensnennung   namensnennung weitergabe unter gleichen bedingungen
cc-by-nd            namensnennung   namensnennung keine ?bearbeitung(en)?
cc-by-nc            namensnennung   namensnennung nicht ?kommerziell
cc-by-nc-sa         namensnennung   namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-nd         namensnennung   namensnennung nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-sa            partage         attribution partage dans les mêmes conditions
cc-by-nd            modification    attribution pas de modification
cc-by-nc            commerciale     attribution pas (d |d’)utilisation commerciale
cc-by-nc-sa         commerciale     attribution pas (d |d’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc-nd         commerciale     attribution pas (d |d’)utilisation commerciale pas de modification
cc-by-sa            atribución      atribución compartir ?igual
cc-by-nd            atribución      atribución sin ?(obras )?derivadas
cc-by-nc            atribución      atribución no ?comercial
cc-by-nc-sa         atribución      atribución no ?comercial compartir ?igual
cc-by-nc-nd         atribución      atribución no ?comercial sin ?(obras )?derivadas
cc0-1.0             cc0             cc0 (1 0|universal|licen[cs]e|public domain)
cc0-1.0             zero            (creative commons|cc) zero
public-domain-mark  mark            public domain mark
pddl                dedication      public domain dedication (and )?licen[cs]e
dl-de-by-2.0        datenlizenz     datenlizenz deutschland (– )?namensnennung
dl-de-zero-2.0      datenlizenz     datenlizenz deutschland (– )?zero
ogl-uk-3.0          government      open government licen[cs]e (version |v |v)3
ogl-canada          canada          open government licen[cs]e (– )?canada
elastic-2.0         elastic         elastic licen[cs]e (version |v |v)?2
polyform-nc         polyform        polyform non ?commercial
llvm-exception      llvm            llvm exceptions?
classpath-exception classpath       classpath exception
gcc-exception       gcc             gcc runtime library exception
"""

_NAMES = r"""
gpl                 general         general public licen[cs]e
gpl                 gnu             gnu (gpl|public licen[cs]e)
gpl                 générale        licence publique générale
gpl                 pública         licencia pública general
lgpl                lesser          (gnu )?lesser (gnu )?(general public licen[cs]e|gpl)
lgpl                library         (gnu )?library general public licen[cs]e
agpl                affero          (gnu )?affero (gnu )?(general public licen[cs]e|gpl)
gfdl                documentation   (gnu )?free documentation licen[cs]e
gfdl                dokumentation   gnu lizenz für freie dokumentation
apache              apache          apache (software licen[cs]e|licence|lizenz)|licen(ce|cia) apache
mit                 mit             mit (licence|licen[cs]ed|style licen[cs]e)|licen(ce|cia) mit
mit                 lizenz          (der|die|einer) mit lizenz
mit                 expat           expat licen[cs]e
x11                 x11             x11 licen[cs]e
isc                 isc             isc licen[cs]e
bsd                 bsd             bsd ((style|like) )?(licen[cs]ed?|lizenz)|licen(ce|cia) bsd
bsd-2-clause        freebsd         freebsd licen[cs]e
mpl                 mozilla         mozilla public licen[cs]e
npl                 netscape        netscape public licen[cs]e
epl                 eclipse         eclipse public licen[cs]e
edl                 eclipse         eclipse distribution licen[cs]e
cpl                 common          common public licen[cs]e
cpal                attribution     common public attribution licen[cs]e
cddl                development     common development and distribution licen[cs]e
eupl                european        european union public licen[cs]e
cecill              cecill          cecill licen[cs]e|licence cecill
artistic            artistic        artistic licen[cs]e
perl                perl            same terms as perl itself
psf                 python          python software foundation licen[cs]e
php                 php             php licen[cs]e
ruby                ruby            ruby (s )?licen[cs]e
postgresql          postgresql      postgresql licen[cs]e
openssl             openssl         openssl licen[cs]e
openldap            openldap        openldap public licen[cs]e
zlib                zlib            zlib (libpng )?licen[cs]e
bsl-1.0             boost           boost software licen[cs]e
ncsa                ncsa            ncsa open source licen[cs]e
afl                 academic        academic free licen[cs]e
osl                 open            open software licen[cs]e
ecl                 educational     educational community licen[cs]e
upl                 permissive      universal permissive licen[cs]e
ms-pl               microsoft       microsoft public licen[cs]e
ms-rl               reciprocal      microsoft reciprocal licen[cs]e
apsl                apple           apple public source licen[cs]e
zpl                 zope            zope public licen[cs]e
lppl                latex           latex project public licen[cs]e
ofl                 font            open font licen[cs]e
sleepycat           sleepycat       sleepycat licen[cs]e
w3c                 w3c             w3c (software|document) ((notice and|and document) )?licen[cs]e
blueoak             oak             blue oak model licen[cs]e
mulanpsl            mulan           mulan (psl|permissive software licen[cs]e)
unlicense           unlicense       the unlicense
sspl                side            server side public licen[cs]e
busl                business        business source licen[cs]e
elastic             elastic         elastic licen[cs]e
commons-clause      commons         commons clause
openrail            rail            open rail( m)? licen[cs]e
cc-by               attribution     creative commons attribution
cc-by               namensnennung   creative commons namensnennung
cc-by               commons         creative commons (atribución|reconocimiento)
odbl                database        open database licen[cs]e
odc-by              attribution     open data commons attribution licen[cs]e
cdla                community       community data licen[cs]e agreement
ogl                 government      open government licen[cs]e
etalab              ouverte         licence ouverte
free-art            art             free art licen[cs]e|licence art libre
opl                 publication     open publication licen[cs]e
gutenberg           gutenberg       project gutenberg (tm )?licen[cs]e
public-domain       domain          (in|into|to) the public domain
eula                agreement       end user licen[cs]e agreement
proprietary         proprietary     proprietary and confidential|confidential and proprietary
all-rights-reserved reserved        all rights (are )?reserved
all-rights-reserved vorbehalten     alle rechte vorbehalten
all-rights-reserved réservés        tous (les )?droits réservés
all-rights-reserved reservados      todos (los derechos|os direitos) reservados
all-rights-reserved riservati       tutti i diritti (sono )?riservati
all-rights-reserved voorbehouden    alle rechten voorbehouden
"""

_MENTIONS = r"""
gpl                 gpl             gpl
lgpl                lgpl            lgpl
agpl                agpl            agpl
gfdl                gfdl            gfdl
cddl                cddl            cddl
eupl                eupl            eupl
sspl                sspl            sspl
odbl                odbl            odbl
wtfpl               wtfpl           wtfpl
0bsd                0bsd            0bsd
cc0-1.0             cc0             cc0
openrail            openrail        openrail
creative-commons    creative        creative commons
creative-commons    reserved        some rights reserved
public-domain       domain          public domain
public-domain       gemeinfrei      gemeinfrei
public-domain       domaine         domaine public
public-domain       dominio         dominio público
non-commercial      only            (non ?commercial|personal|research) (use|purposes) only
copyright           copyright       copyright (c |© )?(19|20)\d\d
"""


def parse_rules(
    rules_text: str, priority: Priority, is_base: bool = False
) -> list[Rule]:
    """Parse one rule per line, given as a whitespace-separated label, keyword and pattern."""
    return [
        Rule(*line.split(maxsplit=2), priority, is_base)
        for line in rules_text.strip().splitlines()
    ]


RULES = (
    *parse_rules(_DENIALS, Priority.DENIAL),
    *parse_rules(_LICENSE_TEXTS, Priority.WORDING),
    *parse_rules(_IDENTIFIERS, Priority.ADDRESS),
    *parse_rules(_VARIANTS, Priority.VARIANT),
    *parse_rules(_BASE, Priority.NAME, is_base=True),
    *parse_rules(_NAMES, Priority.NAME),
    *parse_rules(_MENTIONS, Priority.MENTION),
)
