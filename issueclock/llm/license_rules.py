"""License notice signatures, listed in tie-breaking order.

Each pattern is a Java regular expression applied to normalized text: lowercase alphanumeric words
separated by single spaces, so "GPL-2.0+" becomes "gpl 2 0". Patterns match whole words. The word in
angle brackets is the keyword, which every match must contain; the pattern is skipped for texts
without it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Match specificity. When two matches partially overlap, the higher priority is kept."""

    FAMILY = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    DENIAL = 5


CONFIDENCE = {
    Priority.FAMILY: 0.6,
    Priority.NAME: 0.8,
    Priority.VERSION: 0.9,
    Priority.WORDING: 0.95,
    Priority.DENIAL: 0.0,
}


@dataclass(frozen=True)
class Signature:
    """A rule mapping a pattern to ``label``. Denials have no label and only suppress overlaps."""

    label: str | None
    priority: Priority
    keyword: str
    pattern: str


_PATTERN_MACROS = {
    "{license}": "licen[sc]e",
    "{v}": "(?:version |ver |v ?)?",
    "{later}": "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "{published}": "(?:as published by the free software foundation )?(?:either )?",
    "{gap}": "(?:[^ ]+ ){0,12}?",
}


def parse_signatures(priority: Priority, table: str) -> list[Signature]:
    """Parse one signature per line: a label (``-`` for none) followed by a pattern."""
    signatures = []
    for line in table.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        (keyword,) = re.findall(r"<(\w+)>", pattern)
        for macro, expansion in (_PATTERN_MACROS | {f"<{keyword}>": keyword}).items():
            pattern = pattern.replace(macro, expansion)
        signatures.append(
            Signature(None if label == "-" else label, priority, keyword, pattern)
        )
    return signatures


# Literal phrases that identify a license family.
FAMILY_SIGNATURES = parse_signatures(
    Priority.FAMILY,
    """
    gpl     <gnu> general public license
    apache  <apache> license
    cc-by   <cc> by
    mit     <mit> license
    """,
)

_DENIAL_RULES = """
    -  (?:not|never|no longer) (?:licen[sc]ed|released|available|distributed) under (?:the )?<mit>(?: {license})?
    -  (?:not|never|no longer) (?:licen[sc]ed|released|available|distributed) under (?:the )?<apache>(?: {license})?(?: {v}2 0)?
    -  (?:not|never|no longer) (?:licen[sc]ed|released|available|distributed) under (?:the )?<gnu> (?:gpl|general public {license})(?: {v}[23])?
    -  (?:not|never|no longer) (?:licen[sc]ed|released|available|distributed) under (?:the )?<gpl>(?: {v}[23])?
    -  (?:not|never|no longer) (?:licen[sc]ed|released|available|distributed) under (?:the |a )?<bsd>(?: {license})?
    -  (?:not|never|no longer) (?:in|part of) the public <domain>
    -  (?:in)?compatible with (?:the )?<gnu> (?:gpl|general public {license})(?: {v}[23])?
    -  (?:in)?compatible with (?:the )?<gpl>(?: {v}[23])?
    -  (?:in)?compatible with (?:the )?<apache> {license}(?: {v}2 0)?
    -  (?:in)?compatible with (?:the )?<mit> {license}
"""

_WORDING_RULES = """
    mit          permission is <hereby> granted free of charge to any person obtaining a copy
    mit          the above copyright notice and this permission notice shall be included in all copies or <substantial> portions
    isc          permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is <hereby> granted provided that
    0bsd         permission to use copy modify and or distribute this software for any purpose with or without fee is <hereby> granted the software is provided
    bsd          <redistribution> and use in source and binary forms with or without modification are permitted
    bsd-3-clause neither the name of {gap}may be used to <endorse> or promote products derived from this software
    bsd-4-clause all <advertising> materials mentioning features or use of this software must display
    apache-2.0   you may not use this file except in <compliance> with the license you may obtain a copy of the license at https? www apache org
    apache-2.0   licensed to the <apache> software foundation asf under one or more contributor license agreements
    gpl          free software you can <redistribute> it and or modify it under the terms of the gnu general public license(?! as| version| v)
    gpl          you should have received a copy of the <gnu> general public license
    lgpl         you should have received a copy of the <gnu> (?:lesser|library) general public license
    agpl         you should have received a copy of the gnu <affero> general public license
    gfdl         with no <invariant> sections no front cover texts and no back cover texts
    mpl-2.0      this source code form is subject to the terms of the <mozilla> public license v 2 0
    mpl-2.0      if a copy of the <mpl> was not distributed with this file
    epl          this program and the <accompanying> materials are made available under the terms of the eclipse public license(?! v| [12])
    cddl         the contents of this file are subject to the terms of the common development and <distribution> license
    zlib         the origin of this software must not be <misrepresented> you must not claim that you wrote the original
    zlib         <altered> source versions must be plainly marked as such
    unlicense    this is free and <unencumbered> software released into the public domain
    bsl-1.0      permission is <hereby> granted free of charge to any person or organization obtaining a copy
    ofl          permission is <hereby> granted free of charge to any person obtaining a copy of the font software
    ncsa         to deal with the software without <restriction> including without limitation
    postgresql   for any purpose without fee and without a written agreement is <hereby> granted
    hpnd         permission to use copy modify and distribute this software and its documentation for any purpose and without fee is <hereby> granted
    json         the software shall be used for good not <evil>
    beerware     you can buy me a <beer> in return
    wtfpl        everyone is permitted to copy and distribute <verbatim> or modified copies of this license document
    fsfap        copying and distribution of this file with or without modification are permitted in any medium without <royalty>
    blessing     the author <disclaims> copyright to this source code in place of a legal notice
    cc0-1.0      has <waived> all copyright and related or neighbou?ring rights
    openssl      this product includes software developed by the <openssl> project
    proprietary  no part of this {gap}may be <reproduced> {gap}without (?:the )?(?:prior |express )*(?:written )?(?:permission|consent)
    proprietary  <unauthorized> (?:copying|use|reproduction|distribution) {gap}is (?:strictly )?prohibited
    proprietary  <unauthorised> (?:copying|use|reproduction|distribution) {gap}is (?:strictly )?prohibited
"""

_VERSION_RULES = """
    gpl-3.0-or-later   (?:gnu )?general <public> {license} {published}{v}3(?: 0)? {later}
    gpl-2.0-or-later   (?:gnu )?general <public> {license} {published}{v}2(?: 0)? {later}
    gpl-3.0            (?:gnu )?general <public> {license} {published}{v}3(?: 0)?
    gpl-2.0            (?:gnu )?general <public> {license} {published}{v}2(?: 0)?
    gpl-1.0            (?:gnu )?general <public> {license} {published}{v}1(?: 0)?
    gpl-3.0-or-later   (?:gnu )?<gpl> {v}3(?: 0)? {later}
    gpl-2.0-or-later   (?:gnu )?<gpl> {v}2(?: 0)? {later}
    gpl-3.0            (?:gnu )?<gpl> {v}3(?: 0)?
    gpl-2.0            (?:gnu )?<gpl> {v}2(?: 0)?
    gpl-3.0-or-later   <gplv3> {later}
    gpl-2.0-or-later   <gplv2> {later}
    gpl-3.0            (?:gnu )?<gplv3>
    gpl-2.0            (?:gnu )?<gplv2>
    lgpl-3.0-or-later  (?:gnu )?<lesser> general public {license} {published}{v}3(?: 0)? {later}
    lgpl-2.1-or-later  (?:gnu )?<lesser> general public {license} {published}{v}2 1 {later}
    lgpl-3.0           (?:gnu )?<lesser> general public {license} {published}{v}3(?: 0)?
    lgpl-2.1           (?:gnu )?<lesser> general public {license} {published}{v}2(?: 1)?(?: {later})?
    lgpl-2.0           (?:gnu )?<library> general public {license} {published}{v}2(?: 0)?(?: {later})?
    lgpl-3.0           (?:gnu )?<lgpl> {v}3(?: 0)?
    lgpl-2.1           (?:gnu )?<lgpl> {v}2 1
    lgpl-2.0           (?:gnu )?<lgpl> {v}2(?: 0)?
    lgpl-3.0           (?:gnu )?<lgplv3>
    lgpl-2.1           (?:gnu )?<lgplv2> 1
    agpl-3.0-or-later  (?:gnu )?<affero> general public {license} {published}{v}3(?: 0)? {later}
    agpl-3.0           (?:gnu )?<affero> general public {license} {published}{v}3(?: 0)?
    agpl-1.0           <affero> general public {license} {v}1(?: 0)?
    agpl-3.0           (?:gnu )?<agpl> {v}3(?: 0)?
    agpl-3.0           (?:gnu )?<agplv3>
    gfdl-1.3           <gnu> free documentation {license} {v}1 3
    gfdl-1.2           <gnu> free documentation {license} {v}1 2
    gfdl-1.1           <gnu> free documentation {license} {v}1 1
    gfdl-1.3           <gfdl> {v}1 3
    gfdl-1.2           <gfdl> {v}1 2
    apache-2.0         <apache> (?:software )?{license} {v}2(?: 0)?
    apache-2.0         <apache> {v}2 0
    apache-2.0         <apache> org licenses license 2 0
    apache-1.1         <apache> (?:software )?(?:{license} )?{v}1 1
    mit-0              <mit> (?:0|no attribution)(?: {license})?
    bsd-2-clause       <bsd> (?:2|two) clause
    bsd-2-clause       (?:(?:2|two) clause|simplified) <bsd>(?: {license})?
    bsd-3-clause       <bsd> (?:3|three) clause
    bsd-3-clause       (?:(?:3|three) clause|new|modified|revised) <bsd>(?: {license})?
    bsd-4-clause       <bsd> (?:4|four) clause
    bsd-4-clause       (?:(?:4|four) clause|original) <bsd> {license}
    0bsd               zero clause <bsd>(?: {license})?
    0bsd               <0bsd>
    mpl-2.0            <mozilla> public {license} {v}2(?: 0)?
    mpl-1.1            <mozilla> public {license} {v}1 1
    mpl-2.0            <mpl> {v}2 0
    mpl-1.1            <mpl> {v}1 1
    epl-2.0            <eclipse> public {license} {v}2(?: 0)?
    epl-1.0            <eclipse> public {license} {v}1(?: 0)?
    epl-2.0            <epl> {v}2 0
    epl-1.0            <epl> {v}1 0
    cddl-1.0           <cddl> {v}1 0
    cddl-1.1           <cddl> {v}1 1
    eupl-1.2           <eupl> {v}1 2
    eupl-1.1           <eupl> {v}1 1
    artistic-2.0       <artistic> (?:{license} )?{v}2 0
    artistic-1.0       <artistic> (?:{license} )?{v}1 0
    bsl-1.0            <boost> software {license}(?: {v}1 0)?
    busl-1.1           <business> source {license}(?: {v}1 1)?
    busl-1.1           <busl> 1 1
    elastic-2.0        <elastic> {license} {v}2(?: 0)?
    ofl-1.1            (?:sil )?open <font> {license} {v}1 1
    ofl-1.1            <ofl> 1 1
    afl-3.0            <academic> free {license} {v}3 0
    osl-3.0            open <software> {license} {v}3 0
    ecl-2.0            <educational> community {license} {v}2 0
    lppl-1.3           <latex> project public {license} (?:either )?{v}1 3c?
    cecill-2.1         <cecill> {v}2 1
    cecill-b           <cecill> b
    cecill-c           <cecill> c
    mulanpsl-2.0       <mulan> (?:psl|permissive software {license}) {v}2
    odbl-1.0           <odbl> {v}1 0
    cc0-1.0            <cc0>(?: 1 0)?(?: universal)?
    cc0-1.0            creative <commons> zero
    cc0-1.0            <creativecommons> org publicdomain zero
    cc-by-nc-nd        <cc> by nc nd(?: [1-4] [05])?
    cc-by-nc-sa        <cc> by nc sa(?: [1-4] [05])?
    cc-by-nc           <cc> by nc(?: [1-4] [05])?
    cc-by-nd           <cc> by nd(?: [1-4] [05])?
    cc-by-sa           <cc> by sa(?: [1-4] [05])?
    cc-by-4.0          <cc> by 4 0
    cc-by-3.0          <cc> by 3 0
    cc-by-2.0          <cc> by 2 0
    cc-by-nc-nd        (?:creative commons )?<attribution> non ?commercial no ?deriv(?:ative)?s?(?: works)?
    cc-by-nc-sa        (?:creative commons )?<attribution> non ?commercial share ?alike
    cc-by-nc           (?:creative commons )?<attribution> non ?commercial
    cc-by-nd           (?:creative commons )?<attribution> no ?deriv(?:ative)?s?(?: works)?
    cc-by-sa           (?:creative commons )?<attribution> share ?alike
    cc-by-4.0          (?:creative commons )?<attribution> 4 0(?: international)?
    cc-by-3.0          creative commons <attribution> 3 0
    cc-by-nc-nd        <creativecommons> org licenses by nc nd
    cc-by-nc-sa        <creativecommons> org licenses by nc sa
    cc-by-nc           <creativecommons> org licenses by nc
    cc-by-nd           <creativecommons> org licenses by nd
    cc-by-sa           <creativecommons> org licenses by sa
    cc-by-4.0          <creativecommons> org licenses by 4 0
    cc-by-nc           <namensnennung> nicht ?kommerziell
    cc-by-sa           <namensnennung> weitergabe unter gleichen bedingungen
    cc-by-nc           <attribution> pas d utilisation commerciale
    cc-by-sa           <attribution> partage dans les mêmes conditions
    cc-by-nc           <atribución> no ?comercial
    cc-by-sa           <atribución> compartir ?igual
"""

_NAME_RULES = """
    gpl            <gnu> (?:gpl|general public licence|public {license})
    gpl            under (?:the )?(?:terms of the )?<gpl>
    gpl            <gnu> org (?:licenses|copyleft) gpl
    gpl            licence publique <générale> gnu
    gpl            licencia <pública> general (?:de )?gnu
    lgpl           (?:gnu )?<lesser> general public {license}
    lgpl           gnu <library> general public {license}
    lgpl           (?:gnu )?<lgpl>
    agpl           (?:gnu )?<affero> (?:general public {license}|gpl)
    agpl           (?:gnu )?<agpl>
    gfdl           <gnu> (?:free documentation {license}|fdl)
    gfdl           <gfdl>
    apache         <apache> (?:licence|software {license}|licen[sc]ed|lizenz)
    apache         licenc(?:e|ia) <apache>
    mit            (?:licen[sc]ed|released|distributed|available|published) under (?:the |an )?(?:terms of the )?<mit>(?: {license})?
    mit            <mit> (?:licence|licen[sc]ed|style {license})
    mit            (?:spdx license identifier|licencia|licence) <mit>
    mit            unter der <mit> lizenz
    mit            <opensource> org licenses? mit
    mit            <expat> {license}
    x11            <x11> {license}
    bsd            <bsd> (?:style )?licen[sc]ed?
    bsd-2-clause   <freebsd> {license}
    isc            <isc> {license}
    isc            <spdx> license identifier isc
    mpl            <mozilla> public {license}
    epl            <eclipse> public {license}
    edl-1.0        <eclipse> distribution {license}
    cddl           common development and <distribution> {license}
    cpl-1.0        common <public> {license}
    cpal-1.0       common public <attribution> {license}
    eupl           <european> union public {license}
    artistic       <artistic> {license}
    artistic       under the same terms as <perl> (?:5 )?itself
    zlib           <zlib> (?:libpng )?{license}
    zlib           <spdx> license identifier zlib
    libpng         <libpng> {license}
    unlicense      (?:the|identifier) <unlicense>
    unlicense      <unlicense> org
    wtfpl          <wtfpl>
    beerware       <beer> ware {license}
    psf-2.0        <python> software foundation {license}
    php            <php> {license}
    ruby           <ruby> {license}
    postgresql     <postgresql> {license}
    openssl        <openssl> {license}
    openldap       <openldap> public {license}
    ncsa           (?:university of illinois )?<ncsa> open source {license}
    ms-pl          <microsoft> public {license}
    ms-rl          <microsoft> reciprocal {license}
    apsl           <apple> public source {license}
    upl-1.0        universal <permissive> {license}
    sspl-1.0       <server> side public {license}
    commons-clause <commons> clause {license} condition
    polyform       <polyform> (?:noncommercial|shield|strict|perimeter|small business|free trial) {license}
    blueoak-1.0    blue <oak> model {license}
    hippocratic    <hippocratic> {license}
    zpl            <zope> public {license}
    w3c            <w3c> (?:software|document) (?:and document )?(?:notice and )?{license}
    unicode        <unicode> (?:inc )?{license}(?: agreement)?
    ofl            <sil> open font {license}
    lppl           <latex> project public {license}
    odbl           open <database> {license}
    odc-by         open data <commons> attribution {license}
    pddl           public domain <dedication> and {license}
    cdla           community data {license} <agreement>
    ogl            open <government> {license}
    etalab         licence <ouverte>
    dl-de          <datenlizenz> deutschland
    fal            free <art> {license}
    openrail       (?:creativeml )?<openrail>(?: m)?
    cc-by          creative commons <attribution>(?: {license})?
    cc-by          <creativecommons> org licenses by
    cc-by          creative commons <namensnennung>
    cc             creative <commons> {license}
    public-domain  (?:released|placed|dedicated|is|are) (?:in|into|to) the public <domain>
    public-domain  <creativecommons> org publicdomain mark
    public-domain  (?:ist|sind) <gemeinfrei>
    public-domain  (?:dans|du) (?:le )?<domaine> public
    public-domain  (?:de|en el) <dominio> público
    proprietary    all rights <reserved>
    proprietary    alle rechte <vorbehalten>
    proprietary    tous droits <réservés>
    proprietary    todos los derechos <reservados>
    proprietary    todos os direitos <reservados>
    proprietary    tutti i diritti <riservati>
    proprietary    alle rechten <voorbehouden>
    proprietary    proprietary and <confidential>
    proprietary    <confidential> and proprietary
    proprietary    end user {license} <agreement>
    non-commercial for (?:personal (?:and |or )?)?non <commercial> (?:use|purposes) only
    no-ai-training may not be used for (?:the )?<training> (?:of )?(?:ai|machine learning|language models)
"""

SIGNATURES = (
    *parse_signatures(Priority.DENIAL, _DENIAL_RULES),
    *parse_signatures(Priority.WORDING, _WORDING_RULES),
    *parse_signatures(Priority.VERSION, _VERSION_RULES),
    *parse_signatures(Priority.NAME, _NAME_RULES),
    *FAMILY_SIGNATURES,
)
