"""Reference data for license detection: public license names, standard sentences and notice templates."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    names: tuple[str, ...]
    sentences: tuple[str, ...] = ()


def _creative_commons_family(code: str, title: str) -> LicenseFamily:
    return LicenseFamily(
        (
            f"CC {code}",
            f"CC {code} 4.0",
            f"Creative Commons {title} 4.0 International License",
        )
    )


def _gnu_family(code: str, title: str) -> LicenseFamily:
    return LicenseFamily(
        (
            code,
            f"GNU {code} v3",
            f"{code}v2",
            f"{code}v3",
            f"GNU {title}",
            f"GNU {title}, version 3",
        ),
        (
            f"You can redistribute it and/or modify it under the terms of the GNU {title} as published by the"
            " Free Software Foundation.",
            f"You should have received a copy of the GNU {title} along with this program.",
        ),
    )


LICENSE_FAMILIES = {
    "AGPL": _gnu_family("AGPL", "Affero General Public License"),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
            "The ASF licenses this file to you under the Apache License, Version 2.0.",
        ),
    ),
    "Boost": LicenseFamily(
        ("Boost Software License", "Boost Software License, Version 1.0", "BSL-1.0")
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-3-Clause", "BSD 2-Clause License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Redistributions of source code must retain the above copyright notice.",
        ),
    ),
    "CC-BY": _creative_commons_family("BY", "Attribution"),
    "CC-BY-NC": _creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND": _creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA": _creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND": _creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "EPL": LicenseFamily(
        ("Eclipse Public License", "Eclipse Public License 2.0", "EPL-2.0")
    ),
    "GFDL": LicenseFamily(("GNU Free Documentation License", "GFDL")),
    "GPL": _gnu_family("GPL", "General Public License"),
    "ISC": LicenseFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee.",
        ),
    ),
    "LGPL": _gnu_family("LGPL", "Lesser General Public License"),
    "MIT": LicenseFamily(
        ("MIT License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files, to deal in the Software without restriction.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, you can obtain one.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This work has been dedicated to the public domain.",
            "This is free and unencumbered software released into the public domain.",
        ),
    ),
}

# Templates for sentences that grant a named license.
GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Boilerplate clauses that appear with many license families and so do not identify any of them.
COMMON_CLAUSES = (
    "You may not use this file except in compliance with the License.",
    "See the License for the specific language governing permissions and limitations under the License.",
    "See the NOTICE file distributed with this work for additional information regarding copyright ownership.",
    "The software is provided as is, without warranty of any kind, express or implied.",
    "This program is distributed in the hope that it will be useful, but without any warranty.",
    "Either version 2 of the License, or (at your option) any later version.",
    "Including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
    " copies of the Software.",
    "Provided that the above copyright notice and this permission notice appear in all copies.",
)

# Synthetic negative examples that mention a license without granting it.
MENTION_TEMPLATES = (
    "We talked about the {} over lunch.",
    "What is the {}?",
    "A short history of {}.",
)

# Fictional license names that belong to no family.
OTHER_LICENSES = (
    "Harbour Trust Licence",
    "Open Orchard Public License, version 2",
    "following terms",
    "fisheries act",
)

# Synthetic filler text, mostly hard negatives that use license keywords in unrelated contexts.
OTHER_PROSE = (
    "She studied at MIT and later taught there.",
    "The Apache web server was restarted at noon.",
    "Er kommt mit dem Zug und bleibt mit uns im Haus.",
    "His driving license expired under the new rules.",
    "The general public is welcome to visit the gardens.",
    "All seats are reserved for the members of the club.",
    "Human rights are the subject of this work.",
    "Please cc me on the reply by Monday.",
    "A gnu stood under the tree during the eclipse.",
    "Version 2.0 of the software was released last week.",
    "The commons were a creative answer to the lack of land.",
    "You should have received a copy of the minutes.",
    "Admission is free of charge to any person under twelve.",
    "The source code is in this file, and the text is available on request.",
    "Tous les enfants ont des droits, y todos los días son distintos.",
    "Copyright 2021 the authors.",
    "See the documentation for more details.",
)


def build_templates(family: LicenseFamily) -> list[str]:
    return [
        *(grant.format(name) for name in family.names for grant in GRANT_TEMPLATES),
        *family.sentences,
    ]
