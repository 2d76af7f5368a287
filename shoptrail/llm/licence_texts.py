"""Licence names, standard notices and other text used to generate training data for the licence classifier."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A group of licences with similar terms: the `names` used in notices, and `passages` from the licence texts."""

    names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


def _build_gnu_family(variant: str, acronym: str) -> LicenceFamily:
    name = f"GNU {variant} Public License"
    notice = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as"
        " published by the Free Software Foundation."
    )
    return LicenceFamily(
        (name, f"GNU {acronym}", acronym, f"{acronym}v2", f"{acronym}v3"), (notice,)
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    name_formats = (
        "CC {0}",
        "Creative Commons {1}",
        "creativecommons.org/licenses/{0}",
    )
    return LicenceFamily(
        tuple(fmt.format(*variant) for variant in variants for fmt in name_formats)
    )


FAMILIES = {
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache-2.0",
            "Apache Software License",
            "apache.org/licenses/LICENSE-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
            " compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is"
            ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
        ),
    ),
    "MIT": LicenceFamily(
        ("MIT License", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "License: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction.',
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met:",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted.",
        ),
    ),
    "GPL": _build_gnu_family("General", "GPL"),
    "LGPL": _build_gnu_family("Lesser General", "LGPL"),
    "AGPL": _build_gnu_family("Affero General", "AGPL"),
    "GFDL": LicenceFamily(("GNU Free Documentation License", "GFDL")),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "proprietary": LicenceFamily(
        passages=(
            "All rights reserved.",
            "No part of this publication may be reproduced without prior written permission.",
            "Unauthorized copying of this file is strictly prohibited.",
        )
    ),
}

# Templates for licence grants. The placeholder is the licence name.
GRANTS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)
VERSIONS = (
    "",
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    ", version 2",
    ", version 3",
    ", Version 2.0",
    " 4.0 International",
)
COPYRIGHTS = ("Copyright {}.", "Copyright (c) {}.")

# Name templates for licences outside the known families. The placeholder is filled with a random word.
OTHER_NAMES = (
    "{}",
    "{} License",
    "{} Public License",
    "{} Software License",
    "{} Commons License",
)
OTHER_TERMS = (
    "You may not copy, modify or distribute this work except as this agreement allows.",
    "The licensor grants you a non-exclusive, non-transferable license to use the software.",
    "See the LICENSE file for the terms of use.",
)

# An unknown licence is reported only if its notice contains at least one of these keywords.
LEGAL_WORDS = (
    "license",
    "licensed",
    "licensor",
    "copyright",
    "permission",
    "distribute",
    "warranty",
    "rights",
)

# Ordinary sentences that share vocabulary with licences.
HARD_NEGATIVES = (
    "She lost her driving license and had to apply for a new one.",
    "The restaurant is licensed to sell wine, and all tables are reserved.",
    "He studied at MIT before he joined a software company.",
    "The album was released under a different name in the following year.",
    "The general public has the right to use the commons free of charge.",
    "The Apache web server reads this file when it starts.",
    "Human rights are not reserved for any person or group.",
    "Version 2.0 of the program is available with or without documentation.",
    "Permission to build was granted, provided that the work is done by May.",
    "The source of this text is not known, and you may not find a copy of it.",
    "A creative mind is free to modify the terms of any project.",
)
