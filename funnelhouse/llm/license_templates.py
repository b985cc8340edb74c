"""Default licence name and standard notice templates for the licence scanner."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies the licence `label`. Bracketed key phrases are required.

    A match is rejected if any exclusion phrase in `unless` occurs within or next to it, since
    those phrases indicate a different licence.
    """

    name: str
    label: str
    wording: str
    unless: tuple[str, ...] = ()


# Plain licence names, matched wherever their words appear consecutively.
NAMES = (
    Template("gpl name", "gpl", "[GNU General Public License]"),
    Template("apache name", "apache", "[Apache License]"),
    Template("cc-by name", "cc-by", "[CC BY]"),
    Template("mit name", "mit", "[MIT License]"),
)

_OTHER_GPLS = (
    "Lesser General Public",
    "Library General Public",
    "Affero General Public",
)

# Conditions that a Creative Commons licence may add to attribution, with their spelling variants.
_CC_CONDITIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivative", "No Derivatives"),
    "sa": ("ShareAlike", "Share Alike"),
}

# Maps common SPDX identifiers to licence labels.
_SPDX_LABELS = {
    "AGPL-3.0": "agpl",
    "Apache-2.0": "apache-2.0",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "BSL-1.0": "bsl-1.0",
    "CC0-1.0": "cc0",
    "EPL": "epl",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "ISC": "isc",
    "LGPL": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2.0",
    "Unlicense": "unlicense",
}


def _build_cc_templates(
    *conditions: str, further: tuple[str, ...] = ()
) -> list[Template]:
    """Build short and full CC name templates that match unless a `further` condition follows."""
    label = "-".join(["cc-by", *conditions])
    short_template = Template(
        f"{label} name", label, f"[{label}]", tuple(f"{label}-{c}" for c in further)
    )
    templates = [short_template] if conditions else []
    for spellings in product(*map(_CC_CONDITIONS.get, conditions)):
        name = "-".join(["Attribution", *spellings])
        exclusions = tuple(
            f"{name}-{spelling}" for c in further for spelling in _CC_CONDITIONS[c]
        )
        templates.append(
            Template(f"cc {name}", label, f"[Creative Commons {name}]", exclusions)
        )
    return templates


# The identifying sentence from each licence's published notice or text.
NOTICES = (
    Template(
        "apache notice",
        "apache-2.0",
        "Licensed under the [Apache License, Version 2.0]",
    ),
    Template(
        "gpl-2 mention",
        "gpl-2.0",
        "under the GNU [General Public License, version 2]",
        _OTHER_GPLS,
    ),
    Template(
        "gpl-3 mention",
        "gpl-3.0",
        "under the GNU [General Public License, version 3]",
        _OTHER_GPLS,
    ),
    Template(
        "gpl-2 notice",
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    Template(
        "gpl-3 notice",
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    Template("lgpl mention", "lgpl", "the GNU [Lesser General Public License]"),
    Template("agpl mention", "agpl", "the GNU [Affero General Public License]"),
    Template("gfdl mention", "gfdl", "the [GNU Free Documentation License]"),
    Template(
        "mit grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), [to deal in the Software "
        "without restriction]",
    ),
    Template(
        "bsd grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are "
        "permitted] provided that the following conditions are met",
    ),
    Template(
        "isc grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with "
        "or without fee] is hereby granted",
    ),
    Template(
        "mpl notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template("epl mention", "epl", "under the [Eclipse Public License]"),
    Template(
        "boost notice",
        "bsl-1.0",
        "Distributed under the [Boost Software License, Version 1.0]",
    ),
    Template(
        "unlicense text",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0 mention", "cc0", "[CC0 1.0] Universal"),
    *_build_cc_templates(further=("nc", "nd", "sa")),
    *_build_cc_templates("nc", further=("nd", "sa")),
    *_build_cc_templates("nc", "nd"),
    *_build_cc_templates("nc", "sa"),
    *_build_cc_templates("nd"),
    *_build_cc_templates("sa"),
    *(
        Template(
            f"spdx {identifier}", label, f"[SPDX-License-Identifier: {identifier}]"
        )
        for identifier, label in _SPDX_LABELS.items()
    ),
    Template("reservation", "all-rights-reserved", "[All rights reserved]"),
)
