"""Notices by which texts name their licence, by SPDX identifier.

Whole licences lie in ``licence_texts``. A name without a version, such as GPL,
stands for notices that leave the version open; BSD for the clauses that all
BSD licences begin with."""

from __future__ import annotations

from pathlib import Path

#: How licences are called in sentences.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "Apache": ["Apache License", "Apache Software License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License, Version 2",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0", "Apache 2.0", "Apache 2", "Apache v2"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1", "Apache License 1.1"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD": ["BSD License", "BSD-style license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD 2-Clause", "Simplified BSD License", "FreeBSD License",
                     "two-clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD 3-Clause", "New BSD License", "Modified BSD License",
                     "Revised BSD License", "three-clause BSD License"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0", "CC0 license", "CC0"],
    "CDDL-1.0": ["Common Development and Distribution License", "CDDL 1.0", "CDDL"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "European Union Public Licence v. 1.2", "EUPL 1.2", "EUPL v1.2"],
    "GFDL": ["GNU Free Documentation License", "GFDL"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "ISC": ["ISC License", "ISC"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "LGPL-2.0": ["GNU Library General Public License"],
    "MIT": ["MIT License", "MIT-style license", "MIT/X11 License", "Expat License", "MIT"],
    "MPL": ["Mozilla Public License", "MPL"],
    "NCSA": ["University of Illinois/NCSA Open Source License", "NCSA License"],
    "OFL-1.1": ["SIL Open Font License", "SIL Open Font License, Version 1.1", "Open Font License"],
    "PSF-2.0": ["Python Software Foundation License", "PSF License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "WTFPL": ["Do What The Fuck You Want To Public License", "WTFPL"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
#: Licences whose versions are written alike: full names, short name, versions.
VERSIONS = {
    "AGPL": (["GNU Affero General Public License", "Affero General Public License"], "AGPL", ["3.0"]),
    "EPL": (["Eclipse Public License"], "EPL", ["1.0", "2.0"]),
    "GFDL": (["GNU Free Documentation License"], "GFDL", ["1.1", "1.2", "1.3"]),
    "GPL": (["GNU General Public License", "General Public License"], "GPL", ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "Lesser General Public License"], "LGPL", ["2.1", "3.0"]),
    "MPL": (["Mozilla Public License"], "MPL", ["1.0", "1.1", "2.0"]),
}
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Words before a name; a name of one word needs one that speaks of a licence.
LEADS = ["under the", "under", "under a", "under an", "terms of the", "terms of", "conditions of the", "subject to the", "covered by the",
         "governed by the", "License: OSI Approved ::"]
VERBS = [f"{verb} under{the}" for verb in ("licensed", "released", "distributed", "published", "available", "licenced", "provided")
         for the in ("", " the")]

#: Headers of source files and openings of licences.
HEADERS = [
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
                "file except in compliance with the License. You may obtain a copy of the License at"),
    ("ECL-2.0", "Licensed under the Educational Community License, Version 2.0 (the \"License\"); you may not use this file except in "
                "compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
]


def _versions() -> list[tuple[str, str]]:
    """Every way to write a licence with its version."""
    out = []
    for family, (names, short, versions) in VERSIONS.items():
        for version in versions:
            alone = not any(v != version and v.startswith(version[:-1]) for v in versions)
            numbers = [version] + [version[:-2]] * (alone and version.endswith(".0"))
            written = [f"{name}{link}{n}" for name in [*names, short, f"GNU {short}"] for n in numbers
                       for link in (", version ", " v", " v. ", " ")] + [f"{short}v{n}" for n in numbers]
            named = f"{family}-{version}"
            out += [(named, f"{lead} {name}") for name in written for lead in (LEADS if " " in name else VERBS)]
            for name in names:
                out += [(named, f"under the terms of the {name} as published by the Free Software Foundation{link} version {n} of the License")
                        for n in numbers for link in (", either", ";", "") if name.startswith("GNU")]
                out += [(named, f"{lead} version {n} of the {name}") for n in numbers for lead in ("licensed under", "the terms of")]
    out += [("LGPL-2.0", f"under the terms of the GNU {kind} General Public License as published by the Free Software Foundation, "
                         "either version 2 of the License") for kind in ("Library", "Lesser")]
    return out


def _commons() -> list[tuple[str, str]]:
    out = []
    for short, name in COMMONS.items():
        for version, place in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            out += [(f"CC-{short}-{version}", text) for text in (
                f"Creative Commons {name} {version}", f"under CC {short} {version}", f"under a CC {short} {version}",
                f"under the CC {short} {version}", f"License: CC {short} {version}", f"{name} {version} {place}",
                f"creativecommons.org/licenses/{short}/{version}")]
    return out


def short_notices() -> list[tuple[str, str]]:
    """Names in the phrases that put a text under a licence, and headers."""
    named = [(spdx, f"{lead} {name}") for spdx, names in NAMES.items() for name in names
             for lead in (LEADS if " " in name or "-" in name else VERBS)]
    return [*HEADERS, *named, *_versions(), *_commons()]


def whole_texts() -> list[tuple[str, str]]:
    """Whole licences."""
    return [(path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
