"""The notices by which works state their license, by SPDX identifier.

Short notices are made of a usual beginning and a name of the license.  The
standard headers, the short licenses in full and the openings of the long ones
follow as they stand.  An identifier without a version (``GPL``) is for
notices that name none.
"""

from __future__ import annotations

import re
from collections import defaultdict

BEGINNINGS = (
    "licensed under", "released under", "distributed under", "available under", "published under", "provided under", "shared under",
    "under the terms of", "under the terms and conditions of", "subject to the terms of", "covered by", "governed by",
)

#: What short notices call a license.
NAMES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "the Apache License, Version 2.0", "the Apache License 2.0", "the Apache License v2.0", "the Apache License v2", "the Apache 2.0 license",
        "the Apache 2 license", "Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0", "the Apache Software License, Version 2.0",
        "either of Apache License, Version 2.0",
    ),
    "Artistic-2.0": ("the Artistic License 2.0", "the Artistic License, Version 2.0"),
    "BSD": ("the BSD license", "a BSD license", "a BSD-style license", "BSD license"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License", "the Revised BSD License"),
    "BSL-1.0": ("the Boost Software License",),
    "CC0-1.0": ("CC0", "the CC0 license", "the CC0 1.0", "the Creative Commons CC0", "the Creative Commons Zero", "a Creative Commons Zero"),
    "EPL-1.0": ("the Eclipse Public License v1.0", "the Eclipse Public License, Version 1.0", "the Eclipse Public License 1.0"),
    "EPL-2.0": ("the Eclipse Public License v2.0", "the Eclipse Public License v. 2.0", "the Eclipse Public License, Version 2.0", "the Eclipse Public License 2.0"),
    "GFDL": ("the GNU Free Documentation License", "the GFDL"),
    "ISC": ("the ISC License", "an ISC license", "ISC license"),
    "MIT": ("the MIT License", "an MIT license", "a MIT license", "MIT license", "the MIT/X11 license", "the MIT (Expat) license", "an MIT-style license", "the Expat license"),
    "MPL-1.1": ("the Mozilla Public License Version 1.1", "the Mozilla Public License 1.1"),
    "MPL-2.0": (
        "the Mozilla Public License, v. 2.0", "the Mozilla Public License v2.0", "the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0",
        "the MPL 2.0", "MPL 2.0",
    ),
    "Unlicense": ("the Unlicense",),
    "Zlib": ("the zlib license", "the zlib/libpng license"),
}

#: Standard headers, short licenses and the openings of long ones.
PASSAGES: dict[str, tuple[str, ...]] = {
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED",
    ),
    "AGPL-3.0": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
    ),
    "Apache-2.0": ("this file to you under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "Artistic-1.0": ("The intent of this document is to state the conditions under which a Package may be copied",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        "covered by this license",
    ),
    "CC0-1.0": (
        "Creative Commons Legal Code CC0 1.0 Universal",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
        "have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
        "The purpose of this License is to make a manual, textbook, or other functional and useful document free in the sense of freedom",
    ),
    "GPL-1.0": ("GNU GENERAL PUBLIC LICENSE Version 1, February 1989",),
    "GPL-2.0": (
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "to any other program whose authors commit to using it. (Some other Free Software Foundation software is covered by the GNU Lesser General Public "
        "License instead.) You can apply it to your programs, too.",
    ),
    "GPL-3.0": (
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies",
    ),
    "LGPL-2.0": ("GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",),
    "LGPL-2.1": ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",),
    "LGPL-3.0": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License",
    ),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy",),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1", "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions"),
    "MPL-2.0": ("Mozilla Public License Version 2.0 1. Definitions",),
    "PSF-2.0": ("PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising "
        "from the use of this software",
    ),
}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "{} Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "{} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_ENDORSE = (
    "{} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
_POINTS = (("1.", "2.", "3."), ("*", "*", "*"))
PASSAGES["BSD-2-Clause"] = tuple(_BSD.format(*points) for points in _POINTS)
PASSAGES["BSD-3-Clause"] = tuple((_BSD + _ENDORSE).format(*points) for points in _POINTS)

#: The GNU licenses: identifier, name, short name and versions.
GNU = (
    ("GPL", "GNU General Public License", "GPL", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    ("LGPL", "GNU Library General Public License", "LGPL", ("2",)),
    ("AGPL", "GNU Affero General Public License", "AGPL", ("3",)),
)
#: What each part of a Creative Commons license is called.
CREATIVE_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-NC": ("Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
}


def all_notices() -> dict[str, list[str]]:
    """Every notice, by license."""
    names, notices = defaultdict(list), defaultdict(list)
    for license_, own in NAMES.items():
        names[license_] += own
    for license_, own in PASSAGES.items():
        notices[license_] += own
    for kind, long, short, versions in GNU:
        names[kind] += [f"the {long}", f"the {short}", f"the GNU {short}", f"{short} license"]
        for v in versions:
            full = v if "." in v else f"{v}.0"
            ways = {f"version {v}", f"version {full}", f"v{v}", f"v{full}", f"v. {v}"}
            names[f"{kind}-{full}"] += [f"the {name} {way}" for name in (long, short, f"GNU {short}") for way in sorted(ways)]
            names[f"{kind}-{full}"] += [f"{a}{short}{b}{v}" for a in ("", "the ", "the GNU ") for b in ("v", "-", " v")]
            begin, by = f"under the terms of the {long}", "as published by the Free Software Foundation"
            notices[f"{kind}-{full}"] += [
                f"{begin} {by}; either version {v} of the License, or (at your option) any later version",
                f"{begin} {by}; either version {v} of the License",
                f"{begin} {by}; either version {v}, or (at your option) any later version",
                f"{begin} {by}; version {v} of the License",
                f"{begin} {by}, version {v}",
                f"{begin} version {v} {by}",
            ]
    for code, own in CREATIVE_COMMONS.items():
        for v, of in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            names[f"CC-{code}-{v}"] += [f"CC {code} {v}", f"a CC {code} {v}", f"the CC {code} {v}"]
            for name in own:
                for a in ("a ", "the ", ""):
                    names[f"CC-{code}-{v}"] += [f"{a}Creative Commons {name} {v} {of}", f"{a}Creative Commons {name} {v} License"]
    for license_, own in names.items():
        notices[license_] += [f"{begin} {name}" for begin in BEGINNINGS for name in own]
    for license_ in notices:
        tags = [license_, f"{license_}-only", f"{license_}-or-later"] if "GPL" in license_ else [license_]
        notices[license_] += [f"SPDX-License-Identifier: {tag}" for tag in tags]
        notices[license_] += [f"{begin} {license_}" for begin in BEGINNINGS]
    # wordings that differ in punctuation or case only are one
    return {name: list({" ".join(re.findall("[0-9a-z]+", n.lower())): n for n in own}.values()) for name, own in sorted(notices.items())}


def by_words(least: int, most: int | None = None) -> dict[str, tuple[str, ...]]:
    """The notices of ``least`` to ``most`` words."""
    long_enough = lambda n: least <= len(re.findall("[0-9A-Za-z]+", n)) <= (most or 10**9)
    found = {name: tuple(filter(long_enough, own)) for name, own in all_notices().items()}
    return {name: own for name, own in found.items() if own}
