"""Default templates for license scanning."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Template kinds: a notice naming the license, its title, the opening text shared by its variants, or its full text.
NOTICE = "notice"
TITLE = "title"
OPENING = "opening"
TEXT = "text"


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies a license.

    Licenses in the same ``family`` differ by only a few words, which a partial match may miss. ``marks`` lists these
    distinguishing phrases, each no longer than a shingle. A match missing any of them is reported as the family only.
    """

    license: str
    family: str
    text: str
    kind: str = NOTICE
    marks: tuple[str, ...] = ()


def _make_versioned_template(
    license: str, family: str, text: str, kind: str = NOTICE
) -> Template:
    """Build a template whose ``marks`` are its version number and, for GNU licenses, the variant name."""
    return Template(
        license, family, text, kind, tuple(re.findall(r"GNU \w+|\b\d+(?:\.\d+)?", text))
    )


# (SPDX identifier, family, name used in short notices)
_LICENSE_NAMES = (
    ("Apache-2.0", "Apache", "the Apache License, Version 2.0"),
    ("MIT", "MIT", "the MIT License"),
    ("ISC", "ISC", "the ISC License"),
    ("BSD-2-Clause", "BSD", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD", "the BSD 3-Clause License"),
    ("GPL-2.0", "GNU", "the GNU General Public License, version 2"),
    ("GPL-3.0", "GNU", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "GNU", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Mozilla", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "Eclipse", "the Eclipse Public License 2.0"),
    ("CC0-1.0", "CC", "CC0 1.0 Universal"),
)

# (abbreviation, full name)
_CREATIVE_COMMONS_VARIANTS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# (SPDX identifier, title, version); the title and version fill in the recommended GNU license header.
_GNU_VARIANTS = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free "
    "Software Foundation, either version {} of the License, or (at your option) any later version."
)

_MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction,'
)
_MIT_REST = (
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
    "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR '
    "IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

_ISC_OPENING = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_ISC_REST = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
    "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)

_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_TWO_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_START = f"{_BSD_OPENING} {_BSD_TWO_CLAUSES}"
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE."
)

# The opening text alone does not determine the license terms, so it is not reported under an SPDX identifier.
_FULL_TEXT_TEMPLATES = (
    Template("MIT", "MIT", f"{_MIT_OPENING} {_MIT_REST}", TEXT),
    Template("ISC", "ISC", f"{_ISC_OPENING} {_ISC_REST}", TEXT),
    Template(
        "BSD-2-Clause",
        "BSD",
        f"{_BSD_START} {_BSD_DISCLAIMER}",
        TEXT,
        ("distribution. THIS",),
    ),
    Template(
        "BSD-3-Clause",
        "BSD",
        f"{_BSD_START} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        TEXT,
        ("endorse",),
    ),
    Template("MIT-style", "MIT", _MIT_OPENING, OPENING),
    Template("ISC-style", "ISC", _ISC_OPENING, OPENING),
    Template("BSD", "BSD", _BSD_OPENING, OPENING),
)

# License statements from standard file headers.
_HEADER_TEMPLATES = (
    _make_versioned_template(
        "Apache-2.0",
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    _make_versioned_template(
        "MPL-2.0",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("All-Rights-Reserved", "Reserved", "All rights reserved."),
)

TEMPLATES = (
    *(
        _make_versioned_template(license, family, f"under {name}")
        for license, family, name in _LICENSE_NAMES
    ),
    *(
        _make_versioned_template(license, family, name.removeprefix("the "), TITLE)
        for license, family, name in _LICENSE_NAMES
    ),
    *(
        _make_versioned_template(license, family, f"SPDX-License-Identifier: {license}")
        for license, family, _ in _LICENSE_NAMES
    ),
    *(
        _make_versioned_template(f"CC-{abbr}-4.0", "CC", f"CC {abbr} 4.0")
        for abbr, _ in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        _make_versioned_template(f"CC-{abbr}-4.0", "CC", f"Creative Commons {name} 4.0")
        for abbr, name in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        _make_versioned_template(license, "GNU", _GNU_HEADER.format(title, version))
        for license, title, version in _GNU_VARIANTS
    ),
    *_HEADER_TEMPLATES,
    *_FULL_TEXT_TEMPLATES,
)
