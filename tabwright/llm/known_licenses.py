"""Built-in catalogue of licence texts and one-line notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
NONCOMMERCIAL = "noncommercial"
PUBLIC_DOMAIN = "public_domain"
RESTRICTED = "restricted"

# The standard wording of short licences and of licence headers.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_BSD_TEMPLATE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS
IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""
BSD_2_CLAUSE = _BSD_TEMPLATE.format(third_clause="")
BSD_3_CLAUSE = _BSD_TEMPLATE.format(third_clause="""
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
""")

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

# A notice combines a subject, a verb and an article from these lists with a licence name.
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
    "Text is",
]
_NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
_NOTICE_ARTICLES = ["", "the", "the terms of the"]

_GNU_LICENSES = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
    "GFDL": ("Free Documentation License", ["1.3"]),
}
_CREATIVE_COMMONS = {
    "BY": ("Attribution", PERMISSIVE),
    "BY-SA": ("Attribution-ShareAlike", COPYLEFT),
    "BY-ND": ("Attribution-NoDerivatives", RESTRICTED),
    "BY-NC": ("Attribution-NonCommercial", NONCOMMERCIAL),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", NONCOMMERCIAL),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", NONCOMMERCIAL),
}


def catalogue() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license, category, text)`` for every built-in licence text and notice."""
    for license_id, text, titles in [
        ("MIT", MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
        ("ISC", ISC, ["ISC License"]),
        ("BSD-2-Clause", BSD_2_CLAUSE, ["BSD 2-Clause License"]),
        ("BSD-3-Clause", BSD_3_CLAUSE, ["BSD 3-Clause License"]),
        ("Apache-2.0", APACHE_HEADER, []),
    ]:
        for title, rights_notice in product(
            ["", *titles], ["", "All rights reserved."]
        ):
            yield license_id, PERMISSIVE, f"{title}\n{rights_notice}\n{text}"
    yield "MPL-2.0", COPYLEFT, MPL_HEADER
    for version in (2, 3):
        yield f"GPL-{version}.0-or-later", COPYLEFT, _GPL_HEADER.format(version=version)
    yield "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
    yield "LicenseRef-Public-Domain", PUBLIC_DOMAIN, "This work is in the public domain."
    for license_id, category, aliases in _iter_license_aliases():
        for notice_parts in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, aliases
        ):
            yield license_id, category, " ".join(notice_parts)
        yield license_id, category, f"SPDX-License-Identifier: {license_id}"


def _iter_license_aliases() -> Iterator[tuple[str, str, list[str]]]:
    """Yield each licence's id, its category and the aliases used for it in notices."""
    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        yield name, PERMISSIVE, [name, f"{name} License"]
    for short_name, title, category in [
        ("Apache", "Apache License", PERMISSIVE),
        ("MPL", "Mozilla Public License", COPYLEFT),
    ]:
        yield f"{short_name}-2.0", category, [
            f"{short_name} 2.0",
            f"{title} 2.0",
            f"{title}, Version 2.0",
        ]
    yield "CC0-1.0", PUBLIC_DOMAIN, ["CC0", "CC0 1.0"]
    yield "Unlicense", PUBLIC_DOMAIN, ["Unlicense"]
    for short_name, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = [
                f"{short_name} {version}",
                f"{short_name} v{short_version}",
                f"GNU {title} v{version}",
            ]
            yield f"{short_name}-{version}-only", COPYLEFT, [
                *aliases,
                f"GNU {title}, version {short_version}",
            ]
    for code, (title, category) in _CREATIVE_COMMONS.items():
        for version, scope in [("3.0", "Unported"), ("4.0", "International")]:
            name = f"Creative Commons {title} {version} {scope} License"
            yield f"CC-{code}-{version}", category, [
                f"CC {code} {version}",
                name,
                f"a {name}",
            ]
