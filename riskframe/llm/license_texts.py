"""Reference texts for common licenses: short licenses in full, standard headers, and one-sentence notices."""

from __future__ import annotations

from collections.abc import Iterator

# License categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Notices are generated from every combination of opening, verb, article, license name and ending.
NOTICE_OPENINGS = (
    "",
    *(
        f"This {work_type} is"
        for work_type in (
            "article",
            "code",
            "document",
            "file",
            "project",
            "software",
            "work",
        )
    ),
)
NOTICE_VERBS = tuple(
    f"{verb} under"
    for verb in ("available", "distributed", "licensed", "published", "released")
)
NOTICE_ARTICLES = ("", "a", "the", "the terms of the")
NOTICE_TAGS = ("License:", "SPDX-License-Identifier:")
NOTICE_ENDINGS = ("", "License")

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

_GNU_VERSIONS = {
    ("GPL", "GNU General Public License"): ("2.0", "3.0"),
    ("LGPL", "GNU Lesser General Public License"): ("2.1", "3.0"),
    ("AGPL", "GNU Affero General Public License"): ("3.0",),
}
_CREATIVE_COMMONS_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}


def license_names() -> Iterator[tuple[str, str, str]]:
    """Yield (SPDX identifier, terms, name) for each license name variant used in notices."""
    for license_id in ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Zlib"):
        yield license_id, "permissive", license_id
    yield "Unlicense", "public-domain", "Unlicense"
    for name in ("CC0", "CC0 1.0", "CC0 1.0 Universal"):
        yield "CC0-1.0", "public-domain", name

    versioned = [
        ("Apache", "Apache License", "2.0", "permissive"),
        ("MPL", "Mozilla Public License", "2.0", "copyleft"),
    ]
    versioned += [
        (*names, version, "copyleft")
        for names, versions in _GNU_VERSIONS.items()
        for version in versions
    ]
    for short_name, full_name, version, terms in versioned:
        for name in (
            (short_name, full_name, f"GNU {short_name}")
            if full_name.startswith("GNU")
            else (short_name, full_name)
        ):
            for version_prefix in ("", "v", "version"):
                yield f"{short_name}-{version}", terms, f"{name} {version_prefix} {version}"

    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        full_name = " ".join(
            ["Creative Commons", *map(_CREATIVE_COMMONS_ELEMENTS.get, code.split("-"))]
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            for name in (
                f"CC {code} {version}",
                f"{full_name} {version}",
                f"{full_name} {version} {scope}",
            ):
                yield f"CC-{code}-{version}", terms, name


def license_wordings() -> Iterator[tuple[str, str, str]]:
    """Yield (identifier, terms, text) for each full license text or standard header."""
    full_texts = {
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(third_clause=""),
        "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "MIT": _MIT,
    }
    for name, text in full_texts.items():
        for title in (
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        ):
            yield name, "permissive", title + text

    yield "MIT", "permissive", _MIT.split("\n\n")[0]
    for header in (_APACHE_HEADER, _APACHE_HEADER.split("\n\n")[0]):
        yield "Apache-2.0", "permissive", header
    yield "MPL-2.0", "copyleft", _MOZILLA_HEADER
    for (short_name, full_name), versions in _GNU_VERSIONS.items():
        for version in versions:
            for work_type in ("library", "program"):
                header = _GNU_HEADER.format(
                    thing=work_type, name=full_name, version=version
                )
                yield f"{short_name}-{version}-or-later", "copyleft", header
    yield "Unlicense", "public-domain", "This is free and unencumbered software released into the public domain."
    yield "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
