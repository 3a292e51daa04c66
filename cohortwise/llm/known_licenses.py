"""Built-in licence texts and one-line notices for licence scanning, keyed by SPDX identifier."""

from __future__ import annotations

_WARRANTY_DISCLAIMER = """\
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {parties} BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

""" + _WARRANTY_DISCLAIMER.format(parties="AUTHORS OR COPYRIGHT HOLDERS")

_UNLICENSE = f"""\
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law.

{_WARRANTY_DISCLAIMER.format(parties="AUTHORS")}
For more information, please refer to <http://unlicense.org/>
"""

_BSD = """\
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
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_NO_ENDORSEMENT_CLAUSE = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
"""

_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_ISC_NOTICE_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_NOTICE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_GPL_NOTICE = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""

# Full published texts of short licences, and standard file headers of long ones.
LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_NOTICE,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_NO_ENDORSEMENT_CLAUSE),
    "GPL-3.0-or-later": _GPL_NOTICE,
    "ISC": _ISC.format(condition=_ISC_NOTICE_CONDITION),
    "MIT": _MIT,
    "Unlicense": _UNLICENSE,
}

# Precomputed ``licenses.compute_digests`` output (digest, verbatim digest) for the published text of each long
# licence. The Apache licence has a second pair for its terms without the appendix.
PUBLISHED_DIGESTS = {
    "Apache-2.0": (
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "94682a8b2cc23ae3196ba3470083d5c6c2cc56d0d320c2bd256c5c7de2182566",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9",
    ),
    "Artistic-1.0-Perl": (
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    ),
    "CC0-1.0": (
        "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf",
        "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    ),
    "GFDL-1.2-only": (
        "a0ddd2d251f642af28cc6a36a7ce0b2d333e47eb65a80860434965598c2b74b2",
        "f247ea6d6414843c09da50627eee0871d36026d1c8a42788fcb2b2ab01418c9c",
    ),
    "GFDL-1.3-only": (
        "ea3bd4e25191f5d44ef6ba2606606671883552d027499d4332f3b28fa5869bc6",
        "709adc98f198079eee3d47286125aa17ad0c8352759a2fc9ad97a1beebcda842",
    ),
    "GPL-1.0-only": (
        "1c64f8d04acc1780bcf82d7c0d654657f81e65150555b767df4b20c6917f5649",
        "9d7957b51f2267c8c5ad476dbb3988caa786cbd8724c943959811c8e7832c23a",
    ),
    "GPL-2.0-only": (
        "779182b0660b3ee80a61621f756a166c890d66c4681c2a6cf354bc95107e5a5c",
        "31def3102b364f8781c78ce56245f40563df3bc7f34a77f701b521ed49780f02",
    ),
    "GPL-3.0-only": (
        "9600d9e2b1837d57635f0d93712569a9232291d00f0c0d121081d8b001893002",
        "e0641ea9d84180e39f100795320adb0a978becc41a6c2d37f0b607da58c09ba4",
    ),
    "LGPL-2.0-only": (
        "dc10e8d37e0cfbd6cf4d0532497e174038043083d095eb6ac5942801340d7756",
        "3536a03a4f82d3c94c13bfcb3a54ab9fa7fbed4f0cdf9c923f6d1cd67bf139f1",
    ),
    "LGPL-2.1-only": (
        "65f9d69e230452048295bc3bc4aedf0d3db1822bfafd38717e334b4a6133a24b",
        "d8a72675d23fc44e6b1f558f4f4e60abeb3560df58bd5a475bea4dae04a5503e",
    ),
    "LGPL-3.0-only": (
        "4a580792cb8f56b6782e024b0245ef6fd5fc67873fca50a2ea4d853b0e645bd7",
        "492b82ddc82a49b3cbdd582f892fb219b5f5cf9860b5b438db730e41b7b54695",
    ),
    "MPL-1.1": (
        "1f7415a12d5be39fcda5213096f5ce78931b1699957e13f63bbf73990a387782",
        "0681c93d88621f00c0fd4af9e1a2cbc5561de76df757c144199d57a7baf7a2ce",
    ),
    "MPL-2.0": (
        "1ad75b369e4e70a88e672e50e3e71cf8f93cdda3a54d15eeba5341c3331f51af",
        "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
    ),
}

# Licence names as they appear in titles and notices.
LICENSE_NAMES = {
    "0BSD": "BSD Zero Clause License",
    "AGPL-3.0-only": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    **{
        f"CC-{terms}-4.0": f"CC {terms} 4.0"
        for terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
    },
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0-only": "GNU General Public License, version 2",
    "GPL-3.0-only": "GNU General Public License, version 3",
    "GPL-3.0-or-later": "GNU General Public License, version 3 or later",
    "ISC": "ISC License",
    "LGPL-3.0-only": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "Unlicense": "Unlicense",
}


def get_built_in_texts() -> list[tuple[str, str]]:
    """Return (SPDX id, text) pairs for each licence with and without its title, plus common notices and SPDX tags."""
    title_variants = [
        (license_id, f"{title}\n{text}")
        for license_id, text in LICENSE_TEXTS.items()
        for title in (
            "",
            LICENSE_NAMES[license_id],
            f"The {LICENSE_NAMES[license_id]}",
            f"The {LICENSE_NAMES[license_id]} ({license_id})",
        )
    ]
    notices = [
        (license_id, f"{subject} {verb} under {article} {name}")
        for license_id, name in LICENSE_NAMES.items()
        for subject in (
            "",
            "This work is",
            "This file is",
            "This project is",
            "This software is",
        )
        for verb in ("licensed", "released", "distributed")
        for article in ("", "the", "the terms of the")
    ]
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ]
    return [
        *title_variants,
        *notices,
        *spdx_tags,
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
