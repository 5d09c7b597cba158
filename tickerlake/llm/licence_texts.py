"""Licence phrases, notices and texts that the licence scan looks for."""

# Phrase to label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label and how notices name the licence.
NAMES = [
    ("mit", "MIT License"),
    ("isc", "ISC License"),
    ("0bsd", "Zero-Clause BSD License"),
    ("bsd", "BSD License"),
    ("bsd-2", "BSD 2-Clause License"),
    ("bsd-2", "Simplified BSD License"),
    ("bsd-3", "BSD 3-Clause License"),
    ("bsd-3", "New BSD License"),
    ("apache-2", "Apache License, Version 2.0"),
    ("apache-2", "Apache License 2.0"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-2", "GNU General Public License v2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-3", "GNU General Public License v3"),
    ("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
    ("lgpl-2.1", "GNU Lesser General Public License v2.1"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    ("lgpl-3", "GNU Lesser General Public License v3"),
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("agpl-3", "GNU Affero General Public License v3"),
    ("mpl-1.1", "Mozilla Public License, Version 1.1"),
    ("mpl-2", "Mozilla Public License, Version 2.0"),
    ("mpl-2", "Mozilla Public License, v. 2.0"),
    ("epl-1", "Eclipse Public License, Version 1.0"),
    ("epl-1", "Eclipse Public License v1.0"),
    ("epl-2", "Eclipse Public License, Version 2.0"),
    ("epl-2", "Eclipse Public License v2.0"),
    ("bsl-1", "Boost Software License, Version 1.0"),
]

# Parts of Creative Commons names, in all combinations that exist.
CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def gnu(kind: str, number: str) -> str:
    """Whose first version number after the name is ``number``."""
    return rf"\bgnu {kind}general public license (?:(?!v(?:ersion )?\d).)*v(?:ersion )?{number}\b"


def creative_commons(label: str) -> str:
    """Just the parts of ``label``, in short or in full."""
    full = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv[a-z]*"}
    parts = label.split("-")[2:]
    short, long = "".join(f" {p}" for p in parts), "".join(f" {full[p]}" for p in parts)
    return rf"\bcc by{short}\b(?! (?:nc|sa|nd)\b)|\battribution{long}\b(?! (?:{'|'.join(full.values())})\b)"


# Label to a pattern of the words that tell the licence from others like it.
TELLING = {
    "apache-2": r"\bapache license (?:version )?2\b|\blicense 2 0\b",
    "bsd-2": r"\b2 clause\b|\bsimplified\b|\bbinary form must reproduce\b(?!.*\b(?:endorse|advertising materials)\b)",
    "bsd-3": r"\b3 clause\b|\bnew bsd\b|^(?!.*\badvertising materials\b).*\bendorse\b",
    "bsd-4": r"\badvertising materials\b",
    "gpl-2": gnu("", "2"),
    "gpl-3": gnu("", "3"),
    "lgpl-2.1": gnu("lesser ", "2 1"),
    "lgpl-3": gnu("lesser ", "3"),
    "agpl-3": gnu("affero ", "3"),
    "mpl-1.1": r"\bmozilla public license (?:v|version) 1 1\b",
    "mpl-2": r"\bmozilla public license (?:v|version) 2\b",
    "epl-1": r"\beclipse public license (?:v|version )1\b",
    "epl-2": r"\beclipse public license (?:v|version )2\b",
    **{label: creative_commons(label) for label in CREATIVE_COMMONS},
}

GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind}General Public License as published by the Free Software Foundation, either version {number} of the
License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
{kind}General Public License for more details.
"""

BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
"""
BSD_NAMES = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Label and wording, of short notices first.
TEXTS = [
    *[(label, f"under the {name}") for label, name in NAMES],
    *[(label, f"licensed under a Creative Commons {name}") for label, name in CREATIVE_COMMONS.items()],
    *[(label, f"licensed under the Creative Commons {name}") for label, name in CREATIVE_COMMONS.items()],
    *[(label, f"licensed under {label}") for label in CREATIVE_COMMONS],
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""),
    ("isc", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""),
    ("apache-2", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""),
    ("0bsd", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""),
    ("bsd-2", BSD_START + BSD_END),
    ("bsd-3", BSD_START + "3. " + BSD_NAMES + BSD_END),
    ("bsd-4", BSD_START + BSD_ADVERTISING + "4. " + BSD_NAMES + BSD_END),
    ("gpl-2", GNU_NOTICE.format(kind="", number="2")),
    ("gpl-3", GNU_NOTICE.format(kind="", number="3")),
    ("lgpl-2.1", GNU_NOTICE.format(kind="Lesser ", number="2.1")),
    ("lgpl-3", GNU_NOTICE.format(kind="Lesser ", number="3")),
    ("agpl-3", GNU_NOTICE.format(kind="Affero ", number="3")),
    ("mpl-1.1", """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/
"""),
    ("mpl-2", """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""),
    ("bsl-1", """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce,
display, distribute, execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the
following:
"""),
    ("zlib", """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
"""),
    ("unlicense", """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
"""),
    ("cc0", """
To the extent possible under law, the author has waived all copyright and related or neighboring
rights to this work.
"""),
]
