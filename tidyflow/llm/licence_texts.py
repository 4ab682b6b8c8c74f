"""Wordings of common licences: full texts, standard file headers and one-line notices.

Long licences stand in the folder ``full_licences``, in files named for their SPDX id.
"""

from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""

MIT_LAST = """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

ISC_LAST = """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_ZERO = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_3_LAST = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

BSD_LAST = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""

APACHE_2 = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

MPL_2 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

#: (SPDX id, wording); of a licence's wordings that fit equally well the first counts, so longer ones stand first.
TEXTS = [
    ("MIT", MIT + MIT_LAST),
    ("MIT", MIT),
    ("ISC", ISC + ISC_LAST),
    ("ISC", ISC),
    ("0BSD", BSD_ZERO + ISC_LAST),
    ("BSD-2-Clause", BSD_2 + BSD_LAST),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_2 + BSD_3_LAST + BSD_LAST),
    ("BSD-3-Clause", BSD_2 + BSD_3_LAST),
    ("Zlib", ZLIB),
    ("Apache-2.0", APACHE_2),
    ("MPL-2.0", MPL_2),
    ("Unlicense", UNLICENSE),
]

#: (SPDX id, names in notices, with their article).
NAMES = [
    ("MIT", ["the MIT License"]),
    ("ISC", ["the ISC License"]),
    ("0BSD", ["the BSD Zero Clause License", "the Zero-Clause BSD License"]),
    ("BSD-2-Clause", ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"]),
    ("BSD-3-Clause", ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"]),
    ("Zlib", ["the zlib License"]),
    ("BSL-1.0", ["the Boost Software License, Version 1.0"]),
    ("Apache-2.0", ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"]),
    ("MPL-2.0", ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"]),
    ("EPL-2.0", ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0"]),
    ("Unlicense", ["the Unlicense"]),
    ("CC0-1.0", ["the Creative Commons CC0 1.0 Universal License", "CC0 1.0"]),
]
for _short, _kind, _version in [
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Lesser ", "2.1"),
    ("LGPL", "Lesser ", "3"),
    ("AGPL", "Affero ", "3"),
]:
    _id = f"{_short}-{_version if '.' in _version else _version + '.0'}"
    _name = f"the GNU {_kind}General Public License"
    TEXTS += [(_id, GPL.format(_kind, _version).replace("program", work)) for work in ("program", "library")]
    NAMES.append((_id, [f"{_name}, version {_version}", f"{_name} v{_version}", f"{_name} v{_version}.0", f"the {_short}v{_version}"]))
for _code, _terms in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    NAMES.append((f"CC-{_code}-4.0", [f"a Creative Commons {_terms} 4.0 International License", f"CC {_code} 4.0"]))

NOTICES = ["This work is licensed under {}.", "Licensed under {}.", "Released under {}.", "Distributed under {}."]

LONG_TEXTS = [
    (path.name.removesuffix(".txt"), path.read_text("utf-8"))
    for path in sorted(files(__package__).joinpath("full_licences").iterdir(), key=lambda path: path.name)
]

#: (SPDX id, wording); a licence may have several wordings.
LICENCES = LONG_TEXTS + TEXTS + [(_id, notice.format(name)) for _id, names in NAMES for name in names for notice in NOTICES]
