"""Reference texts, standard notices and names of common licenses, keyed by SPDX identifier."""

from __future__ import annotations

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not
be misrepresented; you must not claim that you wrote the original software."""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_LICENSE_TEXTS = {
    "MIT": [_MIT, "MIT License"],
    "ISC": [_ISC, "ISC License"],
    "BSD-2-Clause": [_BSD_2, "BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": [_BSD_3, "BSD 3-Clause", "3-Clause BSD"],
    "Apache-2.0": [_APACHE, "Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": [
        _MPL,
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ],
    "Unlicense": [_UNLICENSE],
    "Zlib": [_ZLIB],
    **{
        spdx: [
            _GNU_NOTICE.format(name=name, version=version),
            f"{name}, version {version}",
            f"{name} v{version}",
        ]
        for spdx, (name, version) in _GNU.items()
    },
    "CC0-1.0": ["CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    **{
        f"CC-{variant}-{version}": [
            f"CC {variant} {version}",
            f"Creative Commons {name} {version}",
            f"creativecommons.org/licenses/{variant}/{version}",
        ]
        for variant, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
}

# (SPDX identifier, template text) pairs used for license detection.
TEMPLATES = (
    *(
        (spdx, text)
        for spdx, texts in _LICENSE_TEXTS.items()
        for text in [*texts, f"SPDX-License-Identifier: {spdx}"]
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
