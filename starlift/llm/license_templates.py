"""Text templates for detecting common licenses, by SPDX identifier."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-Proprietary"

# The names under which each license is cited.
_LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "Unlicense": ("Unlicense",),
}

# A bare name counts as a license notice on its own line, but not when mentioned within other text.
BARE_LICENSE_NAMES = frozenset(
    name for names in _LICENSE_NAMES.values() for name in names
)

# Sentence templates that cite a license by name.
_CITATION_TEMPLATES = (
    "{}",
    "Licensed under the {}",
    "Licensed under a {}",
    "Licensed under {}",
    "Released under the {}",
    "Released under {}",
    "Distributed under the {}",
    "Available under the {}",
    "Governed by the {}",
    "Under the terms of the {}",
    "This work is licensed under the {}",
    "This file is distributed under the terms of the {}",
)

# Opening text of the licenses and their standard headers.
_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. {} This software is provided by the copyright holders and contributors "
    "as is and any express or implied warranties, including, but not limited to, the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed. In no "
    "event shall the copyright holder or contributors be liable for any direct, indirect, "
    "incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business "
    "interruption) however caused and on any theory of liability, whether in contract, strict "
    "liability, or tort (including negligence or otherwise) arising in any way out of the use of "
    "this software, even if advised of the possibility of such damage."
)
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
_NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "BSD-2-Clause": _BSD_NOTICE.format(""),
    "BSD-3-Clause": _BSD_NOTICE.format(
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# (SPDX identifier, template text) pairs.
TEMPLATES = (
    *_NOTICES.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, f"SPDX-License-Identifier: {spdx}-{suffix}")
        for spdx in _LICENSE_NAMES
        if "GPL" in spdx
        for suffix in ("only", "or-later")
    ),
    *(
        (spdx, citation.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for citation in _CITATION_TEMPLATES
    ),
    (PROPRIETARY, "All rights reserved."),
)
