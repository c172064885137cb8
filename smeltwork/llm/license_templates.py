"""Text templates for detecting common licenses, keyed by SPDX identifier."""

import re
from importlib.resources import files

# Fallback for notices that name no license. Any named license in the same file takes precedence.
PROPRIETARY = "LicenseRef-Proprietary"

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
_GNU_DISCLAIMER = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You "
    "should have received a copy of the {name} along with this program."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Names and aliases of each license.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
}

# The opening of each license's published text or standard file header.
_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format(
        name="GNU Affero General Public License", version="3"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied."
    ),
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": (
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "GPL-2.0": _GNU_NOTICE.format(name="GNU General Public License", version="2"),
    "GPL-3.0": _GNU_NOTICE.format(name="GNU General Public License", version="3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_NOTICE.format(
        name="GNU Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU_NOTICE.format(
        name="GNU Lesser General Public License", version="3"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    PROPRIETARY: "All rights reserved.",
}

# Full GNU file headers, including the warranty disclaimer.
_HEADERS = {
    spdx: f"{_NOTICES[spdx]} {_GNU_DISCLAIMER.format(name=names[0].partition(',')[0])}"
    for spdx, names in _LICENSE_NAMES.items()
    if "GPL" in spdx
}

# Full published license texts.
_FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(
        files(__package__).joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    )
    if file.name.endswith(".txt")
}

# These licenses share most of their text with one of the above and would be misclassified as it. Unless they have
# their own file in `license_texts`, approximate them with a retitled copy of the similar license.
_RETITLED_TEXTS = {
    "AGPL-3.0": re.sub(
        r"(?i)GNU\s+(Affero\s+)?General",
        lambda match: "GNU General" if match[1] else "GNU Affero General",
        _FULL_TEXTS["GPL-3.0"].replace(
            "13. Use with", "13. Remote Network Interaction; Use with"
        ),
    ),
    **{
        spdx: _FULL_TEXTS["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", title)
        for spdx, title in {
            "CC-BY-4.0": "Attribution",
            "CC-BY-NC-4.0": "Attribution-NonCommercial",
            "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
            "CC-BY-ND-4.0": "Attribution-NoDerivatives",
        }.items()
    },
}

_SENTENCE_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "Released under the {}",
    "This work is licensed under the {}",
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_NOTICES.items(),
    *_HEADERS.items(),
    *(_RETITLED_TEXTS | _FULL_TEXTS).items(),
    # LGPL-3.0 only adds permissions to GPL-3.0, so both texts often appear in the same file.
    ("LGPL-3.0", _FULL_TEXTS["LGPL-3.0"] + _FULL_TEXTS["GPL-3.0"]),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, sentence.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for sentence in _SENTENCE_TEMPLATES
    ),
)
