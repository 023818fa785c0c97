"""Wordings of common licence notices, by SPDX identifier (or a name of the same form)."""

#: Words that tell licences with otherwise equal notices apart.
TELLING_WORDS = frozenset(
    "0 1 2 3 4 5 nc sa nd noncommercial sharealike noderivatives noderivs lesser library affero neither endorse".split()
)

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = [("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_CONDITIONS = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)


def _gnu_id(name: str, version: str) -> str:
    return f"{name}-{version}" if "." in version else f"{name}-{version}.0"


def _gnu_notices() -> list[tuple[str, str]]:
    """The sentence and the file header of each GNU licence."""
    out = []
    for name, version in _GNU_VERSIONS:
        title = f"GNU {_GNU[name]} Public License"
        out += [
            (_gnu_id(name, version), f"This work is licensed under the {title}, version {version}."),
            (
                _gnu_id(name, version),
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"{title} as published by the Free Software Foundation, either version {version} of the License, or (at your "
                "option) any later version.",
            ),
        ]
    return out


#: Published licence notices; placeholders for names and years are left out.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    *_gnu_notices(),
    # The first words stand in all licences of this family; on their own they mean the most common one.
    ("BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        _BSD + _BSD_CONDITIONS + " Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in _CREATIVE_COMMONS.items()),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code in _CREATIVE_COMMONS),
    ("All-rights-reserved", "All rights reserved."),
]

NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in NOTICES) if name != "All-rights-reserved"]
