import pytest

from llm.rows import documents, empty
from sparecast.llm.license_scan import Template, align, find_licenses, notices_in
from sparecast.llm.license_templates import NOTICES


def test_alignment_keeps_order_and_equality():
    text, template = "the a of b the c of d x e".split(), "the b the of c d e".split()
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(pairs) >= 5


def test_each_notice_is_found_in_other_text(spark):
    texts = [f"Some words of the author, and more. {text} The end of it, with the date." for _, text in NOTICES]
    rows = find_licenses(documents(spark, [*texts, "licensed under no license", "", None]), keep=["text"]).collect()
    assert [r.found[0].license if r.found else None for r in rows] == [name for name, _ in NOTICES] + [None] * 3
    assert all(r.found[0].start == 7 and len(r.found) == 1 for r in rows[:-3])
    assert find_licenses(empty(spark)).count() == 0


def test_changed_and_repeated_notices():
    words = "x released under the well known mit license y released under the mit license".encode().split()
    found = list(Template("MIT", "Released under the MIT License").occurs_in(words, set(words), 0.9))
    assert [(start, end) for _, start, end in found] == [(1, 8), (9, 14)]


GNU = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""


@pytest.mark.parametrize(
    "text, license_id",
    [
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC-BY-NC-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution 3.0 International License.", None),
        (GNU.format("General", 2), "GPL-2.0"),
        (GNU.format("General", 3), "GPL-3.0"),
        (GNU.format("Lesser General", 3), "LGPL-3.0"),
        (GNU.format("Lesser General", "2.1"), "LGPL-2.1"),
        (GNU.format("Affero General", 3), "AGPL-3.0"),
        (GNU.format("General", 1), None),
        (BSD, "BSD-2-Clause"),
        (BSD + "3. Neither the name of the Inn nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", "BSD-3-Clause"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.", "Unlicense"),
        ("# SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", "0BSD"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ],
)
def test_similar_licences_are_told_apart(text, license_id):
    found = notices_in(f"Some code. {text} And more of it.".encode(), [Template(*notice) for notice in NOTICES])
    assert [notice[0] for notice in found] == [license_id] * bool(license_id)
