"""Notices of licenses that differ in a word or a clause, in texts made up for the tests."""

from __future__ import annotations

import pytest
import zstandard

from fxflows.llm import licenses

KNOWN = [licenses._Template(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]


def _found(text: str) -> list[str]:
    return [n["license"] for n in licenses._notices(text, KNOWN, zstandard.ZstdCompressor(level=3, write_content_size=False), licenses.MAX_CHANGED)]


@pytest.mark.parametrize("name", licenses.TEMPLATES)
def test_each_wording_gives_its_own_license(name):
    for text in licenses.TEMPLATES[name]:
        assert _found(f"Some words before. {text} Some words after it.") == [name]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.0.", ["GPL-3.0"]),
        ("This work is licensed under the GNU General Public License, version 1.", []),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.", []),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
            "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
            ["LGPL-2.1"],
        ),
    ],
)
def test_near_misses(text, expected):
    assert _found(text) == expected
