"""Find license notices in documents by conditional compression.

A block of text compresses far better with a license's own wording as the
dictionary.  Blocks around words that every notice uses are compressed with
each template, the templates are ranked by how much they save, and the winner
counts only if the exact differences in wording are few and none is in a name,
variant or version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_TWO = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
_BSD_END = "THIS SOFTWARE IS PROVIDED BY"

_GNU = [
    ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"), ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0"),
]
_CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]


def _gnu(title: str, version: str) -> list[str]:
    """Short notice, and the long one for this version alone and for later ones too."""
    version = version.removesuffix(".0")
    # "Library" is part of a name as well, so notices of libraries have wordings of their own.
    starts = [f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License" for what in ("program", "library")]
    ends = [
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"as published by the Free Software Foundation, version {version} of the License.",
        f"version {version} as published by the Free Software Foundation.",
    ]
    return [f"This work is licensed under the GNU {title} Public License, version {version}.", *(f"{start} {end}" for start in starts for end in ends)]


#: Public wording of common license notices.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "BSD": [_BSD],
    "BSD-2-Clause": [f"{_BSD} {_BSD_TWO} {_BSD_END}"],
    "BSD-3-Clause": [f"{_BSD} {_BSD_TWO} {_BSD_NAMES} {_BSD_END}"],
    "BSD-4-Clause": [f"{_BSD} {_BSD_TWO} {_BSD_ADVERTISING} {_BSD_NAMES} {_BSD_END}"],
    **{f"{short}-{version}": _gnu(title, version) for short, title, version in _GNU},
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    **{
        f"CC-{short}-4.0": [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {title} 4.0 International License."]
        for short, title in _CREATIVE_COMMONS
    },
}

#: Lower-case parts of words, at least one of which every template holds.
CUES = ("licen", "permission is", "redistribut")

#: Words that tell licenses apart, besides versions: these must all agree.
NAMES = frozenset(
    "gnu general lesser library affero apache mit mozilla bsd cc nc sa nd attribution noncommercial sharealike noderivatives noderivs "
    "neither advertising endorse provided".split()
)

#: Share of a template's words that may differ.
MAX_CHANGED = 0.1

_WORD = re.compile(r"[\w.+-]*\w")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _identity(words: list[str]) -> list[str]:
    """Names and versions in order; version 3 is 3.0, and numbers of list items are none."""
    out = []
    for before, word in zip(["", *words], words):
        if version := re.fullmatch(r"(?:.*-)?v?(\d{1,2}(?:\.\d+)*)", word):
            if "." in word or word[0] == "v" or before in ("version", "v"):
                out.append(re.sub(r"(\.0)+$", "", version[1]))
        else:
            out += [x for x in word.split("-") if x in NAMES]
    return out


class _Template:
    def __init__(self, name: str, text: str):
        self.name, self.words = name, _words(text)
        self.identity = _identity(self.words)
        if not any(cue in text.lower() for cue in CUES):
            raise ValueError(f"the {name} template holds none of the cues {CUES}")
        self.cue = next(i for i, x in enumerate(self.words) if _is_cue(self.words, i))
        wording = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=wording, write_content_size=False)


def _is_cue(words: list[str], i: int) -> bool:
    pair = " ".join(words[i : i + 2])
    return any(pair.startswith(c) if " " in c else c in words[i] for c in CUES)


def _notices(text: str, templates: list[_Template], plain: zstandard.ZstdCompressor, max_changed: float) -> list[dict]:
    """Notices in one text, in order; where they overlap, the longest."""
    words = [(m.start(), m.end(), m.group().lower()) for m in _WORD.finditer(text)]
    lower, found = [x[2] for x in words], []
    for cue in (i for i in range(len(lower)) if _is_cue(lower, i)):
        ranked = []
        for t in templates:
            start = max(0, cue - t.cue)
            block = lower[start : start + len(t.words)]
            body = " ".join(block).encode()
            alone = len(plain.compress(body))
            ranked.append(((alone - len(t.packer.compress(body))) / alone, len(t.words), start, t))
        ranked.sort(key=lambda r: r[:3], reverse=True)
        for gain, size, start, t in ranked:
            if gain <= 0:
                break
            # Words added to the notice push its last ones out of the block.
            for more in range(int(max_changed * size) + 1):
                block = lower[start : start + size + more]
                if _identity(block) == t.identity:
                    break
            else:
                continue
            steps = [o for o in SequenceMatcher(None, t.words, block, autojunk=False).get_opcodes() if o[0] != "equal"]
            missing, added = [x for o in steps for x in t.words[o[1] : o[2]]], [x for o in steps for x in block[o[3] : o[4]]]
            if max(len(missing), len(added)) <= max_changed * size:
                found.append({"license": t.name, "start": words[start][0], "end": words[start + len(block) - 1][1], "gain": gain, "missing": missing, "added": added})
                break
    kept: list[dict] = []
    for notice in sorted(found, key=lambda f: (f["start"] - f["end"], f["start"])):
        if all(notice["end"] <= k["start"] or notice["start"] >= k["end"] for k in kept):
            kept.append(notice)
    return sorted(kept, key=lambda f: f["start"])


def license_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: dict[str, list[str]] | None = None,
    max_changed: float = MAX_CHANGED,
) -> DataFrame:
    """One row for each license notice found in the texts.

    Returns ``id_col``, ``license``, ``start`` and ``end`` (characters, from 0),
    ``gain`` (share of the compressed size that the template saves), and the
    template's ``missing`` and the text's ``added`` words.  Templates are tried
    in order of their gain until one has at most ``max_changed`` of its words
    changed and the same names and versions (see ``NAMES``); capitals, punctuation and line breaks do not count.  Texts that
    are null, empty or without a notice give no row.  Other columns are ignored.
    """
    wording = templates or TEMPLATES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [_Template(name, text) for name, texts in wording.items() for text in texts]
        plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        for batch in batches:
            rows = [(i, n) for i, text in enumerate(batch.column(1)) for n in _notices(text.as_py(), known, plain, max_changed)]
            found = pa.array([n for _, n in rows], notice)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([i for i, _ in rows], pa.int64())), *found.flatten()], ["id", *(f.name for f in notice)])

    strings = pa.list_(pa.string())
    notice = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("gain", pa.float64()), ("missing", strings), ("added", strings)])
    kind, lower = docs.schema[id_col].dataType.simpleString(), F.lower(F.regexp_replace(text_col, r"\s+", " "))
    cued = F.lit(False)
    for cue in CUES:
        cued = cued | (lower if " " in cue else F.lower(text_col)).contains(cue)
    schema = f"id {kind}, license string, start int, end int, gain double, missing array<string>, added array<string>"
    return docs.where(cued).select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
