"""Licence notices in texts, found by how well known wording helps to compress them.

Every stretch of a text that may hold a notice is compressed once without help
and once with each known notice as a raw dictionary.  The notices that save the
most bytes are then compared with the stretch word by word, which confirms one
and says how its wording differs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wording by which a licence is granted or rights are kept, with the licence's name.
NOTICES = (
    ("MIT", "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache", "under the Apache License, Version"),
    ("GPL", "under the GNU General Public License"),
    ("GPL", "under the terms of the GNU General Public License"),
    ("LGPL", "under the GNU Lesser General Public License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("AGPL", "under the GNU Affero General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    ("MPL", "subject to the terms of the Mozilla Public License"),
    ("MPL", "under the Mozilla Public License"),
    ("BSD", "under the BSD License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC BY", "licensed under CC BY"),
    ("CC BY-SA", "licensed under CC BY-SA"),
    ("CC BY-NC", "licensed under CC BY-NC"),
    ("CC BY-ND", "licensed under CC BY-ND"),
    ("CC BY-NC-SA", "licensed under CC BY-NC-SA"),
    ("CC BY-NC-ND", "licensed under CC BY-NC-ND"),
    ("CC BY", "under a Creative Commons Attribution License"),
    ("CC BY", "under the Creative Commons Attribution License"),
    ("Unlicense", "free and unencumbered software released into the public domain"),
    ("reserved", "All rights reserved"),
)

#: A text without any of these has no notice.  They also start the stretches that are looked at.
SIGNS = ("licens", "licenc", "permission", "redistribution", "reserved", "unencumbered")

#: Notices with the largest savings that are compared word by word.
COMPARED = 8
#: Share of a notice's words that must stand in the text in order, and words that may stand between them.
WORDING, BETWEEN = 0.85, 2

_WORD = re.compile(r"[^\W_]+")
_VERSION = re.compile(r"\A\W*(?:(?:international|unported|version|v)\W*)*([0-9]+(?:\.[0-9]+)*)", re.I)


class Notices:
    """Known notices, ready to compress with and to compare."""

    def __init__(self, notices: Sequence[tuple[str, str]] = NOTICES):
        self.names = [name for name, _ in notices]
        self.words = [_WORD.findall(wording.lower()) for _, wording in notices]
        self.reach = max(map(len, self.words)) + BETWEEN * 2
        options = {"level": 19, "write_content_size": False, "write_checksum": False}
        self.plain = zstandard.ZstdCompressor(**options)
        # The wording stands in the dictionary twice, as very short ones aren't taken.
        self.helped = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict((" " + " ".join(words)).encode() * 2, dict_type=zstandard.DICT_TYPE_RAWCONTENT), **options
            )
            for words in self.words
        ]

    def _compared(self, notice: int, words: list[str], at: int) -> tuple[int, int, str, str] | None:
        """(first word, end, missing, inserted) of a notice with its sign at ``at``, or None if the wording is another."""
        known = self.words[notice]
        best = None
        for sign in (i for i, word in enumerate(known) if word.startswith(SIGNS)):
            start = max(0, at - sign - BETWEEN)
            near = words[start : at - sign + len(known) + BETWEEN]
            same = [b for b in SequenceMatcher(None, known, near, autojunk=False).get_matching_blocks() if b.size]
            if sum(b.size for b in same) < WORDING * len(known):
                continue
            first, end = same[0].b, same[-1].b + same[-1].size
            found = {i for b in same for i in range(b.b, b.b + b.size)}
            kept = {i for b in same for i in range(b.a, b.a + b.size)}
            inserted = [near[i] for i in range(first, end) if i not in found]
            missing = [word for i, word in enumerate(known) if i not in kept]
            if len(inserted) <= BETWEEN and (best is None or len(missing) + len(inserted) < best[0]):
                best = len(missing) + len(inserted), start + first, start + end, " ".join(missing), " ".join(inserted)
        return best and best[1:]

    def found_in(self, text: str) -> Iterator[dict]:
        """The notices of a text in order; of those that overlap, the one that differs least, then the longest."""
        matches = list(_WORD.finditer(text))
        words = [m[0].lower() for m in matches]
        found: dict[tuple[int, int], dict] = {}
        for at, word in enumerate(words):
            if not word.startswith(SIGNS):
                continue
            # Every notice holds a sign, so what stands a notice's length around it is enough.
            block = " ".join(words[max(0, at - self.reach) : at + self.reach]).encode()
            without = len(self.plain.compress(block))
            saved = [without - len(helped.compress(block)) for helped in self.helped]
            best = sorted(range(len(saved)), key=lambda i: -saved[i])[:COMPARED]
            for notice in (i for i in best if saved[i] > 0):
                if compared := self._compared(notice, words, at):
                    first, end, missing, inserted = compared
                    until = matches[end - 1].end()
                    version = _VERSION.match(text[until : until + 40])
                    key = first, end
                    row = {
                        "license": self.names[notice],
                        "version": version[1] if version else None,
                        "start": matches[first].start(),
                        "end": until,
                        "saved": saved[notice],
                        "missing": missing,
                        "inserted": inserted,
                    }
                    if key not in found or len(missing) < len(found[key]["missing"]):
                        found[key] = row
        taken: set[int] = set()
        chosen = []
        for (first, end), row in sorted(found.items(), key=lambda x: (len(x[1]["missing"]) + len(x[1]["inserted"]), x[0][0] - x[0][1], x[0])):
            if taken.isdisjoint(range(first, end)):
                taken.update(range(first, end))
                chosen.append(row)
        yield from sorted(chosen, key=lambda row: row["start"])


def license_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, text: str = "text") -> DataFrame:
    """A row for each notice in each whole text.

    Columns: doc_id; license and version (null if none follows); start and end
    in code points; saved, the bytes that the known wording saves; missing and
    inserted, the words by which the notice differs from it.  Punctuation and
    case don't matter.  Null texts and texts without a notice give no row.
    """
    schema = "doc_id long, license string, version string, start int, end int, saved int, missing string, inserted string"
    lower = F.lower(text)
    signed = docs.where(sum((lower.contains(sign).cast("int") for sign in SIGNS), F.lit(0)) > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.string()]
        names = ["doc_id", "license", "version", "start", "end", "saved", "missing", "inserted"]
        for batch in batches:
            ids, texts = (column.to_pylist() for column in batch.columns)
            rows = [{"doc_id": i, **row} for i, t in zip(ids, texts, strict=True) for row in known.found_in(t)]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(zip(names, kinds, strict=True))))

    return signed.select("doc_id", text).mapInArrow(run, schema)
