"""Finding licence statements in whole texts with ordered signature rules.

Texts are reduced to lower-case words, so rules need not care for punctuation
or line breaks. The first rules know the wording of licences themselves: their
permission texts, standard headers, deeds and addresses. Further ones come from
the everyday name and the identifier of every licence, put into each of the ways
to state one. A rule only runs where its keyword occurs. Where detections
overlap, one that lies inside a detection of the same or an earlier order is
dropped, so the text of a licence hides the shorter statements in it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from windlake.llm.arrow import add_columns, texts_as_bytes

#: Label, keyword, name and identifier of licences, as patterns over words.
LICENSES = (
    ("0bsd", b"bsd", b"zero clause bsd|bsd zero clause", b"0bsd"),
    ("afl-3", b"academic|afl", b"academic free license(?: v| version)? ?3(?: 0)?", b"afl 3 0"),
    ("agpl-3", b"gpl|affero", b"(?:gnu )?affero general public license(?: v| version)? ?3|(?:gnu )?agpl ?v?3(?: 0)?", b"agpl 3 0(?: only| or later)?"),
    ("apache-1.1", b"apache", b"apache (?:software )?license(?: version)? 1 1", b"apache 1 1"),
    ("apache-2", b"apache", b"apache (?:software )?license(?: v| version)? ?2(?: 0)?|apache 2(?: 0)?", b"apache 2 0"),
    ("artistic-2", b"artistic", b"artistic license(?: version)? 2(?: 0)?", b"artistic 2 0"),
    ("bsd-2-clause", b"bsd", b"(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause", b"bsd 2 clause"),
    ("bsd-3-clause", b"bsd", b"(?:new|modified|revised|3 clause|three clause) bsd|bsd 3 clause", b"bsd 3 clause"),
    ("bsd-4-clause", b"bsd", b"(?:original|4 clause|four clause) bsd|bsd 4 clause", b"bsd 4 clause"),
    ("bsl-1", b"boost|bsl", b"boost software license(?: version)?(?: 1 0)?", b"bsl 1 0"),
    ("cc-by", b"cc|creative", b"cc by [1-4] [05]|creative commons attribution(?: [1-4] [05])?(?: international)?", b"cc by [1-4] [05]"),
    ("cc-by-nc", b"cc|creative", b"cc by nc(?: [1-4] [05])?|creative commons attribution non ?commercial(?: [1-4] [05])?", b"cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", b"cc|creative", b"cc by nc nd(?: [1-4] [05])?|creative commons attribution non ?commercial no ?deriv(?:ative)?s", b"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", b"cc|creative", b"cc by nc sa(?: [1-4] [05])?|creative commons attribution non ?commercial share ?alike", b"cc by nc sa [1-4] [05]"),
    ("cc-by-nd", b"cc|creative", b"cc by nd(?: [1-4] [05])?|creative commons attribution no ?deriv(?:ative)?s", b"cc by nd [1-4] [05]"),
    ("cc-by-sa", b"cc|creative", b"cc by sa(?: [1-4] [05])?|creative commons attribution share ?alike(?: [1-4] [05])?", b"cc by sa [1-4] [05]"),
    ("cc0", b"cc0|creative", b"cc0(?: 1 0)?|creative commons zero", b"cc0 1 0"),
    ("cddl", b"cddl|distribution", b"common development and distribution license(?: version)?(?: 1 [01])?|cddl", b"cddl 1 [01]"),
    ("cecill", b"cecill", b"cecill(?: free software)?(?: license)?(?: agreement)?", b"cecill 2 [01]"),
    ("cpl-1", b"common|cpl", b"common public license(?: version)?(?: 1 0)?", b"cpl 1 0"),
    ("ecl-2", b"educational|ecl", b"educational community license(?: version)?(?: 2 0)?", b"ecl 2 0"),
    ("epl-1", b"eclipse|epl", b"eclipse public license(?: v| version)? ?1(?: 0)?", b"epl 1 0"),
    ("epl-2", b"eclipse|epl", b"eclipse public license(?: v| version)? ?2(?: 0)?", b"epl 2 0"),
    ("eupl", b"eupl|european", b"european union public licen[cs]e(?: v| version)?(?: 1 [012])?", b"eupl 1 [012]"),
    ("fdl", b"documentation|gfdl", b"gnu free documentation license(?: version)?(?: 1 [123])?", b"gfdl 1 [123](?: only| or later)?"),
    ("gpl", b"gpl|general", b"gnu general public license|gnu gpl", b"gpl"),
    ("gpl-2", b"gpl|general", b"(?:gnu )?general public license(?: v| version)? ?2(?: 0)?|(?:gnu )?gpl ?v?2(?: 0)?", b"gpl 2 0(?: only| or later)?"),
    ("gpl-3", b"gpl|general", b"(?:gnu )?general public license(?: v| version)? ?3(?: 0)?|(?:gnu )?gpl ?v?3(?: 0)?", b"gpl 3 0(?: only| or later)?"),
    ("isc", b"isc", b"isc", b"isc"),
    ("lgpl", b"lgpl|lesser", b"gnu lesser general public license|gnu lgpl", b"lgpl"),
    ("lgpl-2.1", b"lgpl|lesser", b"(?:gnu )?lesser general public license(?: v| version)? ?2 1|(?:gnu )?lgpl ?v?2 1", b"lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", b"lgpl|lesser", b"(?:gnu )?lesser general public license(?: v| version)? ?3(?: 0)?|(?:gnu )?lgpl ?v?3(?: 0)?", b"lgpl 3 0(?: only| or later)?"),
    ("lppl", b"latex|lppl", b"latex project public license(?: version)?(?: 1 3c?)?", b"lppl 1 3c?"),
    ("mit", b"mit", b"mit|mit x11|x11 mit", b"mit"),
    ("mit-0", b"mit", b"mit no attribution", b"mit 0"),
    ("mpl-1.1", b"mozilla|mpl", b"mozilla public license(?: v| version)? ?1 1", b"mpl 1 1"),
    ("mpl-2", b"mozilla|mpl", b"mozilla public license(?: v| version)? ?2(?: 0)?", b"mpl 2 0"),
    ("ms-pl", b"microsoft|ms pl", b"microsoft public license", b"ms pl"),
    ("ncsa", b"ncsa", b"(?:university of illinois )?ncsa(?: open source)?", b"ncsa"),
    ("odbl", b"odbl|open data", b"open data(?:base)? (?:commons )?(?:open )?(?:database )?license|odbl", b"odbl 1 0"),
    ("ofl-1.1", b"ofl|font", b"sil open font license(?: version)?(?: 1 1)?", b"ofl 1 1"),
    ("osl-3", b"open|osl", b"open software license(?: v| version)? ?3(?: 0)?", b"osl 3 0"),
    ("php-3", b"php", b"php license(?: version)?(?: 3 01?)?", b"php 3 01?"),
    ("postgresql", b"postgresql", b"postgresql", b"postgresql"),
    ("psf-2", b"python|psf", b"python software foundation license(?: version)?(?: 2)?", b"(?:psf|python) 2 0"),
    ("ruby", b"ruby", b"ruby license", b"ruby"),
    ("unlicense", b"unlicense", b"unlicense", b"unlicense"),
    ("upl-1", b"universal|upl", b"universal permissive license(?: version)?(?: 1 0)?", b"upl 1 0"),
    ("vim", b"vim", b"vim license", b"vim"),
    ("w3c", b"w3c", b"w3c software(?: notice and)?", b"w3c"),
    ("wtfpl", b"wtfpl", b"wtfpl", b"wtfpl"),
    ("zlib", b"zlib", b"zlib(?: libpng)?", b"zlib"),
    ("zpl-2", b"zope|zpl", b"zope public license(?: version)?(?: 2 [01])?", b"zpl 2 [01]"),
)

#: Wording that belongs to one licence: label, keyword and pattern over words. Of
#: texts that begin alike, the one that goes on longest comes first.
SIGNATURES = (
    ("mit-0", b"hereby granted", b"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided"),
    ("mit", b"hereby granted", b"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal in the software without restriction"),
    ("x11", b"hereby granted", b"permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee"),
    ("0bsd", b"hereby granted", b"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("isc", b"hereby granted", b"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("postgresql", b"hereby granted", b"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsl-1", b"hereby granted", b"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ofl-1.1", b"hereby granted", b"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ncsa", b"hereby granted", b"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("bsd-4-clause", b"binary forms", b"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met(?: [^ ]+){20,150}? all advertising materials mentioning features"),
    ("bsd-3-clause", b"binary forms", b"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met(?: [^ ]+){20,150}? neither the names? of"),
    ("bsd-2-clause", b"binary forms", b"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("zlib", b"warranty", b"this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", b"unencumbered", b"this is free and unencumbered software released into the public domain"),
    ("wtfpl", b"what the fuck", b"do what the fuck you want to(?: public license)?"),
    ("apache-2", b"apache", b"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2", b"apache", b"apache license version 2 0 january 2004"),
    ("agpl-3", b"affero", b"under the terms of the gnu affero general public license(?: [^ ]+){1,12}? version 3"),
    ("lgpl-2.1", b"lesser", b"under the terms of the gnu lesser general public license(?: [^ ]+){1,12}? version 2 1"),
    ("lgpl-3", b"lesser", b"under the terms of the gnu lesser general public license(?: [^ ]+){1,12}? version 3"),
    ("lgpl-2", b"library general", b"under the terms of the gnu library general public license(?: [^ ]+){1,12}? version 2"),
    ("gpl-2", b"general public", b"under the terms of the gnu general public license(?: [^ ]+){1,12}? version 2"),
    ("gpl-3", b"general public", b"under the terms of the gnu general public license(?: [^ ]+){1,12}? version 3"),
    ("fdl", b"documentation", b"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2", b"mozilla", b"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", b"mozilla", b"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2", b"eclipse", b"made available under the terms of the eclipse public license(?: v| version)? ?2 0"),
    ("epl-1", b"eclipse", b"made available under the terms of the eclipse public license(?: v| version)? ?1 0"),
    ("cddl", b"distribution", b"the contents of this file are subject to the terms of the common development and distribution license"),
    ("ofl-1.1", b"font", b"this font software is licensed under the sil open font license"),
    ("artistic-2", b"artistic", b"under the terms of the artistic license(?: version)? 2 0"),
    ("perl", b"perl", b"under the same terms as perl itself"),
    ("cc0", b"neighboring", b"waived all copyright and related or neighboring rights"),
    ("public-domain", b"public domain", b"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("cc0", b"publicdomain", b"creativecommons org publicdomain zero 1 0"),
    ("cc-by", b"creativecommons", b"creativecommons org licenses by [1-4] [05]"),
    ("cc-by-nc", b"creativecommons", b"creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nc-nd", b"creativecommons", b"creativecommons org licenses by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", b"creativecommons", b"creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nd", b"creativecommons", b"creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-sa", b"creativecommons", b"creativecommons org licenses by sa [1-4] [05]"),
    ("apache-2", b"apache org", b"apache org licenses license 2 0"),
    ("mit", b"opensource org", b"opensource org licenses? mit"),
    ("bsd-2-clause", b"opensource org", b"opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", b"opensource org", b"opensource org licenses? bsd 3 clause"),
    ("gpl-3", b"gnu org", b"gnu org licenses gpl 3 0"),
    ("lgpl-3", b"gnu org", b"gnu org licenses lgpl 3 0"),
    ("agpl-3", b"gnu org", b"gnu org licenses agpl 3 0"),
    ("mpl-2", b"mozilla org", b"mozilla org(?: en us)? mpl 2 0"),
    ("epl-2", b"eclipse org", b"eclipse org legal epl 2 0"),
    ("unlicense", b"unlicense org", b"unlicense org"),
    ("odbl", b"opendatacommons", b"opendatacommons org licenses odbl"),
)

#: Ways to state a licence, strongest first: confidence and pattern.
STATEMENTS = (
    (1.0, b"spdx license identifier (?:%(id)s)"),
    (0.95, b"(?:licensed|released|distributed|published|available|provided|shared|covered) (?:under|by the terms of) (?:either of )?(?:the |a |an )?(?:terms of )?(?:the |a |an )?(?:%(name)s)(?: licen[cs]e)?"),
    (0.8, b"(?:subject to|governed by|covered by|licensed by|under|see|accept) (?:the )?(?:terms of )?(?:the |a |an )?(?:%(name)s) licen[cs]e"),
    (0.8, b"licen[cs]e (?:the )?(?:%(name)s|%(id)s)"),
    (0.6, b"(?:%(name)s) licen[cs]e"),
)
#: A way that only counts where the name itself speaks of a licence.
FORMAL = (0.8, b"(?:subject to|governed by|covered by|licensed by|under|see|accept) (?:the )?(?:terms of )?(?:the )?(?:%(name)s)")
_EXPRESSION = re.compile(b"(?<= )(?:spdx license identifier|licen[cs]ed? (?:under )?)(?: ?(?:%s)(?: (?:or|and))?)+(?= )" % b"|".join(sorted((x[3] for x in LICENSES), key=len, reverse=True)))

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


class Found(NamedTuple):
    """A licence statement: word positions, the last one excluded."""

    start: int
    end: int
    label: str
    score: float


class Rule(NamedTuple):
    """``says`` is what a match has to contain to count."""

    order: int
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    score: float
    says: bytes = b""


def _words(pattern: bytes) -> re.Pattern:
    return re.compile(rb"(?<= )(?:%s)(?= )" % pattern)


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules in order of priority: the wording of licences, then each way
    of stating each of them."""
    known = [Rule(i, label, (keyword,), _words(pattern), 1.0) for i, (label, keyword, pattern) in enumerate(SIGNATURES)]
    ways = [(*way, b"") for way in STATEMENTS]
    ways.insert(2, (*FORMAL, b" licen"))
    return (*known, *(
        Rule(len(known) + i, label, tuple(keywords.split(b"|")), _words(way % {b"name": name, b"id": spdx}), score, says)
        for i, (score, way, says) in enumerate(ways)
        for label, keywords, name, spdx in LICENSES
    ))


@lru_cache(maxsize=1)
def _keywords() -> frozenset[bytes]:
    return frozenset(k for rule in signature_rules() for k in rule.keywords)


@lru_cache(maxsize=1)
def identifiers() -> tuple[tuple[str, re.Pattern], ...]:
    """The identifier of each licence, as part of an expression of several."""
    return tuple((label, _words(spdx)) for label, _, _, spdx in LICENSES)


def resolve(found: Iterable[tuple[int, Found]]) -> list[Found]:
    """Drop detections that lie within one of the same or an earlier order."""
    kept: list[Found] = []
    for _, level in groupby(sorted(found, key=lambda x: (x[0], x[1].start, -x[1].end, x[1].label)), key=lambda x: x[0]):
        starts = [x.start for x in kept]
        reach = list(accumulate((x.end for x in kept), max))
        far = -1
        for _, x in level:
            i = bisect_right(starts, x.start) - 1
            if x.end > far and (i < 0 or reach[i] < x.end):
                kept.append(x)
                far = x.end
        kept.sort()
    return kept


def scan_text(text: bytes, phrases: Mapping[bytes, str]) -> tuple[int, list[Found], list[Found]]:
    """Number of words, every place of the given phrases, and the licence
    statements that the signature rules find."""
    words = text.translate(_WORD_BYTES).split()
    if not words:
        return 0, [], []
    line = b" %s " % b" ".join(words)
    last = [0, 0]  # spaces counted so far, and up to where

    def spans(pattern: re.Pattern, says: bytes = b"", start: int = 0, end: int | None = None) -> Iterable[tuple[int, int]]:
        last[:] = 0, 0
        for m in pattern.finditer(line, start, len(line) if end is None else end):
            if says in m[0]:
                last[:] = last[0] + line.count(b" ", last[1], m.start()), m.start()
                yield last[0] - 1, last[0] + m[0].count(b" ")

    exact = [
        Found(start, end, label, 1.0)
        for phrase, label in phrases.items()
        if phrase in line
        for start, end in spans(re.compile(b"(?<= )%s(?= )" % re.escape(phrase)))
    ]
    rules = signature_rules()
    present = {k for k in _keywords() if k in line}
    found = [
        (rule.order, Found(start, end, rule.label, rule.score))
        for rule in rules
        if not present.isdisjoint(rule.keywords)
        for start, end in spans(rule.pattern, rule.says)
    ]
    if found:
        found += (
            (len(SIGNATURES), Found(start, end, label, 1.0))
            for several in _EXPRESSION.finditer(line)
            if b" or " in several[0] or b" and " in several[0]
            for label, pattern in identifiers()
            for start, end in spans(pattern, b"", several.start(), several.end() + 1)
        )
    return len(words), sorted(exact), resolve(found)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licence statements of each whole text.

    ``phrases`` maps phrases of lower-case words to labels; they are looked up
    exactly, beside the signature rules. Returns for each row its ``key``,
    ``n_words``, ``phrases`` and ``statements``, both lists of first word, end
    word (excluded), label and score. A null or empty text has no words.
    """
    places = T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType()),
    ]))
    wanted = {phrase.encode(): label for phrase, label in phrases.items()}
    listed = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("score", pa.float64())]))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(text)
        rows = [scan_text(column[i].as_py() or b"", wanted) for i in range(len(column))]
        return {
            "n_words": pa.array([r[0] for r in rows], pa.int64()),
            "phrases": pa.array([[x._asdict() for x in r[1]] for r in rows], listed),
            "statements": pa.array([[x._asdict() for x in r[2]] for r in rows], listed),
        }

    added = {"n_words": T.LongType(), "phrases": places, "statements": places}
    return add_columns(texts_as_bytes(docs, key, text=text), added, compute, keep=[key])
