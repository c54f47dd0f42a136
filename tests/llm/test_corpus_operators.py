"""Corpus operators against brute force on small made-up documents, with odd
rows: nulls, blanks, long texts, repeated rows, clashing columns, no rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from windlake.llm import packing, sharding
from windlake.llm.decontaminate import benchmark_leaks
from windlake.llm.license_scan import LICENSES, SIGNATURES, STATEMENTS, scan_licenses, scan_text
from windlake.llm.line_dedup import dedup_lines
from windlake.llm.near_dedup import near_duplicates
from windlake.llm.packing import pack_sequences
from windlake.llm.passage_dedup import SPARE_WORDS, anchored, repeated_passages
from windlake.llm.quality_rules import filter_quality, judge_quality
from windlake.llm.token_counts import PairMerger, count_tokens
from windlake.llm.url_filter import UrlRule, judge_urls
from windlake.llm.words import words_by_text

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, n_words string, shard string, kept string, n_tokens string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    made = ["".join(draw.choice("abcdefgéß") for _ in range(draw.randint(1, 7))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") + ("\n" if i % 40 == 39 else "") for i, w in enumerate(made))


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == 3 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    line = "A Line that many documents share, word for word"
    base, passage = prose(1, 300), prose(2, 90).replace("\n", "")
    rows = {
        1: base, 2: edited(base, 60), 3: edited(base, 7), 4: base, 5: None, 6: "", 7: " \t\n ", 8: "three short words",
        9: "Three  SHORT words", 10: f"{line}\n{prose(3, 50)}\n  {line.upper()} ", 11: f"{prose(4, 50)}\n{line}", 12: line,
        13: f"{prose(5, 80)} {passage} {prose(6, 70)}", 14: f"{prose(7, 60)} {passage} {prose(8, 90)}",
        15: "the same five words again " * 2000, 16: "x" * 50_000, 17: "  a  b \n\n c<|endoftext|> 日本語 🙂 ",
        18: "Under the MIT License. under the mit license; Apache License, Version 2.0 and CC BY-NC!",
        19: "SPDX-License-Identifier: GPL-3.0-only", 20: prose(9, 5000), None: prose(10, 30),
    }
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_dedup_keeps_a_repeated_line_in_the_last_document(docs, texts, nothing):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(-1 if i is None else i)
    out = dedup_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    for row in out.collect():
        lines = (texts[row.doc_id] or "").split("\n")
        left = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == row.doc_id]
        assert (row.text or "") == "\n".join(left)
        assert (row.n_lines, row.n_dropped) == (len(lines), len(lines) - len(left))
    assert dedup_lines(nothing).count() == 0


def test_near_duplicates_match_comparison_of_all_pairs(docs, texts, nothing):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets if i is not None}
    for a, b in combinations(sorted(group), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), group.get(i)) for i, s in sets.items()}
    assert found[2][1] == found[4][1] == 1 and found[9][1] == 8 and found[3][1] == 3
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_in_a_large_group_with_outsiders(spark):
    base = prose(20, 200)
    rows = [(i, edited(base, 150 + i)) for i in range(60)] + [(100 + i, edited(base, 16 + i % 3)) for i in range(20)]
    table = spark.createDataFrame([*rows, *rows[:5]], "doc_id long, text string")
    found = near_duplicates(table)
    assert found.count() == 85
    shingles = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    group = {i: i for i in shingles}
    for a, b in combinations(sorted(shingles), 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_repeated_passages_name_their_keeper(docs, nothing):
    found = {r.doc_id: r.passages for r in repeated_passages(docs).collect()}
    assert {13, 14, 1, 2, 4} <= set(found) and not {5, 6, 7, 12, 15, 16, 20, None} & set(found)
    assert {p.keeper for p in found[14]} == {13}
    assert max(p.end for p in found[14]) <= 60 + 90 + 20
    assert repeated_passages(nothing).count() == 0


def test_repeated_passages_of_short_sentences(spark):
    def talk(seed, sentences):  # made-up chatter
        words = prose(seed, 3 * sentences).replace(".", "").split()
        return " ".join(w + "?" * (i % 3 == 2) for i, w in enumerate(words))

    texts = [f"{talk(40 + i, 30)} {talk(50, 17)} {talk(60 + i, 20)}" for i in range(2)] + [talk(70, 60)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {0, 1} and {p.keeper for r in found for p in r.passages} == {0}


def test_any_run_of_fifty_words_holds_the_same_passage_everywhere():
    for seed in range(60):
        run = prose(seed, 50).replace("\n", "").split(" ")
        # from no sentence end at all to one after every eighteenth word
        run = [w.strip(".") + "." * (seed % 3 > 0 and i % (9 * (seed % 3)) == 8) for i, w in enumerate(run)]
        held = []
        for other in (1000 + seed, 2000 + seed):
            around = [prose(other + k, 60).replace(".", "").replace("\n", "") for k in (0, 5000)]
            words, bounds = words_by_text([b"another text", " ".join([around[0], *run, around[1]]).encode()])
            start, end = anchored(words, bounds, 20, SPARE_WORDS)
            held.append({words[a:b].tobytes() for a, b in zip(start, end, strict=True)})
        assert held[0] & held[1], seed


def test_shared_runs_against_comparison_of_all_pairs(spark):
    draw, snippets = random.Random(13), [prose(8000 + i, 90).replace("\n", " ").split() for i in range(10)]
    texts = {}
    for i in range(60):
        size, words = draw.choice([10, 15, 50, 60, 90]), prose(9000 + i, draw.randint(60, 250)).split()
        at, start = draw.randrange(len(words)), draw.randint(0, 90 - size)
        texts[i] = [*words[:at], *draw.choice(snippets)[start : start + size], *words[at:]]

    def longest_common_run(a, b):
        lengths, best = [0] * (len(b) + 1), 0
        for word in a:
            lengths = [0, *(lengths[k] + 1 if word == other else 0 for k, other in enumerate(b))]
            best = max(best, *lengths)
        return best

    longest = Counter()
    for a, b in combinations(texts, 2):
        run = longest_common_run(texts[a], texts[b])
        longest[a], longest[b] = max(longest[a], run), max(longest[b], run)
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    found = {r.doc_id for r in repeated_passages(table).collect()}
    surely, never = {i for i in texts if longest[i] >= 50}, {i for i in texts if longest[i] < 20}
    assert len(surely) > 10 and len(never) > 5
    assert surely <= found and not found & never


def test_single_edited_passages_are_linked(spark):
    rows = []
    for i in range(200):
        words = prose(4000 + i, 45).replace(".", "").split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:40], *(f"new{i}x{k}" for k in range(5))]))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {i for i, _ in rows}


def test_benchmark_leaks_are_found_edited_and_whole(spark, docs, texts, nothing):
    items = spark.createDataFrame(
        [(1, " ".join(texts[1].split(" ")[:80])), (2, edited(texts[20][2000:2300], 8)), (3, prose(30, 40)), (4, None), (5, "two words"), (6, ""), (1, " ".join(texts[1].split(" ")[:80]))],
        "item_id long, text string",
    )
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_leaks(docs, items).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 1), (20, 2)} == set(found)
    assert found[1, 1] == 1.0 and 0.5 <= found[20, 2] < 1
    again = benchmark_leaks(docs.union(docs), items.union(items)).collect()
    assert {(r.doc_id, r.item_id): r.score for r in again} == found and len(again) == len(found)
    assert benchmark_leaks(nothing, items).count() == 0 == benchmark_leaks(docs, items.limit(0)).count()


def test_benchmark_leaks_are_found_however_their_words_are_spread(spark):
    items = {i: prose(100 + i, 30 + i).replace("\n", "") for i in range(40)}
    rows = []
    for i, item in items.items():
        words = item.split(" ")
        for kind, every in enumerate((5, 4)):
            # words replaced one by one, and at places drawn at random
            draw = random.Random(i)
            places = set(draw.sample(range(len(words)), len(words) // every))
            for j, out in enumerate(({k for k in range(len(words)) if k % every == 2}, places)):
                copy = " ".join(f"new{k}" if k in out else w for k, w in enumerate(words))
                rows.append((1000 * (2 * kind + j) + i, f"{prose(200 + i, 60)} {copy} {prose(300 + i, 50)}"))
        # a word put in after each word but every third
        rows.append((4000 + i, " ".join(w if k % 3 == 0 else f"{w} more{k}" for k, w in enumerate(words))))
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    verbatim = spark.createDataFrame([(9000 + i, t) for i, t in items.items()], "doc_id long, text string")
    edited_ones = {(i, i % 1000) for i, _ in rows}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(copies, table).collect()} == edited_ones
    beside = {(r.doc_id, r.item_id) for r in benchmark_leaks(copies.union(verbatim), table).collect()}
    assert beside == edited_ones | {(9000 + i, i) for i in items}


def test_license_statements(docs, nothing):
    phrases = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
    found = {r.doc_id: r for r in scan_licenses(docs, phrases).collect()}
    assert [(p.start, p.label) for p in found[18].phrases] == [(0, "mit"), (4, "mit"), (14, "cc-by-nc")]
    assert {s.label for s in found[18].statements} >= {"mit"}
    assert [s.label for s in found[19].statements] == ["gpl-3"] and found[19].statements[0].score == 1.0
    assert found[5].n_words == 0 and not found[20].statements
    assert scan_licenses(nothing, phrases).count() == 0


def spelled(pattern: bytes) -> list[str]:
    """All texts that a pattern of groups, classes and optional parts matches."""

    def branches(at: int) -> tuple[list[str], int]:
        done, own = [], [""]
        while at < len(text) and text[at] != ")":
            if text[at] == "|":
                done, own, at = done + own, [""], at + 1
                continue
            if text[at] == "(":
                part, at = branches(at + 3)
            elif text[at] == "[":
                part, at = list(text[at + 1 : text.index("]", at)]), text.index("]", at)
            else:
                part = [text[at]]
            at += 1
            if text[at : at + 1] == "?":
                part, at = [*part, ""], at + 1
            own = [a + b for a in own for b in part]
        return done + own, at

    text = pattern.decode()
    return branches(0)[0]


def test_each_way_of_stating_a_licence_stands_alone():
    for text, label in {
        "Released under the GNU GPL v3": "gpl-3", "distributed under MIT": "mit", "It is available under CC0.": "cc0",
        "Published by the terms of the Apache 2.0": "apache-2",
    }.items():
        assert [s.label for s in scan_text(text.encode(), {})[2]] == [label]
    for _, way in STATEMENTS:
        for text in spelled(way % {b"name": b"mit", b"id": b"mit"}):
            assert [s.label for s in scan_text(text.encode(), {})[2]] == ["mit"], text


NOTICES = {  # as they stand in published files
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "The file is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3",
    "License: MIT": "mit", "License: Apache License, Version 2.0": "apache-2", "released under GPLv3": "gpl-3",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1.": "bsd-2-clause",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
    "SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-2-Clause) AND MIT": "bsd-2-clause,gpl-2,mit",
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option": "apache-2,mit",
    "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "Published by MIT Press": "", "covered by MIT reporters": "", "the open society in general, to accept a new font": "",
}


@pytest.mark.parametrize("notice", NOTICES)
def test_standard_notices(notice):
    assert ",".join(sorted({s.label for s in scan_text(notice.encode(), {})[2]})) == NOTICES[notice]


def test_every_signature_names_its_licence():
    for label, keyword, pattern in SIGNATURES:
        gap = pattern.replace(b"[1-4]", b"4").replace(b"(?: [^ ]+){20,150}?", b" word" * 30).replace(b"(?: [^ ]+){1,12}?", b" as published")
        for text in spelled(gap):
            assert keyword.decode() in text
            assert [s.label for s in scan_text(text.encode(), {})[2]] == [label], text


def test_keywords_occur_wherever_a_licence_rule_fits():
    for label, keywords, name, spdx in LICENSES:
        for text in spelled(name) + spelled(spdx):
            assert any(k.decode() in text for k in keywords.split(b"|")), (label, text)
    for spdx, label in {"BSL-1.0": "bsl-1", "MS-PL": "ms-pl", "LPPL-1.3c": "lppl", "OSL-3.0": "osl-3"}.items():
        assert [s.label for s in scan_text(b"SPDX-License-Identifier: " + spdx.encode(), {})[2]] == [label]


def test_token_counts_equal_the_tokenizer(docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = PairMerger(path).model
    counted = {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()}
    assert counted == {i: len(model.encode(t or "")) for i, t in texts.items()}
    assert count_tokens(nothing).count() == 0
    draw, merger = random.Random(12), PairMerger(path)
    for _ in range(3000):
        text = "".join(draw.choice("▁ ▁ xaé\n.") for _ in range(draw.randint(1, 12)))
        assert merger.count(text) == len(model.encode(text)), repr(text)


def test_packing_round_trip(docs, texts, nothing):
    encoder = packing.IdEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_sequences(docs, most=256).collect()
    for i, text in texts.items():
        ids = b"".join(x.to_bytes(4, "little") for x in [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) // 4 and all(r.length == 256 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) for r in own)
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(held) <= -(-sum(r.length for r in rows) // 256) + 1
    assert pack_sequences(nothing).count() == 0


def test_packing_ids_equal_the_tokenizer_on_odd_texts():
    encoder = packing.IdEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [
        "", " ", "  two  spaces ", "\r\n\ttabs\n\n", "it's WE'LL don't", "a<|endoftext|> b", "x\u00a0y\u2003z \u0085", "e\u0301 \u4e2d\u6587 \U0001f600",
        "\0 null", "12,345.6 ½", "word" * 50_000, " " * 1_500_000 + "after white space",
    ]
    for text in odd:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text) == b"".join(x.to_bytes(4, "little") for x in ids), text[:20]


def test_crossover_keeps_every_piece_once():
    draw = random.Random(1)
    sizes = [draw.randint(1, 100) for _ in range(300)]
    one, other = (packing.best_fit(sizes, draw.sample(range(300), 300), [], 100) for _ in range(2))
    child = packing.crossover(sizes, one, other, 100, draw)
    assert sorted(i for held in child for i in held) == list(range(300))
    assert all(sum(sizes[i] for i in held) <= 100 for held in child)


def test_crossover_saves_a_sequence():
    # triples that fill a sequence each: best fit alone takes sizes apart that belong together
    draw = random.Random(9)
    sizes = []
    for _ in range(12):
        a = draw.randint(300, 500)
        b = draw.randint(250, 700 - a if 700 - a > 250 else 251)
        sizes += [a, b, 1000 - a - b]
    assert len(packing.best_fit(sizes, sorted(range(36), key=lambda i: -sizes[i]), [], 1000)) == 14
    assert len(packing.evolve(sizes, [], 1000, 9)) == 13


def test_other_tokenizers_are_refused(tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        changed = file.read().replace('"use_regex": true', '"use_regex": false').replace('"use_regex":true', '"use_regex":false')
    (tmp_path / "other.json").write_text(changed, encoding="utf-8")
    with pytest.raises(ValueError, match="splits texts"):
        packing.IdEncoder(str(tmp_path / "other.json"))


def test_shards_weigh_the_same_and_keep_equal_texts_together(spark, docs, nothing):
    draw = random.Random(2)
    rows = [(i, draw.choice(["", "ab", None]) if i % 9 == 0 else "x" * draw.randint(0, 300), "old") for i in range(3000)]
    table = spark.createDataFrame([*rows, (None, "ab", "old"), (None, "ab", "old")], "doc_id long, text string, shard string")
    out = sharding.assign_shards(table, 5, F.length("text") + 16, F.col("text"), F.col("doc_id")).collect()
    weights, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        weights[r.shard] += len(r.text) + 16 if r.text is not None else 0
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert len(out) == 3002 and max(weights.values()) < 1.02 * min(weights.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.assign_shards(nothing, 5, F.length("text"), F.col("text"), F.col("doc_id")).count() == 0


def test_best_fit_decreasing_takes_the_tightest_shard():
    assert sharding.best_fit_decreasing([6, 5, 4, 3, 2], [1] * 5, 10) == [[(0, 1)], [(1, 1)], [(0, 1)], [(1, 1)], [(1, 1)]]
    assert sharding.best_fit_decreasing([25, 5], [1, 1], 10) == [[(0, 1)], [(1, 1)]]
    assert sharding.best_fit_decreasing([3, 2, 0], [5, 3, 4], 10) == [[(0, 3), (1, 2)], [(1, 2), (2, 1)], [(1, 4)]]
    assert sharding.best_fit_decreasing([3], [5], 10, most=1) is None


def test_many_equal_sizes_are_packed_like_single_pieces():
    draw = random.Random(11)
    for _ in range(50):
        counts = Counter(draw.randint(1, 30) for _ in range(80))
        sizes = sorted(counts, reverse=True)
        rooms = []  # the same rule, one piece at a time
        for size in (s for s in sizes for _ in range(counts[s])):
            fits = [i for i, room in enumerate(rooms) if room >= size]
            shard = min(fits, key=lambda i: (rooms[i], i)) if fits else len(rooms)
            rooms += [40] * (not fits)
            rooms[shard] -= size
        placed = sharding.best_fit_decreasing(sizes, [counts[s] for s in sizes], 40)
        held = Counter()
        for size, parts in zip(sizes, placed, strict=True):
            assert sum(n for _, n in parts) == counts[size]
            for shard, n in parts:
                held[shard] += n * size
        assert [40 - held[i] for i in range(len(held))] == rooms


def test_quality_measures_and_verdicts(docs, texts, nothing):
    def measured(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))

    judged = judge_quality(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in judged} == {i: measured(t) for i, t in texts.items()}
    kept = {r.doc_id for r in judged if r.kept}
    assert {1, 2, 13, 20} <= kept and not {5, 6, 7, 8, 15, 16} & kept
    assert {r.doc_id for r in filter_quality(docs).collect()} == kept
    assert judge_quality(nothing).count() == 0 == filter_quality(nothing).count()


def test_url_verdicts(spark):
    rules = [UrlRule("allow", "org/"), UrlRule("block", "a.org/x/"), UrlRule("allow", "a.org/x/y")]
    urls = {
        "http://WWW.A.org/x/1": "block", "https://a.org/x/y?q#f": "allow", "http://a.org": "allow", "b.org/x": "allow",
        "http://bad.com/casino/17": "block", "http://good.com/news/17": "allow", "": "allow", None: "allow",
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, None])], "page_id long, url string, host string")
    labelled = spark.createDataFrame(
        [(f"http://s{i}.com/{'casino' if i % 2 else 'news'}/{i}", bool(i % 2)) for i in range(200)] + [(None, None)], "url string, unwanted boolean"
    )
    out = judge_urls(pages, rules, labelled).collect()
    assert len(out) == 9 and all(r.verdict == urls[r.url] for r in out)
    assert {r.url: (r.host, r.path, r.rule) for r in out}["http://WWW.A.org/x/1"] == ("www.a.org", "/x/1", "a.org/x/")
    assert {r.verdict for r in judge_urls(pages, rules, labelled.limit(0)).collect()} == {"allow", "block"}
    assert judge_urls(pages.limit(0), rules, labelled).count() == 0


def test_rules_are_mined_from_long_urls(spark):
    # made-up addresses: 18 words of a template, and two words that are only bad together
    template = "/".join(f"part{chr(97 + i)}" for i in range(18))
    pairs = [(w, v) for w in ("win", "read") for v in ("free", "old")]
    labelled = [(f"http://x.net/{template}/{a}-{b}/{i}", (a, b) == ("win", "free")) for i in range(50) for a, b in pairs]
    pages = spark.createDataFrame([(i, f"http://y.net/{a}/{b}") for i, (a, b) in enumerate(pairs)], "page_id long, url string")
    out = judge_urls(pages, [], spark.createDataFrame(labelled, "url string, unwanted boolean"), confidence=0.9).collect()
    assert {r.page_id: r.verdict for r in out} == {0: "block", 1: "allow", 2: "allow", 3: "allow"}


def test_pipeline_stages_take_odd_rows_and_no_rows(spark, docs, sf_small):
    import corpus_pipeline

    rows = docs.union(docs.where("doc_id < 4")).selectExpr("doc_id", "text", "shard AS lang", "kept AS source", "CAST(length(text) AS LONG) AS n_chars")
    for table in (rows, rows.limit(0)):
        for name, step in corpus_pipeline.STAGES:
            # each stage also takes the rows that an earlier one would have removed
            out = step(spark, table, sf_small)
            assert (out.count() > 0) == (table is rows), name
            assert name == "sequence packing" or out.columns == rows.columns


def test_pipeline_stages_keep_the_documents_columns(spark, sf_small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, sf_small)).rows
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) == docs.count() > 0
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids
