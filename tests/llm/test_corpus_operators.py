"""The corpus operators on small tables made up here, with odd rows, against plain Python versions."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.llm import (
    class_model, decontamination, licenses, line_rules, near_copies, packing, quality, sharding, token_counts, toxicity,
)

# Columns named like results of the operators must not disturb them.
SCHEMA = "doc_id long, text string, score string, shard string, n_words string, label string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(words))


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = [(i, _sentence(rng, rng.randint(30, 90)) + ".") for i in range(40)]
    base = rows[0][1].split()
    near = base.copy()
    near[7] = "changed"
    rows += [(100, rows[0][1]), (101, " ".join(near)), (102, " ".join(near[:-1] + ["end"])), (103, None), (104, ""), (105, "one"),
             (106, "one"), (None, "no key here"), (107, " \n\t "), (108, "again " * 3_000), (5, rows[5][1]), (5, rows[5][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z", None) for i, t in _texts()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)



def test_near_copies_match_all_pairs(docs, empty):
    def grams(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    texts = {t or "" for _, t in _texts()}
    links = defaultdict(set)
    for a in texts:
        for b in texts:
            x, y = grams(a), grams(b)
            if a != b and x and y and len(x & y) >= 0.8 * len(x | y):
                links[a].add(b)
    found = near_copies.join_near_copies(docs, block=2).collect()
    text_of = dict(_texts())
    assert len(found) == len(_texts())
    for row in found:
        text = text_of[row["doc_id"]] or ""
        assert row["n_links"] == len(links[text]), row
        assert row["n_copies"] == sum((t or "") == text for _, t in _texts())
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert classes[100] == classes[101] == classes[102] == 0 and classes[103] == classes[104] == 103 and classes[106] == 105
    named = docs.withColumn("node", F.lit("n")).withColumn("least", F.lit(1)).withColumn("_least", F.lit(2))
    kept = near_copies.keep_one_of_each(named)
    assert kept.columns == named.columns and kept.where("node = 'n' AND least = 1 AND _least = 2").count() == kept.count()
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(set(classes.values()))
    assert near_copies.join_near_copies(empty).count() == near_copies.keep_one_of_each(empty).count() == 0


def test_leaks_are_found_and_clean_documents_left(spark, docs, empty):
    rng = random.Random(9)
    question = _sentence(rng, 20) + ". "
    items = [(1, question + "blue whale."), (2, _sentence(rng, 150) + ". The end."), (3, None), (4, ""), (5, "word"), (1, question + "blue whale.")]
    items = spark.createDataFrame(items, "item_id long, text string")
    long = items.where("item_id = 2").first()["text"]
    planted = spark.createDataFrame([
        (900, "intro " * 300 + question.upper() + "Blue whale!" + " more" * 50), (901, question + "red fox."), (902, long),
    ], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(planted)
    found = decontamination.find_leaks(both, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(900, 1), (902, 2)}
    small_blocks = decontamination.find_leaks(both, items, block_bytes=200)
    measures = lambda df: {(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in df.collect()}
    assert measures(small_blocks) == measures(found)
    assert {(r["doc_id"], r["item_id"]) for r in small_blocks.collect()} == {(900, 1), (902, 2)}
    assert decontamination.drop_leaked(both, items).count() == both.count() - 2
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_base_scores_match_counting_and_probabilities_sum_to_one(docs, empty):
    def tokens(text):
        return [*WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))), None]

    train = F.coalesce(F.col("doc_id"), F.lit(0)) % 3 != 0
    counts = Counter(t for i, text in _texts() if (i or 0) % 3 for t in tokens(text))
    total, different = sum(counts.values()), len(counts)
    sizes = class_model.ClassModelSizes(exchanged_words=20, least_count=3, counted_words=100, classes=4)
    found = class_model.score_texts(docs, train, sizes).collect()
    assert len(found) == len(_texts())
    text_of = dict(_texts())
    for row in found:
        own = tokens(text_of[row["doc_id"]])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (different + 1))) for t in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
        assert row["held_out"] == ((row["doc_id"] or 0) % 3 == 0)
    # A plain version of the class model, from the classes found.
    model, more = class_model.train_class_model(docs.where(train), sizes)
    known = {h: (n, c) for h, n, c in zip(model.words.tolist(), model.counts.tolist(), model.word_class.tolist())}
    table = {r["word"]: (r["n"], r["class"]) for r in more.collect()}
    assert len(known) <= 101 and len(known) + len(table) == different and len(table) > 100
    hash_of = {t: int(class_model.words_of(pa.array([t])).hashes()[0]) for _, text in _texts() for t in tokens(text)[:-1]}

    def look_up(token):
        """Count, class, and the class that counts for the next word."""
        if token is None:
            return counts[None], model.end, model.end
        number = hash_of[token]
        if number in known:
            return *known[number], known[number][1]
        signed = number - (1 << 64) if number >> 63 else number
        return *table.get(signed & -128, (0, model.other)), model.other

    inside, rare = defaultdict(int), 0
    for token in counts:
        n, own, _ = look_up(token)
        assert n == counts[token] and (own == model.other) == (token is not None and n < 3)
        inside[own] += n
        rare += own == model.other
    for row in found:
        last, expected = model.end, 0.0
        for token in tokens(text_of[row["doc_id"]]):
            n, own, following = look_up(token)
            share = (n + 0.5) / (inside[own] + 0.5 * (rare + 1)) if own == model.other else n / inside[own]
            expected += model.steps[last, own] + math.log10(share)
            last = following
        assert row["score"] == pytest.approx(expected)
    # All ways to go on from a class sum to one.
    assert (10**model.steps).sum(1) == pytest.approx([1.0] * len(model.steps))
    assert class_model.score_texts(empty, train, sizes).count() == 0
    assert class_model.score_texts(docs, F.lit(False), sizes).where("n_known > 0").count() == 0


def test_every_word_seen_a_few_times_gets_a_class(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(13_000)] * 5 + [f"rare{i}" for i in range(500)]
    rng.shuffle(words)
    texts = spark.createDataFrame([(i, " ".join(words[i::50])) for i in range(50)], "doc_id long, text string")
    for counted in (200_000, 2_000):
        model, more = class_model.train_class_model(texts, class_model.ClassModelSizes(counted_words=counted))
        assert (model.word_class < model.other).sum() + more.where(F.col("class") < model.other).count() == 13_000
        assert (model.class_total[model.other], model.other_different) == (500, 500)


def test_packing_keeps_every_token_within_the_budget(docs, empty):
    packed = packing.pack_documents(docs, max_length=64, buckets=4, batch_tokens=256).collect()
    tokens = Counter()
    for row in packed:
        tokens[row["doc_id"]] += row["n_tokens"]
        assert row["n_tokens"] + row["padding"] == row["bucket_length"] <= 64
    assert tokens == Counter({i: sum(len(re.findall(r"\w+|[^\w\s]", t or "")) + 1 for j, t in _texts() if i == j) for i, _ in _texts()})
    batches = Counter((r["bucket_length"], r["batch"]) for r in packed)
    assert len({(r["bucket_length"], r["batch"], r["row"]) for r in packed}) == len(packed)
    for length in {r["bucket_length"] for r in packed}:
        sizes = sorted((n for (own, _), n in batches.items() if own == length), reverse=True)
        assert all(n == 256 // length for n in sizes[:-1]) and sizes[-1] <= 256 // length
    assert packing.pack_documents(empty).count() == 0


def test_shards_only_give_to_a_new_shard(docs, empty, spark):
    found = sharding.shard_documents(docs, [1.0, 2.0, 0.0, 1.0]).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in _texts())
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 4)
    assert 2 not in slots and all(sorted(own) == list(range(len(own))) for own in slots.values())
    many = spark.range(20_000).select(sharding.shard_of(F.col("id"), [1.0, 2.0, 1.0]).alias("s")).groupBy("s").count().collect()
    assert {r["s"]: round(r["count"] / 5_000) for r in many} == {0: 1, 1: 2, 2: 1}
    assert sharding.shard_documents(empty, [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [0.0])


def test_licences_by_ordered_rules(spark, empty):
    mit = ". ".join(licenses.SENTENCES[name][0] for name in ("mit-grant", "mit-condition", "as-is")).upper()
    rows = [
        (1, f"Text.\n{mit}.", ["MIT"], "licensed"), (2, "Licensed under CC BY-NC 4.0. More. All rights reserved.",
                                                   ["CC-BY-NC-4.0", "All-Rights-Reserved"], "licensed"),
        (3, "This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"], "licensed"),
        (4, "See the GNU General Public License for more details.", [], "partial"), (5, "A licence of my own.", [], "unknown"),
        (6, "My own license terms.", [], "unknown"), (7, None, [], "none"), (8, "", [], "none"), (8, "", [], "none"),
        (9, "word " * 30_000 + "\nReleased under the MIT License.", ["MIT"], "licensed"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"))
    assert Counter((r["doc_id"], tuple(r["licences"]), r["status"]) for r in found.collect()) == Counter(
        (i, tuple(names), status) for i, _, names, status in rows)
    assert licenses.scan_licenses(empty).count() == 0


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY."""
BSD_TEXT = """Copyright (c) 2020, A. Writer
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
APACHE_HEADER = """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_notices_and_holders_of_many_forms(spark):
    bsd = ". ".join(licenses.SENTENCES[name][0] for name in ("bsd-grant", "bsd-source", "bsd-binary"))
    lesser = ". ".join(licenses.SENTENCES[name][-1] for name in ("lgpl21-grant", "gpl-warranty", "lgpl-terms"))
    affero = ". ".join(licenses.SENTENCES[name][0] for name in ("agpl3-grant", "gpl-warranty", "agpl-terms"))
    end = "may be used to endorse or promote products derived from this software without specific prior written permission."
    rows = [  # made-up notices with invented names
        (f"{bsd}.\nNeither the name of Example Company Inc. nor the names of its\ncontributors {end}", ["BSD-3-Clause"]),
        (f"{bsd}.", ["BSD-2-Clause"]),
        ("This code used to be open: licensed under the MIT license; it no longer is.", []),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("This work is licensed under the Creative Commons\nAttribution-NonCommercial-ShareAlike 3.0 Unported License.", ["CC-BY-NC-SA-3.0"]),
        ("This project is licensed under the MIT License - see the LICENSE.md file for details", ["MIT"]),
        (f"{lesser}.", ["LGPL-2.1-or-later"]), (f"{affero}.", ["AGPL-3.0-or-later"]),
        (". ".join(licenses.SENTENCES[name][0] for name in ("isc-grant", "isc-warranty")) + ".", ["ISC"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Preamble", ["GPL-3.0-only"]),
        ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
    ]
    found = licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string"))
    assert {r["doc_id"]: r["licences"] for r in found.collect()} == {i: names for i, (_, names) in enumerate(rows)}


def test_official_licence_texts_are_found_however_they_are_wrapped(spark):
    gpl2 = GPL_HEADER.replace("version 3", "version 2").replace("software:", "software;")
    texts = {"MIT": (MIT_TEXT, 3), "BSD-2-Clause": (BSD_TEXT, 4), "BSD-3-Clause": (BSD_TEXT + BSD_NAMES, 5), "MPL-2.0": (MPL_HEADER, 1),
             "Apache-2.0": (APACHE_HEADER, 5), "GPL-3.0-or-later": (GPL_HEADER, 3), "GPL-2.0-or-later": (gpl2, 3)}
    styles = {
        "plain": lambda t: t, "one line": lambda t: " ".join(t.split()), "windows": lambda t: t.replace("\n", "\r\n"),
        "hashes": lambda t: re.sub("(?m)^", "# ", t) + "\nimport os", "stars": lambda t: "/*\n" + re.sub("(?m)^", " * ", t) + "\n */\nint x;",
        "slashes": lambda t: re.sub("(?m)^", "// ", t), "dnl": lambda t: re.sub("(?m)^", "dnl ", t),
    }
    rows = [(f"{name} {style}", change(text)) for name, (text, _) in texts.items() for style, change in styles.items()]
    for row in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        name, style = row["doc_id"].split(" ", 1)
        # On one line, the copyright line and title above run into the next sentence.
        assert row["licences"] == [name] and len(row["sentences"]) >= texts[name][1] - (style == "one line"), row
    # A wrapped sentence is read as a whole.
    prose = spark.createDataFrame([(1, "Nothing in this folder is\nlicensed under the MIT license.")], "doc_id long, text string")
    assert licenses.scan_licenses(prose).first()["status"] == "unknown"


def test_piece_counts(docs, empty):
    pieces = ["▁", "▁o", "ne", "a", "g", "in", "▁ag"]
    found = {r["doc_id"]: r for r in token_counts.count_pieces(docs, pieces).collect()}
    assert (found[105]["n_words"], found[105]["n_pieces"]) == (1, 2)
    assert (found[108]["n_words"], found[108]["n_pieces"]) == (3_000, 9_000)
    assert found[103]["n_pieces"] == found[104]["n_pieces"] == found[107]["n_pieces"] == 0
    assert token_counts.count_pieces(empty, pieces).count() == 0


def test_line_rules_match_a_plain_version(spark, docs, empty):
    rng = random.Random(3)
    body = "\n".join(_sentence(rng, 12) + "." for _ in range(5))
    mine = [(1, f"{body}\nHome | News | Shop | Help\n{body.splitlines()[0]}\nRead more"), (2, "a | b | c\n" * 12), (3, f"é {body}"),
            (4, "one two three four five six seven eight nine " * 4)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(mine, "doc_id long, text string"))
    text_of = dict(_texts()) | {i: t for i, t in mine}
    both = both.where("doc_id is null or doc_id not in (1, 2, 3, 4)").union(spark.createDataFrame(mine, "doc_id long, text string"))
    for row in line_rules.clean_documents(both).collect():
        text = text_of[row["doc_id"]] or ""
        words, lines = WORD.findall(text), text.split("\n")
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        duplicates = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    found = {r["doc_id"]: r for r in line_rules.clean_documents(both).collect()}
    assert found[1]["kept"] and "News" not in found[1]["clean_text"] and "Read more" not in found[1]["clean_text"]
    assert not found[2]["kept"] and found[2]["clean_text"] == "" and found[3]["kept"] and not found[4]["kept"]
    assert line_rules.clean_documents(empty).count() == 0


def test_menus_of_longer_items_and_of_link_words_go(spark):
    rng = random.Random(4)
    body = [_sentence(rng, 12) + "." for _ in range(6)]
    menus = ["Home | About us | Contact us", "Our team · Open positions · Annual report", "Men / Women / Children / Summer sale",
             "Garden tools » Lawn mowers » Spare parts", "Home News About us Contact", "Products\n\nServices\nContact us"]
    prose = ["News", "She and/or he left on 1/2/2020 with a friend.", "The first part is long enough | the second part is too | and so is the third one.",
             "“Quoted” words – and a dash – stay.", "Help us find a home."]
    rows = [(i, "\n".join([*body[:3], line, *body[3:]])) for i, line in enumerate(menus + prose)]
    found = {r["doc_id"]: r for r in line_rules.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert found[i]["kept"] and found[i]["clean_text"].replace("\n\n", "\n") == ("\n".join(body) if i < len(menus) else text), text


def test_lines_are_judged_alike_in_all_scripts(spark):
    """Made-up lines with as many letters and marks in each script."""
    scripts = [("abcdefghij", ",", "."), ("абвгдежзий", ",", "."), ("天地玄黄宇宙洪荒日月", "，", "。"), ("𐐨𐐩𐐪𐐫𐐬𐐭𐐮𐐯𐐰𐐱", "、", "！")]
    for letters, comma, stop in scripts:
        body = [" ".join(letters[i:] + letters[:i] for i in range(k, k + 6)) + stop for k in range(4)]
        lines = [" ".join(letters[i : i + 2] + comma for i in range(4)), "— — … —", "«»", letters[:4] + comma + " " + letters[4:] + stop]
        texts = [(i, "\n".join([*body, line])) for i, line in enumerate(lines)]
        found = {r["doc_id"]: r for r in line_rules.clean_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
        assert [found[i]["n_removed_lines"] for i in range(4)] == [1, 1, 1, 0], letters
        assert all(r["kept"] for r in found.values())


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: a tenth holds one of three rude words, a tenth is shouted."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text = _sentence(rng, 40)
        rude, loud = i % 10 == 3, i % 10 == 7
        text = f"{text} {rng.choice(['rudeword', 'rudeness', 'meanie'])}" if rude else text.upper().replace(" ", "!! ") if loud else text
        rows.append((i, text, int(not loud), int(rude)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic"), {r[0]: r for r in rows}


def test_quality_on_held_out_texts(labelled, docs, empty):
    texts, labels, truth = labelled
    model = quality.train_quality(texts, labels, F.col("doc_id") % 4 != 2)
    held = quality.score_quality(texts, model).where("doc_id % 4 = 2").collect()
    assert sum(r["predicted"] == truth[r["doc_id"]][2] for r in held) >= 0.95 * len(held)
    scores = quality.score_quality(docs, model).collect()
    assert len(scores) == len(_texts()) and all(0 <= r["score"] <= 1 for r in scores)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r["predicted"] for r in scores)
    none = quality.train_quality(empty, labels)
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(empty, model).count() == quality.keep_good(empty, model).count() == 0


def test_toxicity_on_held_out_texts(labelled, docs, empty):
    texts, labels, truth = labelled
    index = toxicity.train_toxicity(texts, labels, F.col("doc_id") % 5 != 0)
    assert len(index.terms)
    scores = toxicity.score_toxicity(texts, index).collect()
    assert sum(r["predicted"] == truth[r["doc_id"]][3] for r in scores) >= 0.98 * len(scores)
    assert toxicity.keep_civil(docs, index).count() == len(_texts())
    none = toxicity.train_toxicity(empty, labels)
    assert toxicity.score_toxicity(docs, none).where("score > 0").count() == 0
    assert toxicity.score_toxicity(empty, index).count() == 0


def test_all_telling_terms_are_indexed():
    import numpy as np
    import pyarrow as pa

    rng = random.Random(8)
    rude = [f"r{i:03d}" for i in range(150)]  # made-up words
    labels = np.arange(2_000) % 10 == 0
    texts = [" ".join([_sentence(rng, 40), *(rng.sample(rude, 40) if toxic else ())]) for toxic in labels]
    index = toxicity.ExampleIndex.build(pa.array(texts), labels)
    assert len(index.terms) == 150
    scores, _ = index.score(pa.array([f"{_sentence(rng, 20)} {word}" for word in rude]))
    assert (scores > 0.5).all()


def test_nearest_examples_equal_scoring_all(labelled):
    import numpy as np

    texts, labels, _ = labelled
    index = toxicity.train_toxicity(texts, labels)
    rng = np.random.default_rng(2)
    for _ in range(40):
        term = np.sort(rng.choice(len(index.terms), min(3, len(index.terms)), replace=False))
        weight = rng.random(len(term))
        weight /= np.sqrt((weight**2).sum())
        every = np.zeros(len(index.rows))
        for t, w in zip(term, weight):
            own = slice(index.blocks[t, 0], index.blocks[t, -1])
            every[index.examples[own]] += w * index.weights[own]
        examples, cosines = index.nearest(term, weight, 5)
        sure = np.sort(every[every > 0])[::-1]
        near = sure[sure >= sure[:5][-1] - 1e-9]  # with all examples that are as near as the fifth
        assert cosines == pytest.approx(near) and every[examples] == pytest.approx(near)


def test_order_of_tied_examples_does_not_matter():
    import numpy as np
    import pyarrow as pa

    rng = random.Random(4)
    # Made-up texts: many examples are equally near, toxic and other ones.
    examples = [(f"{_sentence(rng, 12)} rude", 1) for _ in range(60)] + [(f"{_sentence(rng, 12)} rude", 0) for _ in range(40)]
    examples += [(f"{_sentence(rng, 12)} rude vile", 1) for _ in range(30)] + [(_sentence(rng, 12), 0) for _ in range(900)]
    examples += [("the same text rude", 1), ("the same text rude", 0)]
    asked = pa.array(["so rude", "vile", "rude vile vile", "calm words", None])
    found = []
    for turn in range(4):
        texts, labels = zip(*examples)
        index = toxicity.ExampleIndex.build(pa.array(texts), np.array(labels))
        scores, evidence = index.score(asked)
        found.append(scores)
        # A plain version: all cosines, the last places shared by all that tie there.
        vectors = np.zeros((len(index.rows), len(index.terms)))
        for t in range(len(index.terms)):
            own = slice(index.blocks[t, 0], index.blocks[t, -1])
            vectors[index.examples[own], t] = index.weights[own]
        words = toxicity.words_of(pa.array(["rude", "vile"])).hashes()
        one = np.zeros(len(index.terms))
        one[np.isin(index.terms, words[:1])] = 1.0
        cosines = vectors @ one
        last = np.sort(cosines)[-15]
        tied = np.abs(cosines - last) < 1e-9
        above = cosines > last + 1e-9
        weight = np.where(above, 1.0, np.where(tied, (15 - above.sum()) / tied.sum(), 0.0)) * cosines
        assert scores[0] == pytest.approx((weight[index.toxic].sum() + index.base) / (weight.sum() + 1))
        assert len(evidence[0][0]) == (above | tied).sum() and 0.4 < scores[0] < 0.75
        rng.shuffle(examples)
    assert all(scores == pytest.approx(found[0]) for scores in found)


def test_learning_sample_is_bounded_in_rows_and_bytes(spark):
    docs = spark.createDataFrame([(i % 40, "word " * 20) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    keys, texts, marks = quality.labelled_sample(docs, labels, "quality", 30)
    assert len(set(keys)) == len(keys) == len(texts) <= 30 and (marks == keys % 2).all()
    assert 0 < len(quality.labelled_sample(docs, labels, "quality", 30, text_bytes=1_000)[0]) <= 10


def test_models_are_learned_in_a_task(spark):
    """The process that plans the work gets the model alone, not the texts."""
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    fit = lambda keys, texts, marks: (os.getpid(), keys.tolist(), texts.to_pylist(), marks.tolist())
    process, *seen = quality.learned(fit, docs, labels, "quality", 100)
    assert process != os.getpid()
    assert seen == [list(range(20)), [f"text {i}" for i in range(20)], [i % 2 for i in range(20)]]
    assert quality.learned(fit, docs.limit(0), labels, "quality", 100)[1:] == ([], [], [])
