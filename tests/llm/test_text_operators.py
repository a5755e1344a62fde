"""Each corpus operator against a plain version on small rows made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pulsekit.llm import exact_dedup, licences, mixing, neighbours, packing, secrets, sharding, simhash, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, key string, node string"


def rows(count=300, seed=1):
    """Texts with nulls, empty ones, copies, near copies, a very long one and columns with clashing names."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(1, 7)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 90))) for _ in range(count)]
    texts[:6] = [None, "", "  ", "One  two\tthree", "One two three", "long " * 30_000]
    for i in range(20, 60):
        texts[i] = texts[10]
    for i in range(60, 90):
        texts[i] = texts[11] + " " + word()
    return [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{min(i % 11, 4)}", "x", None, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def data():
    return rows()


@pytest.fixture(scope="module")
def lake_large(lake_small):
    return os.path.join(os.path.dirname(lake_small), "sf0.1")


@pytest.fixture(scope="module")
def docs(spark, data):
    return spark.createDataFrame(data, SCHEMA).repartition(5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for frame in (
        exact_dedup.duplicate_groups(none), simhash.near_duplicate_groups(none), packing.pack_documents(none),
        sharding.assign_shards(none, 4), secrets.find_secrets(none), licences.scan_licences(none),
        mixing.mix_sources(none, F.lit(1.0)), toxicity.score_toxicity(none, labels),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert frame.count() == 0


def test_exact_duplicates(docs, data):
    groups = defaultdict(list)
    for i, t, *_ in data:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.duplicate_groups(docs).collect()} == want
    assert exact_dedup.without_duplicates(docs).count() == len(groups)


def test_no_text_is_lost_where_ids_repeat(spark, lake_small):
    """Repeated and null ids with equal and different texts, and columns named like the operators' own."""
    draw = random.Random(12)
    a, b, c, d = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(4))
    table = [(1, a), (1, b), (2, a), (2, c), (2, c), (None, d), (None, d), (None, b), (3, None), (4, "")]
    names = ["key", "kept", "row", "times", "text_key", "copies"]
    frame = spark.createDataFrame([(i, t, "en", "s", *"uvwxyz") for i, t in table], ", ".join(["doc_id long", "text string", "lang string", "source string", *(f"{n} string" for n in names)]))
    want = sorted([(1, a), (1, b), (2, c), (None, d), (3, None)], key=str)
    for operator in (exact_dedup.without_duplicates, simhash.without_near_duplicates):
        got = operator(frame)
        assert got.columns == frame.columns and sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == want
    assert toxicity.without_toxic(spark, frame, lake_small).count() == len(table)
    mixed = mixing.repeated_documents(spark, frame, lake_small)
    assert mixed.columns == frame.columns and {(r.doc_id, r.text) for r in mixed.collect()} >= {(i, t) for i, t in table if t}


def test_simhash_components(docs, data):
    prints = {}
    for i, t, *_ in data:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j : j + 4]), 42) for j in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= low < root[i]
            root[i] = min(low, root[i])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}


def test_every_close_pair_is_linked(spark):
    """Fingerprints at exactly four differing bits, and one crowded cell."""
    draw = random.Random(2)
    close = []
    for _ in range(200):
        a = draw.getrandbits(64)
        close.append((a, a ^ sum(1 << b for b in draw.sample(range(64), 4))))
    crowd = [1 << a | 1 << b for a in range(12) for b in range(a)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(x),) for x in {*sum(close, ()), *crowd}], "print long")
    root = {r.node: r.root for r in simhash.components(simhash.near_links(frame)).collect()}
    of = lambda x: root.get(signed(x), signed(x))
    assert all(of(a) == of(b) for a, b in close)
    assert len({of(x) for x in crowd}) == 1


def test_near_duplicates_keep_the_asked_distance(docs):
    with pytest.raises(ValueError):
        simhash.near_duplicate_groups(docs, distance=5)


def test_shards_are_even_and_slots_gapless(docs, data):
    placed = sharding.assign_shards(docs, 5, slot_rows=10).collect()
    assert sorted(r.doc_id for r in placed) == [d[0] for d in data]
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        text = (data[r.doc_id][1] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        sizes[r.shard] += r["size"] if r.doc_id != 5 else 0
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    small = sharding.assign_shards(docs.where("doc_id != 5"), 5).groupBy("shard").agg(F.sum("size")).collect()
    assert len(small) == 5 and max(r[1] for r in small) < 1.1 * min(r[1] for r in small)


def test_mix_meets_targets(docs, data):
    got = mixing.mix_sources(docs.where("doc_id != 5"), F.lit(1.0), bin_rows=20).collect()
    assert len(got) == len(data) - 1
    totals, targets, largest = defaultdict(int), {}, defaultdict(int)
    sizes = defaultdict(int)
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", data[r.doc_id][1] or "")) and r.taken <= 2 * r["size"]
        totals[r.source] += r.taken
        sizes[r.source] += r["size"]
        targets[r.source], largest[r.source] = r.target, max(largest[r.source], r["size"])
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    want, left, active = {}, 1.5 * sum(sizes.values()), set(sizes)
    while full := {s for s in active if left * weight[s] / sum(weight[a] for a in active) >= 2 * sizes[s]}:
        want |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        active -= full
    want |= {s: left * weight[s] / sum(weight[a] for a in active) for s in active}
    assert targets == pytest.approx(want)
    assert all(abs(totals[s] - targets[s]) <= largest[s] for s in sizes)


def test_no_bin_of_the_mix_is_crowded(spark):
    """Keys drawn at rates of 0.5 to 2, in one large and one small source."""
    rate = F.lit(0.5) + F.pmod("id", F.lit(4)) / 2
    source = F.when(F.col("id") % 50 == 0, "small")
    keys = spark.range(300_000).select(source.alias("source"), (-F.log(F.rand(3)) / rate).alias("key"))
    bins = mixing.binned(keys, 2_000).groupBy("source", "bin").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("source", "bin").collect()
    assert sum(b.n for b in bins) == 300_000 and len(bins) <= 151 and max(b.n for b in bins) < 2_500
    assert all(a.high < b.low for a, b in zip(bins, bins[1:]) if a.source == b.source)


def test_packing_opens_the_length_that_costs_least():
    lengths = packing.pack([1000, 1000, 20], (1024, 2048))[1]
    assert lengths == [1024, 1024]
    assert packing.pack([1100, 900, 40], (1024, 2048))[1] == [2048]
    assert packing.pack([1100, 300], (1024, 2048, 4096))[1] == [2048]
    draw = random.Random(4)
    pieces = sorted((min(8192, int(draw.expovariate(1 / 900)) + 1) for _ in range(3000)), reverse=True)
    cost = lambda allowed: sum(map(packing.sequence_cost, packing.pack(pieces, allowed)[1]))
    mixed = packing.pack(pieces)[1]
    assert set(mixed) == set(packing.LENGTHS) and sum(pieces) > 0.99 * sum(mixed)
    assert cost(packing.LENGTHS) < 0.95 * cost((8192,))


def test_runs_merge_to_the_smallest_identifier(spark):
    """Runs of digests made up for the test; two texts with one digest but different proofs stay apart."""
    runs = [("a", 1, 0, 7, 2), ("a", 1, 0, 3, 5), ("a", 2, 0, 1, 1), ("b", 1, 0, None, 1), ("b", 1, 0, 9, 1), ("a", 1, 1, 2, 1)]
    frame = spark.createDataFrame(runs, "text_sha256 string, proof long, run long, keep_id long, group_size long")
    got = {tuple(r) for r in exact_dedup.merge_runs(frame).collect()}
    assert got == {("a", 1, 0, 3, 7), ("a", 2, 0, 1, 1), ("b", 1, 0, 9, 2), ("a", 1, 1, 2, 1)}


def test_packing_covers_every_word_once(docs, data):
    pieces = packing.pack_documents(docs).collect()
    covered, bins = defaultdict(list), defaultdict(list)
    for r in pieces:
        covered[r.doc_id].append((r.start, r.length))
        bins[r.bin_id].append(r)
    for i, t, *_ in data:
        at = 0
        for start, length in sorted(covered[i]):
            assert start == at
            at += length
        assert at == len((t or "").split())
    for held in bins.values():
        used = sum(r.length for r in held)
        assert {r.capacity for r in held} == {min(c for c in packing.LENGTHS if c >= used)}


def test_token_files_round_trip(spark, docs, data, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = spark.createDataFrame([(1000, "It's  a\n\n test <|endoftext|> é 日本 12,5 "), (1001, "It's  a\n\n test é 日本 12,5   x ")], "doc_id long, text string")
    parts = token_files.write_tokens(docs.select("doc_id", "text").union(extra), scratch + "/t", path)
    tokenizer, at = Tokenizer.from_file(path), 0
    got = {r.doc_id: tuple(r[1:]) for r in token_files.read_tokens(spark, scratch + "/t", parts).collect()}
    for i, t in [d[:2] for d in data] + [tuple(r) for r in extra.collect()]:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert got[i] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_identity_terms_do_not_carry_toxicity():
    """Made-up sentences where one group is mentioned mostly in insults."""
    texts = [({"muslims", "idiot"}, 1)] * 30 + [({"muslims", "people"}, 0)] * 2 + [({"people", "nice"}, 0)] * 40 + [({"christians", "people"}, 0)] * 20
    pairs = [(toxicity.features(w), toxicity.features({toxicity.SWAP.get(x, x) for x in w}), y) for w, y in texts]
    score = lambda model, words: model[1] + sum(model[0].get(f, 0) for f in toxicity.features(words))
    names = sorted({f for a, b, _ in pairs for f in a | b})
    places = lambda found: np.array(sorted(map(names.index, found)), np.int32)
    rows = [(places(a), places(b), y) for a, b, y in pairs]
    fair, plain = toxicity.fit(names, rows), toxicity.fit(names, rows, fairness=0)
    neutral = {"muslims"}
    assert score(fair, neutral) < score(plain, neutral)
    assert score(fair, {"idiot"}) > 0 > score(fair, {"muslims", "people"})


def test_toxicity_held_out(spark, lake_small):
    scored = toxicity.toxicity_scores(spark, lake_small).where("held_out")
    labels = spark.read.parquet(f"{lake_small}/labels.parquet").select("doc_id", "toxic")
    got = scored.join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in got) >= 0.9 * len(got)


def test_words_that_start_like_insults(spark, lake_large):
    """Made-up clean sentences, and insults, scored by what the labelled documents teach."""
    clean = ["it is worth the wait", "a clownfish swims in the reef", "we lose time on the path and it is worth it"]
    rude = ["you are a worthless clown", "what a loser"]
    docs = spark.read.parquet(f"{lake_large}/documents.parquet").select("doc_id", "text")
    own = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(clean + rude)], "doc_id long, text string")
    got = toxicity.score_toxicity(docs.union(own), spark.read.parquet(f"{lake_large}/labels.parquet")).where("doc_id < 0").orderBy(F.desc("doc_id")).collect()
    assert [r.predicted for r in got] == [0, 0, 0, 1, 1], [r.score for r in got]


def test_licences(spark):
    texts = [
        "x MIT License. y CC-BY apache license, Apache\nLicense", "Released under the terms of the MIT license.", None, "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "the license of the software",
    ]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(got[0][1:6]) == (10, 4, 1, 8, "apache,cc-by,mit")
    assert [r.labels for r in got[1:]] == ["mit", "", "", "mit", ""]
    assert [r.score for r in got[1:]] == [1.0, 0.0, 0.0, 1.0, 0.0]


def test_wrapped_licence_notices(spark):
    """Notices broken over lines, comment marks and sentence ends."""
    texts = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted",
        " * Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software",
        "Some words. This Source Code Form is subject\nto the terms of the Mozilla\nPublic License. More words",
        "Redistribution and use\n" + "of other things\n" * 9 + "in source and binary forms, with or without modification, are permitted",
        "Redistribution of source\n" + "other things\n" * 9 + "and binary forms\n" + "other things\n" * 9 + "with or without modification are permitted",
    ]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["bsd", "mit", "mpl", "bsd", ""]
    assert [r.score for r in got] == [1.0, 1.0, 1.0, pytest.approx(11 / 13), 0.0]


def test_only_the_most_specific_notice_counts(spark):
    want = {
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
        "This library is free software; you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public License": "lgpl",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        "Licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Licensed under CC BY-NC-ND 4.0.": "cc-by,cc-by-nc-nd",
        "Licensed under the GNU General Public License, version 2.0": "gpl",
        "Licensed under the GNU Affero General Public License, version 3.0. You may not use this file except in compliance with the License": "agpl,apache",
    }
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(want.values())


def test_licence_names_match_plain_search(spark):
    """Random rows of the names' words, and one long text full of names."""
    draw = random.Random(9)
    words = ["gnu", "General", "public", "license", "Apache", "cc", "BY", "mit", "é", "x1"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "-", "\n", ". "]) for _ in range(draw.randint(0, 60))) for _ in range(200)]
    texts.append("the MIT License " * 200_000)
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for r, text in zip(got[:-1], texts):
        own = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
        found = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in found]
        assert tuple(r[1:6]) == (len(own), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found})))
    assert tuple(got[-1][1:6]) == (600_000, 200_000, 1, 599_998, "mit")


def test_base_spans_match_plain_search():
    """Made-up texts of pieces that nearly are credentials."""
    draw = random.Random(10)
    pieces = ["password", "Api_Key", "token", "\"", "'", " ", ":", "=", "abc", "deadbeef01", "0123456789abcdef", "AKIA", "Q7Q7Q7Q7", "é", "\n", "-"]

    def run(text, at, allowed):
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def plain(text):
        found, upper, hexed = [], set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), set("0123456789abcdef")
        value = upper | set("abcdefghijklmnopqrstuvwxyz+/_.=-")
        at = 0
        while at < len(text):
            end = at + 1
            name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at : at + len(n)].lower() == n), None)
            if name:
                i = at + len(name)
                i = run(text, i + (text[i : i + 1] in ("'", '"')), " ")
                if text[i : i + 1] in (":", "="):
                    i = run(text, i + 1, " ")
                    i += text[i : i + 1] in ("'", '"')
                    stop = run(text, i, value)
                    if stop > i:
                        end = stop
                        if stop - i >= 6:
                            found.append((at, 0, stop))
            at = end
        for kind, first, allowed, least in ((1, "AKIA", upper, 20), (2, "", hexed, 24)):
            at = 0
            while at < len(text):
                stop = run(text, at + len(first), allowed) if text.startswith(first, at) else at
                if stop - at >= least:
                    found.append((at, kind, stop))
                at = max(stop, at + 1) if stop > at + len(first) else at + 1
        return sorted(found)

    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 14)))
        assert [x[:3] for x in secrets.base_spans(text)] == plain(text), text


def test_states_of_one_format_merge(spark):
    """Made-up keys of one format: few states remain, and an unlabelled key is found."""
    draw = random.Random(11)
    made = lambda: "ghp_" + "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=36))
    assert len(secrets.Automaton([made() for _ in range(150)]).kept) < 20
    prose = "Several ordinary sentences describe weather, travelling, gardening, furniture, kitchens and neighbours. "
    texts = [f"{prose}token={made()} " for _ in range(150)] + [f"see {made()} there"]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.spans for r in got.where("doc_id = 150").collect()] == ["format:4:44"]


def test_secrets(spark):
    """Made-up credentials: labelled ones teach a format that also occurs without a label."""
    draw = random.Random(3)
    hexed = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    texts = [f"é token = '{hexed(20)}' and" for _ in range(200)]
    texts += [f"see {hexed(20)} there", "Donaudampfschifffahrtsgesellschaft internationalisation", None, "password=abc Api-Key", "APIKEY: abcdef"]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert (got[0].n_assign, got[0].spans) == (1, "assign:2:31")
    assert got[0].base_sha256 == hashlib.sha256(b"assign:2:31").hexdigest()
    assert [r.spans for r in got[200:]] == ["format:4:24", "", "", "", "assign:0:14"]


def test_short_secrets(spark):
    """Made-up passwords of 6 to 15 characters teach a format that also occurs without a label."""
    draw = random.Random(5)
    made = lambda n: "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n))
    prose = "Several ordinary sentences describe weather, travelling, gardening, furniture, kitchens and neighbours. "
    texts = [f"{prose}password: {made(draw.randint(6, 15))} " for _ in range(300)]
    hidden = [made(n) for n in (8, 10, 12, 15)]
    texts += [f"{prose}Try {x}." for x in hidden]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    at = len(prose) + 4
    assert [r.spans for r in got[300:]] == [f"format:{at}:{at + len(x)}" for x in hidden]
    assert all(r.spans.count(":") == 2 for r in got[:300])


def test_secret_beside_a_labelled_one(spark):
    """Made-up key pairs: the second key follows the first without a blank."""
    draw = random.Random(6)
    made = lambda n: "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789+/", k=n))
    prose = "Several ordinary sentences describe weather, travelling, gardening, furniture, kitchens and neighbours. "
    texts = [f"{prose}secret={made(40)} " for _ in range(200)] + [f"AKIA{'Q7' * 8}/{made(40)}"]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[200].spans == "access:0:20,format:20:61"


def test_every_ordinary_run_counts(spark):
    """Made-up tokens of digits, in texts where long rows of digits are ordinary."""
    draw = random.Random(7)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    texts = [f"token={digits(20)} " for _ in range(100)] + ["+".join(digits(20) for _ in range(150)) for _ in range(20)]
    texts += ["".join(draw.choices("abcdefghiklmnorstu", k=30)) for _ in range(100)] + [f"see {digits(20)} there" for _ in range(20)]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert not any(r.spans for r in got[220:])


def test_rare_kinds_teach_a_format_together(spark):
    """Made-up credentials, six of each of two kinds."""
    draw = random.Random(8)
    hexed = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    prose = "Several ordinary sentences describe weather, travelling, gardening, furniture, kitchens and neighbours. "
    texts = [f"{prose}token={hexed(20)} " for _ in range(6)] + [f"{prose}{hexed(32)} " for _ in range(6)] + [f"see {hexed(20)} there"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans for r in secrets.find_secrets(frame).where("doc_id = 12").collect()] == ["format:4:24"]


def test_neighbours_recall(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((3000, 32)).astype("float32")
    vectors[500:900] = vectors[7]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9100, [0.0] * 32), (9200, [float("nan")] * 32), (9300, [None] * 32)]
    got = neighbours.nearest(spark.createDataFrame(table, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, block=1000).collect()
    hits = 0
    for q in range(0, 3000, 100):
        exact = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        exact[q] = np.inf
        best = np.lexsort((np.arange(3000), exact))[:10]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.score == pytest.approx(exact[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert len(got) == 300 and hits >= 0.9 * 300
