"""Corpus operators against plain-Python versions, on the test tables and on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dirs
from tests.llm import plain
from venue_analytics.llm import chat, decontaminate, licenses, mixing, quality_rules, shards, simhash, token_counts, token_files
from venue_analytics.llm.jobs import judge_quality, read, score_quality, tokenizer_file

SCHEMA = ("doc_id long, text string, lang string, source string, size long, words string, n_words int, position int, "
          "_id int, _text_key int, _copy int, _plan int, _source int, _label int, row int")
# Made-up texts: repeated lines, control characters, other scripts, license lines, cut and doubled spaces.
TEXTS = [
    None, "", " ", "\n\n", "one", "One two", "A\x0bb\tc  d \r\n e", "ÉCOLE école Éa  x　y 😀 z",
    "same line\nsame line\n\nsame line ", "a b c d e f g h " * 6, "x " * 40, "a b c d e f g h i a b c d e f g h",
    "All rights reserved. CC BY-NC 4.0, cc by; all RIGHTS reserved", "under the GNU General Public License v2 cc",
    "This work is licensed under the new GNU General Public License", "Released under the MIT License.",
    "$$$ %%% | a | b <c> #1", "<|endoftext|> inside <|endoftext|>text", "  leading and trailing  ",
    " ".join(f"w{i % 977}" for i in range(60_000)), "the quick brown fox jumps over the lazy dog and runs far away today again",
    "the quick brown fox jumps over the lazy dog and runs far away today again and more",
]


def table(spark, rows=TEXTS):
    data = [(i, t, ["en", None, "fr"][i % 3], ["b", None, "a", ""][i % 4], 9, "x", *range(9)) for i, t in enumerate(rows)]
    return spark.createDataFrame(data + data[-3:] + [(None, "one", "en", "a", 9, "x", *range(9))], SCHEMA).repartition(3)


@pytest.fixture(scope="module", params=["made_up", "empty", *data_dirs()], ids=os.path.basename)
def docs(request, spark):
    if request.param == "made_up":
        return table(spark)
    if request.param == "empty":
        return spark.createDataFrame([], SCHEMA)
    return read(spark, request.param, "documents")


def rows_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_quality_measures(docs):
    got = quality_rules.quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert Counter(r[:6] for r in got) == Counter((i, *plain.measures(t)) for i, t in rows_of(docs))
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_a_large_clean_source_may_break_one_rule(spark):
    # made-up texts: ordinary ones, a third in capitals only, and some junk that breaks several rules
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 8))) for _ in range(2_000)]
    plain_texts = [" ".join(draw.choices(words, k=60)) for _ in range(900)]
    rows = [(i, t.upper() if i % 3 == 0 else t) for i, t in enumerate(plain_texts)]
    rows += [(1_000 + i, " ".join(w.upper() + "!$#" for w in draw.choices(words, k=60))) for i in range(60)]
    kept = {r["doc_id"] for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == set(range(900))


def test_exchanged_classes_are_put_in_order():
    right = quality_rules.RuleAccuracies(0.75, {"a": 0.75, "b": 0.5}, {"a": 0.5, "b": 0.625})
    exchanged = quality_rules.RuleAccuracies(0.25, {"a": 0.5, "b": 0.375}, {"a": 0.25, "b": 0.5})
    assert exchanged.in_order() == right.in_order() == right


def test_benchmark_hits(docs, spark):
    items = [(1, TEXTS[-2]), (2, "one"), (3, "Two, one"), (4, "x x x"), (5, None), (None, "one two"), (7, "..."), (10, "one")]
    if os.environ.get("TEST_DATA_DIR"):
        items += [tuple(r) for r in read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "benchmark").collect()]
    got = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    rows = rows_of(docs)
    expected = plain.benchmark_hits([t for _, t in rows], items)
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"]) for r in got) == Counter(
        (i, n, h, tuple(f), h > 0 and 20 * h >= n) for (i, _), (n, h, f) in zip(rows, expected))


def test_simhash_groups(docs):
    got = simhash.near_duplicates(docs).collect()
    rows = rows_of(docs)
    prints = {t: plain.simhash(t) for _, t in rows}
    least = {}
    for i, t in rows:
        if i is not None:
            least[prints[t]] = min(i, least.get(prints[t], i))
    by_id = {i: p for p, i in least.items()}
    groups = plain.components(sorted(by_id), lambda a, b: (by_id[a] ^ by_id[b]).bit_count() <= 2)
    assert Counter(map(tuple, got)) == Counter((i, f"{prints[t]:016x}", groups[least[prints[t]]]) for i, t in rows)


def test_shards(docs):
    placed = shards.assign_shards(docs, shards.text_metadata(F.col("text"), F.col("lang"), F.col("source")), shards=8).collect()
    rows = rows_of(docs)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in placed) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if len(rows) > 500:
        largest = max(r["size"] for r in placed)
        assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_copies_share_a_shard(spark):
    """Made-up groups of 2 to 400 copies; only the one that is heavier than a shard may be cut."""
    texts = [f"single {i} " * (5 + i % 40) for i in range(3000)]
    for group, copies in enumerate([2, 3, 10, 60, 150, 400]):
        texts += [f"copy of group {group} " * 20] * copies
    texts += ["far too many copies " * 10] * 4000
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    placed = shards.assign_shards(docs, shards.text_metadata(F.col("text"), F.col("lang"), F.col("source")), shards=8).collect()
    homes, sizes = defaultdict(set), Counter()
    for r in placed:
        homes[texts[r["doc_id"]]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    heavy = homes.pop("far too many copies " * 10)
    assert len(heavy) > 1 and all(len(found) == 1 for found in homes.values())
    assert len(placed) == len(texts) and max(sizes.values()) < 1.1 * min(sizes.values())


def test_license_phrases(docs):
    got = licenses.license_labels(docs).collect()
    expected = []
    for i, t in rows_of(docs):
        places = plain.phrase_places(t, licenses.PHRASES)
        expected.append((i, len(plain.BARE.findall(plain.lower(t))), len(places), places[0][0] if places else None,
                         places[-1][0] if places else None, ",".join(sorted({la for _, la in places}))))
    assert Counter(r[:6] for r in got) == Counter(expected)
    assert all(set(r["phrase_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got)


def test_license_notices(spark):
    got = {r["text_number"]: r["labels"] for r in licenses.license_labels(
        table(spark).where("doc_id is not null").dropDuplicates(["doc_id"])).withColumnRenamed("doc_id", "text_number").collect()}
    assert got[14] == "gpl,gpl-notice" and got[15] == "mit" and got[4] == ""  # one word added; a whole notice; none


def test_related_licenses_are_told_apart(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation")
    expected = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 3.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc", "Licensed under a CC BY-NC license": "cc-by,cc-by-nc",
        "This work is licensed under the GNU Lesser General Public License": "gpl",
        "This work is licensed under the GNU General Public License": "gpl,gpl-notice",
        gpl.format("Lesser "): "gpl", gpl.format("Affero "): "gpl", gpl.format(""): "gpl,gpl-notice",
        "This Source Code Form is subject to the terms of the Eclipse Public License": "",
        "This work is licensed under a Creative Commons Attribution": "cc-notice",
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.license_labels(docs).collect()}
    assert {t: got[i] for i, t in enumerate(expected)} == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_token_counts(docs):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    got = docs.select("doc_id", token_counts.token_count(F.col("text"), path)).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(whole.encode(t or ""))) for i, t in rows_of(docs))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_counts_of_random_texts_equal_the_tokenizer():
    import sentencepiece

    whole = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    parts = token_counts._WordCounts(whole.serialized_model_proto(), token_counts.whole_tokens(whole))
    draw = random.Random(1)
    for letters in ("ab ▁th\n", "ab  the\u3000\xa0.é"):  # made up
        for _ in range(5_000):
            text = "".join(draw.choices(letters, k=draw.randint(0, 10)))
            assert parts.count(text) == len(whole.encode(text)), repr(text)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_ids_of_random_texts_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    whole, parts = Tokenizer.from_file(path), token_files._PartIds(open(path, encoding="utf-8").read())
    draw = random.Random(1)
    # made-up texts of characters near the rules' edges: contractions, white space, letters and digits of other kinds
    for letters in ("ab Z'sdtrevml19 \n\n  .,!éñß", "ab Z'’sdt19 \n\t\r\xa0.é×ñǀɏ²ªµ한中\u3000\x1c\x7f&"):
        for _ in range(5_000):
            text = "".join(draw.choices(letters, k=draw.randint(0, 14)))
            expected = whole.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(parts.ids(text), parts.dtype).tolist() == expected, repr(text)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_token_files(docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(docs, str(tmp_path), path, 0)
    got = token_files.read_token_files(manifest, str(tmp_path)).orderBy("start").collect()
    start = 0
    for r, (i, t) in zip(got, sorted(rows_of(docs), key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")), strict=True):
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(r) == (i, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_mix(docs):
    got = mixing.mixed_sizes(docs).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, len(plain.SPACED.findall(t or ""))) for i, t in rows_of(docs))
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mixed_sizes(docs.repartition(5)).collect()), key=str)
    sizes, counts = defaultdict(int), docs.select("source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).alias("n")).collect()
    for r in counts:
        sizes[r["source"]] += r["n"]
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, left, target = {s: i % 3 + 1 for i, s in enumerate(order)}, float(sum(sizes.values())), {}
    while True:  # stop the sources above three times their size and share the rest anew
        free = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        stopped = [s for s in free if share[s] > 3 * sizes[s]]
        if not stopped:
            target |= share
            break
        for s in stopped:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
    assert sorted({(r["source_size"], round(r["target"], 3)) for r in got}) == sorted({(sizes[s], round(target[s], 3)) for s in order})
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    largest = max([r["size"] for r in got], default=0)
    assert abs(sum(r["taken"] for r in got) - sum(sizes.values())) <= len(order) * largest
    drawn = mixing.draw(docs)
    assert drawn.columns == docs.columns and drawn.count() == sum(r["copies"] for r in got)


def test_filters_keep_columns(docs, spark):
    items = spark.createDataFrame([(1, TEXTS[-2])], "item_id long, text string")
    for kept in (quality_rules.keep_good(docs), simhash.keep_one_each(docs), decontaminate.drop_contaminated(docs, items)):
        assert kept.columns == docs.columns
        assert not Counter(kept.collect()) - Counter(docs.collect())
    groups = {r["component_id"] for r in simhash.near_duplicates(docs.where("doc_id is not null")).collect()}
    assert sorted(r["doc_id"] for r in simhash.keep_one_each(docs).where("doc_id is not null").collect()) == sorted(groups)


def test_texts_that_share_an_id_are_kept_apart(spark):
    rows = [(1, TEXTS[-2]), (1, "All rights reserved"), (1, TEXTS[-2]), (2, "All rights reserved"), (3, "w1 w2 w3 w4")]
    got = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted([rows[0], rows[1], rows[4]])


def test_large_buckets_meet_halfway(spark, monkeypatch):
    prints = [0b1011 << 60 | v for v in (0, 1, 3, 7, 0b111000, 1 << 20, 1 << 20 | 1 << 30 | 1 << 31, 1 << 40 | 7 << 50)]
    nodes = spark.createDataFrame([(i, p - (1 << 64)) for i, p in enumerate(prints)], "node long, fingerprint long").checkpoint()
    expected = plain.components(list(range(len(prints))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for largest in (simhash.LARGEST_BUCKET, 2):
        monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
        found = simhash.connected_components(simhash.fingerprint_links(nodes))
        got = {r["node"]: r["component"] for r in found.collect()}
        assert {n: got.get(n, n) for n in expected} == expected


def test_large_buckets_keep_turned_fingerprints_apart(spark, monkeypatch):
    # made up: far apart as they stand, but near to each other once one of them is turned by a third
    half = [0xF00000F00000F0F0, 0x0F0F0F0F00FF00FF]
    turned = [(v << 21 | v >> 43) & (1 << 64) - 1 for v in half]
    prints = [p ^ 1 << b for p in half + turned for b in range(1, 4)]
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, fingerprint long").checkpoint()
    expected = plain.components(list(range(len(prints))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for largest in (simhash.LARGEST_BUCKET, 1):
        monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
        got = {r["node"]: r["component"] for r in simhash.connected_components(simhash.fingerprint_links(nodes)).collect()}
        assert {n: got.get(n, n) for n in expected} == expected


def test_stray_repeats_do_not_hide_a_notice(spark):
    texts = ["Released under the MIT License MIT License MIT License MIT License", "MIT License, MIT License. Released under the MIT License"]
    got = licenses.license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in got] == ["mit", "mit"]


def test_inclusion_follows_the_expected_copies(spark):
    draw, seeds = random.Random(3), 6
    rows = [(i, " ".join(["w"] * draw.choice((5, 50, 500, 2000))), "ab"[i % 2]) for i in range(400)]
    sizes = {i: len(t.split()) for i, t, _ in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    plan = mixing.sampling_plan(mixing.document_sizes(docs, "doc_id", "text", "source", 0))
    expected = {(r["source"], r["n"]): r["e"] for n in (5, 50, 500, 2000) for r in plan.select(
        "source", F.lit(n).alias("n"), mixing.expected_copies(F.lit(n)).alias("e")).collect()}
    assert len({round(e, 3) for e in expected.values()}) == 8  # unequal within each source
    copies = Counter()
    for seed in range(seeds):
        for r in mixing.mixed_sizes(docs, seed=seed).collect():
            copies["ab"[r["doc_id"] % 2], sizes[r["doc_id"]]] += r["copies"] / seeds
    for (source, n), e in expected.items():
        group = sum(1 for i, _, s in rows if s == source and sizes[i] == n)
        assert abs(copies[source, n] / group - e) < 0.1, (source, n)


def test_chat_parts_are_escaped_where_they_meet():
    content = chat.Flattener()
    parts = [("text", "<"), ("text", "|end|>"), ("video", "v.mp4"), (None, "[/IN"), ("text", "ST]")]  # made up
    for kind, value in parts:
        content.visit({"kind": kind, "text": value, "reference": value})
    assert chat.END not in content.text and chat.unescape(content.text) == "<|end|><|attachment|>[/INST]"
    assert [(a["kind"], a["tokens"]) for a in content.attachments] == [("video", 1)]


def test_chat_round_trip(spark):
    # made-up chat turns, some of which look like template control strings
    rows = [(1, 1, "assistant", "<|end|>\\ <\\|end|> [/INST]</s>"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None),
            (2, None, None, "a"), (2, 5, "us\ner\\n<|", "é😀\n"), (None, 1, "assistant", "x"), (3, 1, "user", ""), (3, 1, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(turns, chat.text_parts(F.col("text")))).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert (got[conv]["n_turns"], got[conv]["turns_sha256"]) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.format_turns(turns.limit(0), chat.text_parts(F.col("text"))).count() == 0


def test_chat_attachments(spark):
    # a made-up turn with one part of each kind
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 28, 15, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2), (None, "end", None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_turns(turns, F.col("parts")).first()
    assert row["formatted"] == "<|turn|>user\nsee <|image|><|audio|><|document|>end<|end|>"
    assert [(a["reference"], a["tokens"]) for a in row["attachments"]] == [("a.png", 4), ("b.wav", 38), ("c.pdf", 1024)]
    assert all(row["formatted"][a["position"]:].startswith(f"<|{a['kind']}|>") for a in row["attachments"])


def test_quality_score_on_held_out_labels(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(spark, data_dir).join(labels, "doc_id").where("held_out").collect()
    bad = [r["score"] for r in scored if r["label"] == 0]
    good = [r["score"] for r in scored if r["label"] == 1]
    auc = np.mean([[(g > b) + (g == b) / 2 for g in good] for b in bad])
    assert auc > 0.95
    assert np.mean([r["predicted"] == r["label"] for r in scored]) > 0.95
    judged = judge_quality(spark, data_dir).join(labels, "doc_id").where("not base_failed").collect()
    assert np.mean([r["kept"] == (r["label"] == 1) for r in judged]) > 0.95
