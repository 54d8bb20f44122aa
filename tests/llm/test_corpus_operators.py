"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm import bpe, decontamination, embedding_dedup, language_id, license_scan, pii, quality, simhash, url_filter, warc
from keyflow.llm.components import connected_components
from keyflow.llm.wordhash import hash_words

DOCS = "doc_id long, text string, words string, hits string, label string"
WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("men", "sol", "vak", "dir") for c in ("", "a", "en", "ost")]


def documents(spark, texts):
    """Documents with further columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(at, text, "x", "y", None) for at, text in enumerate(texts)], DOCS)


def prose(seed, count=120):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def test_words_and_their_hashes():
    texts = ["Ab cd", "", "ab-CD é", "cd"]
    data = [text.encode() for text in texts]
    bounds = np.cumsum([0, *map(len, data)])
    words, ends = hash_words(np.frombuffer(b"".join(data), np.uint8), bounds)
    assert ends.tolist() == [0, 2, 2, 5, 6]
    assert words[0] == words[2] and words[1] == words[3] == words[5] and len(set(words.tolist())) == 3


def test_components_of_chains_rings_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 9), (9, 5), (7, 7), (-4, 2)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(100, 161), 100), 3: 3, 5: 3, 9: 3, -4: -4, 2: -4}


def test_simhash_groups_match_brute_force(spark):
    texts = [prose(seed) for seed in range(60)]
    texts += [text + " tail" for text in texts[:20]] + texts[:5] + [None, "", " \t", "one", "ONE"]
    rows = {row.doc_id: row for row in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint(text, 4) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 4) for a in range(len(texts))]
    assert [rows[at].component_id for at in range(len(texts))] == group
    assert [int(rows[at].fingerprint, 16) for at in range(len(texts))] == prints
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_vantage_trees_find_every_near_value():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    values = np.unique(np.concatenate([values, values[:500] ^ np.uint64(0b10010001 << 20)]))
    linked = set()
    for piece in simhash.PIECES:
        linked |= {node for link in simhash.search(values, values, piece, 1, 4) for node in link}
    near = {int(v) for v in values if (np.bitwise_count(values ^ v) <= 4).sum() > 1}
    assert linked == near and near


def test_leaks_survive_changed_words_and_clean_texts_stay(spark):
    item = prose(1000, 40)
    changed = item.split()
    changed[10] = changed[25] = "other"
    texts = [f"{prose(1)} {item} {prose(2)}", f"{prose(3)} {' '.join(changed)}", prose(4), None, "", item]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {row.doc_id: row for row in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert set(found) == {0, 1, 5} and found[0].first_word == 120 and found[0].n_equal == 40 and found[1].n_equal == 38
    kept = decontamination.without_leaks(documents(spark, texts), bench)
    assert sorted(row.doc_id for row in kept.collect()) == [2, 3, 4] and kept.columns == documents(spark, []).columns


def test_license_phrases_and_notices(spark):
    texts = ["Under the MIT license! under the mit license", "CC-BY-NC", None, "", "mit license under the",
             "x Licensed under the GNU General Public License, version 3.", "Apache License, Version 2.0"]
    rows = {row.doc_id: row for row in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [(rows[at].n_words, rows[at].n_base, rows[at].first_word, rows[at].last_word) for at in range(7)] == [
        (8, 2, 0, 4), (3, 1, 0, 0), (0, 0, None, None), (0, 0, None, None), (4, 0, None, None), (10, 0, None, None), (5, 1, 0, 0),
    ]
    assert [rows[at].base_labels for at in (0, 1, 4, 6)] == ["mit", "cc-by-nc", "", "apache-2"] and rows[5].labels == "gpl-3"


def test_tokens_equal_those_of_the_tokenizer(spark, tokenizer_json):
    texts = [prose(1), "I'll don't 'SAYS", "a<|endoftext|>b", "ΣΑΣ é", "\x00\x1f\u0085 a　c", None, "", "x" * 3000, "🙂🙂 ١٢ x²"]
    own = Tokenizer.from_str(tokenizer_json)
    for size in (40, 1 << 23):
        encoded = bpe.encode_texts(documents(spark, texts), tokenizer_json, slice_bytes=size)
        for row in bpe.decode_ids(encoded, tokenizer_json).collect():
            ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert row.text == own.decode(ids, skip_special_tokens=False)
        assert encoded.exceptAll(bpe.decode_ids(encoded, tokenizer_json)).count() == 0


def test_personal_data_spans_and_replacement(spark):
    texts = ["a@b.c_x@y.z.", "1.2.3.4.5 999.1.1.1", "4111 1111 1111 1111, 4111111111111112", "é🙂 +1 (234) 567-8901) +12", None, ""]
    found = {row.doc_id: row for row in pii.span_report(pii.find_personal_data(documents(spark, texts))).collect()}
    want = ["email:0:5,email:5:11", "ip:0:7", "card:0:19", "phone:3:20", "", ""]
    assert [found[at].spans for at in range(6)] == want
    assert found[1].base_sha256 == hashlib.sha256(b"ip:0:7").hexdigest()
    clean = {row.doc_id: row.text for row in pii.sanitise(documents(spark, texts)).collect()}
    assert clean[2] == "[card], 4111111111111112" and clean[4] is None and clean[0] == "[email][email]."


def test_clashing_columns_stay_when_texts_are_cleaned(spark):
    count = 400
    text = " ".join(f"é{at}@b.c" for at in range(count)) + " end"
    docs = spark.createDataFrame([(1, text, "x", 2, "y", len(text))], "doc_id long, text string, base string, terms int, row string, n_chars long")
    row = pii.sanitise(docs).first()
    assert row.text == " ".join(["é[email]"] * count) + " end"
    assert (row.doc_id, row.base, row.terms, row.row, row.n_chars) == (1, "x", 2, "y", len(row.text))


def test_a_careless_labeller_is_found_out():
    draw = np.random.default_rng(0)
    bad = draw.random(50_000) < 0.05
    careful = [np.where(draw.random(len(bad)) < np.where(bad, 0.85, 0.01), quality.BAD, quality.GOOD) for _ in range(4)]
    careless = np.where(draw.random(len(bad)) < 0.2, quality.BAD, quality.GOOD)
    people = np.where(draw.random(len(bad)) < 0.1, np.where(bad, quality.BAD, quality.GOOD), quality.SILENT)
    for annotated, least in ((people, 0.99), (np.full(len(bad), quality.SILENT), 0.95)):
        patterns = sum(votes * 3**at for at, votes in enumerate([*careful, careless, annotated]))
        kinds, place, counts = np.unique(patterns, return_inverse=True, return_counts=True)
        likely = quality.pattern_likelihoods(dict(zip(kinds.tolist(), counts.tolist())), 6)
        found = np.array([likely[kind] for kind in kinds.tolist()])[place] > 0.5
        assert (found == bad).mean() > least


def test_terms_that_give_an_entity_away(spark):
    telling = [f"{prose(seed, 30)} Zorblatt writes from z@example.org {prose(seed + 99, 30)}" for seed in range(12)]
    texts = telling + [prose(seed, 60) for seed in range(200, 900)] + ["zorblatt was here"]
    rows = pii.find_personal_data(documents(spark, texts), min_bits=4.0).where(F.size("spans") > F.size("base")).collect()
    assert {row.doc_id for row in rows} >= {*range(12), len(texts) - 1}
    assert {one.value.lower() for row in rows for one in row.spans if one.kind == "term"} <= {"zorblatt", "writes", "from"}


def test_languages_are_told_apart(spark):
    kinds = {"aa": "the quick fox is with and there", "bb": "der schnelle fuchs ist mit und dort", "cc": "le renard rapide est avec et puis"}
    rows = [(" ".join(random.Random(n).choices(words.split(), k=12)), lang) for lang, words in kinds.items() for n in range(30)]
    langs, prototypes = language_id.learn_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    texts = ["there is the fox", "und der fuchs", "le renard et puis", None, "", "123 !"]
    got = {row.doc_id: row for row in language_id.predict_languages(documents(spark, texts), langs, prototypes).collect()}
    assert [got[at].lang_pred for at in range(6)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert all(0 <= row.score <= 1 for row in got.values())


def test_language_profiles_match_their_definition():
    def letter(code):
        return np.random.default_rng(code).choice(np.array([-1, 1]), language_id.DIMENSIONS)

    # Made up: blanks in a row, digits, several alphabets, half a surrogate pair, and more trigrams than are kept.
    draw = random.Random(5)
    texts = ["The  cat -- 12 sat", "Ça İ ß 漢字かな", "x", "ab\ud800c", *("".join(chr(draw.randrange(0x4E00, 0x4E30)) for _ in range(150)) for _ in range(9))]
    vectors = language_id.TrigramVectors(most=300)
    for text in [*texts, *texts]:
        plain = [ord(" "), *(ord(c) if c.isalpha() else ord(" ") for c in text.lower()), ord(" ")]
        plain = [code for at, code in enumerate(plain) if at == 0 or code != 32 or plain[at - 1] != 32]
        total = sum(np.roll(letter(a), 2) * np.roll(letter(b), 1) * letter(c) for a, b, c in zip(plain, plain[1:], plain[2:], strict=False))
        assert np.allclose(language_id.profile(text, vectors), total / np.linalg.norm(total), atol=1e-6)
    assert all(language_id.profile(text, vectors) is None for text in ("", "12 !", "\x00"))
    assert vectors.table.nbytes <= 1024 * language_id.DIMENSIONS  # one byte for each number


def test_quality_rejects_junk_and_abuse(spark):
    good = [prose(seed) for seed in range(300)]
    junk = [prose(seed).replace(" ", " | ") for seed in range(300, 330)] + [prose(seed).upper() for seed in range(330, 360)]
    abuse = [f"{prose(seed)} you stupid idiot" for seed in range(360, 390)]
    rows = quality.score_quality(documents(spark, [*good, *junk, *abuse, None, ""])).collect()
    kept = {row.doc_id for row in rows if row.kept}
    assert len(rows) == 392 and kept >= {*range(300), 390, 391} and len(kept) <= 305


def test_address_rules_match_plain_code(spark):
    urls = ["http://a.example.org/es/x", "https://EXAMPLE.org/en/12?q", "http://x.com/fr/", "http://x.com/de/#a", "http://org", None,
            "no scheme", "http://myexample.org/es/", "http://spam-farm.net/", "http://a.com?x=/fr/"]
    pages = spark.createDataFrame([(at, url, "t") for at, url in enumerate(urls)], "page_id long, url string, token string")
    rules = url_filter.site_rules(spark).union(url_filter.host_patterns(spark))
    got = {row.page_id: (row.rule, row.verdict) for row in url_filter.judge_addresses(pages, rules).collect()}
    assert [got[at] for at in range(10)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"), (None, "allow"),
        (None, "allow"), (None, "allow"), ("org/", "allow"), (None, "block"), (None, "allow"),
    ]


@pytest.mark.parametrize("file_bytes", [200, 1 << 20])
def test_archives_round_trip(spark, tmp_path, file_bytes):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x\r\n\r\ny" * 50]
    pages = spark.createDataFrame([(at, f"http://h/{at} b", text) for at, text in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "out"), file_bytes=file_bytes)
    rows = {row.page_id: row for row in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert [rows[at].payload_bytes for at in range(5)] == [len((text or "").encode()) for text in html]
    assert [(rows[at].record_type, rows[at].refers_to) for at in range(5)] == [
        ("revisit", 3), ("revisit", 2), ("response", None), ("response", None), ("response", None),
    ]
    names = [path.name for path in (tmp_path / "out").iterdir()]
    assert not [name for name in names if name.endswith(".tmp")] and all(re.match(r"manifest|pages-|\.", name) for name in names)


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((300, 32))
    vectors = np.concatenate([vectors, vectors[:40] + 0.05 * draw.standard_normal((40, 32)), vectors[:3]])
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [])]
    got = {row.vec_id: row for row in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = near.sum(axis=1) - 1
    assert sum(got[at].n_links for at in range(len(want))) >= 0.9 * want.sum()
    assert all(got[at].n_links <= want[at] for at in range(len(want)))
    assert all(got[at].n_links == 0 and got[at].component_id == at for at in (900, 901, 902, 903))


def test_large_buckets_are_compared_two_blocks_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 8)
    seen, group_by = [], type(spark.range(0)).groupBy

    def watched(frame, *keys):
        if "vec_id" in frame.columns and "high" in frame.columns:
            seen.extend(row["count"] for row in group_by(frame, *keys).count().collect())
        return group_by(frame, *keys)

    monkeypatch.setattr(type(spark.range(0)), "groupBy", watched)
    rows = [(at, [1.0, 2.0, 3.0, 4.0]) for at in range(400)]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(row.n_links, row.component_id) for row in got} == {(399, 0)}
    assert seen and max(seen) <= 6 * 8


@pytest.mark.parametrize("lean", [1.0, 2.0])
def test_near_vectors_with_a_common_direction_are_found(spark, lean):
    draw = np.random.default_rng(3)
    one = draw.standard_normal((2000, 64)) + lean
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = draw.standard_normal(one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = 0.951 * one + (1 - 0.951**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(at, vector.tolist()) for at, vector in enumerate(np.concatenate([one, other]))]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.where("n_links > 0").count() >= 0.94 * len(rows)


def test_bad_hosts_are_blocked_with_digits_and_hyphens(spark):
    bad = ["ads-track.example.com", "m.ads1.example.net", "free-bets.example.com", "spam4.example.net", "casino77.example.org", "tracking.example.net",
           "cheap-pills.example.com", "adult-x.example.com"]
    good = ["loads.example.net", "alphabets.example.com", "spammer4.example.net", "www.example.net/ads/1", "example.net/x.spam.html"]
    pages = spark.createDataFrame([(at, f"http://{url}") for at, url in enumerate(bad + good)], "page_id long, url string")
    got = {row.page_id: row.verdict for row in url_filter.judge_addresses(pages, url_filter.host_patterns(spark)).collect()}
    assert [got[at] for at in range(len(got))] == ["block"] * len(bad) + ["allow"] * len(good)


def test_license_notices_survive_small_changes(spark):
    want = {
        "Licensed under the Apache License 2.0": "apache-2-notice",
        "Licensed under the Apache Software License, Version 2.0": "apache-2-notice",
        "It is released under the GNU Public License, version 3": "gpl-3",
        "licensed under the GNU General Public License, version 2": "",
        "Licensed under the Mozilla License, Version 2.0": "",
        "licensed under a Creative Commons Attribution 4.0 license": "",
    }
    rows = {row.doc_id: row for row in license_scan.scan_licenses(documents(spark, [f"{prose(1)} {text} {prose(2)}" for text in want])).collect()}
    assert [rows[at].labels for at in range(len(want))] == list(want.values())


def test_any_two_changed_words_leave_a_notice_found():
    for label, text in license_scan.NOTICES:
        finder = license_scan.NoticeFinder([(label, text)], 0.7)
        words = re.findall("[a-z0-9]+", text.lower())
        free = [at for at, word in enumerate(words) if finder.words[0][at] not in finder.fixed[0]]
        for one in free:
            for other in free:
                for put in ([], ["other"]):
                    changed = [new for at, word in enumerate(words) for new in (put if at in (one, other) else [word])]
                    data = np.frombuffer(" ".join(changed).encode(), np.uint8)
                    assert label in finder.find(*hash_words(data, np.array([0, len(data)])))[0], changed


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark):
    def rows(*pairs):
        return spark.createDataFrame([(one, text, "x") for one, text in pairs], "doc_id long, text string, label string")

    def kept(docs):
        return sorted(((row.doc_id, row.text) for row in docs.collect()), key=str)

    a, b, c, d = (prose(seed) for seed in range(4))
    docs = rows((1, a), (None, a), (None, b), (2, c), (2, c), (2, c), (2, d), (None, None), (None, None))
    assert kept(simhash.one_of_each(docs)) == sorted([(1, a), (None, b), (2, c), (2, d), (None, None)], key=str)

    bench = spark.createDataFrame([(7, prose(1000, 40))], "item_id long, text string")
    docs = rows((None, f"{a} {prose(1000, 40)} {b}"), (None, c), (3, d), (3, prose(1000, 40)))
    assert kept(decontamination.without_leaks(docs, bench)) == sorted([(None, c), (3, d)], key=str)

    good = [(None if seed % 2 else 5, prose(seed)) for seed in range(300)]
    junk = [(None if seed % 2 else 5, prose(seed).replace(" ", " | ")) for seed in range(300, 330)]
    named = [(1000 + seed, prose(seed)) for seed in range(400, 700)] + [(1000 + seed, prose(seed).upper()) for seed in range(700, 730)]
    left = {row.text for row in quality.good_texts(rows(*good, *junk, *named)).collect()}
    assert left >= {text for _, text in good} and not left & {text for _, text in junk}


def test_few_but_exclusive_meetings_give_an_entity_away(spark):
    def near(seed, name, address):
        return f"{prose(seed, 30)} {name} {address} {prose(seed + 5000, 30)}"

    texts = [near(seed, "Quillfeather", "q@example.org") for seed in range(3)] + [near(9, "Onceler", "o@example.org")]
    texts += [near(seed, "", f"p{seed % 40}@example.org") for seed in range(20, 220)]
    texts += [prose(seed, 60) for seed in range(300, 1500)] + ["quillfeather was here", "onceler too"]
    rows = pii.find_personal_data(documents(spark, texts)).collect()
    terms = {(row.doc_id, one.value.lower()) for row in rows for one in row.spans if one.kind == "term"}
    assert terms == {(at, "quillfeather") for at in (0, 1, 2, len(texts) - 2)}
