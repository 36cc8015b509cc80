"""Each corpus operator against a plain version of its rule, on odd and empty tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campusflow.llm import (bpe, decontaminate, exact, licences, quality, repeats, simhash, suffixes, token_counts,
                            token_files, tokens)

BYTE, WORD = tokens.tokenizer_path("byte_bpe_50k.json"), tokens.tokenizer_path("word_bpe_49k.json")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_duplicates(odd_docs, no_docs):
    rows = exact.exact_duplicates(odd_docs, support=0.2).collect()
    assert len(rows) == 11
    groups = {}
    for r in rows:
        groups.setdefault(r.text_sha256, []).append(r)
    for group in groups.values():
        assert sum(r.kept for r in group) == 1 and {r.group_size for r in group} == {len(group)}
    assert {r.doc_id: r.keep_id for r in rows}[5] == 4 and {r.doc_id: r.keep_id for r in rows}[1] == 3
    assert sorted(r.doc_id or 0 for r in exact.drop_exact_duplicates(odd_docs).collect()) == [0, 3, 4, 6, 7, 8, 9]
    assert exact.exact_duplicates(no_docs).count() == 0


def test_near_duplicates(spark, odd_docs, no_docs):
    got = by_id(simhash.near_duplicates(odd_docs))
    assert got[1].component_id == got[3].component_id == 1 and got[1].fingerprint == "0" * 16
    assert got[6].component_id == got[7].component_id == 6
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_rows_that_share_or_lack_an_id_are_kept_by_text(spark):
    rng = np.random.default_rng(5)
    a, b, c, d, e = (" ".join(f"w{n}" for n in rng.integers(0, 10**6, 60)) for _ in range(5))  # made up for the test
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (1, c), (1, d), (2, d), (3, e), (None, e)],
                                 "doc_id long, text string")
    want = Counter([(None, a), (None, b), (1, c), (1, d), (3, e)])
    assert Counter(map(tuple, exact.drop_exact_duplicates(docs).collect())) == want
    assert Counter(map(tuple, simhash.drop_near_duplicates(docs).collect())) == want


def test_links_within_two_bits_are_complete(spark):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 2**62))
    prints = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (1500, 2))}
    prints |= {int(x) for x in rng.integers(0, 2**62, 300)}
    values = np.array(sorted(prints))
    found = simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fp long")).collect()
    label = {int(v): int(v) for v in values}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in found:
        label[max(root(a), root(b))] = min(root(a), root(b))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert all(root(int(values[i])) == root(int(values[j])) for i, j in zip(*np.nonzero(near)))
    groups = {}
    for v in label:
        groups.setdefault(root(v), []).append(v)
    for group in groups.values():  # no link joins what steps of two bits don't reach
        reached, rest = [group[0]], set(group[1:])
        for v in reached:
            close = {w for w in rest if (v ^ w).bit_count() <= 2}
            reached += close
            rest -= close
        assert not rest


def test_thresholds_cover_the_distance():
    rng = np.random.default_rng(2)
    masks = simhash.plan_masks(np.full((64, 64), 25.0) + np.eye(64) * 25, 100, 2)
    for _ in range(500):
        apart = sum(1 << int(b) for b in set(rng.integers(0, 64, 2).tolist()))
        assert any(mask & apart == 0 for mask in masks)


def test_benchmark_passages(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(7, "Two three FOUR five six seven eight nine ten eleven twelve"), (8, "end"), (9, None),
                                   (10, "")], "item_id long, text string")
    got = by_id(decontaminate.find_passages(odd_docs, items))
    assert (got[5].n_words, got[5].n_hit, got[5].items) == (36, 33, ["7"])
    assert got[7].items == ["8"] and got[7].n_hit == 1 and got[1].n_hit == 0
    clean = by_id(decontaminate.remove_passages(odd_docs, items, max_coverage=1))
    assert clean[5].text.split() == ["one"] * 3 and not clean[7].text.rstrip().endswith("end")
    assert decontaminate.find_passages(no_docs, items).count() == 0
    assert decontaminate.find_passages(odd_docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_quality_learns_held_out_rows(spark, no_docs):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(["fine", "clear", "word", "text"] if i % 2 else ["@@", "buy", "word", "!!"], 30)), i % 2)
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality.train_quality(docs, docs.select("doc_id", "label").filter("doc_id < 200"))
    scored = quality.score_quality(docs.filter("doc_id >= 200"), weights).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.95
    assert quality.score_quality(no_docs, weights).count() == 0
    assert not quality.train_quality(docs, docs.limit(0)).any()
    assert not quality.train_quality(docs.limit(0), docs).any()


def test_stages_accept_columns_named_like_their_results(spark):
    rows = [("fine clear word text " * 5, 1, 7.0, 8, "c"), ("@@ buy !! @@ buy !!" * 5, 2, 7.0, 8, "c"), (None, 3, 7.0, 8, "c")]
    docs = spark.createDataFrame(rows, "text string, doc_id long, score double, n_hit long, clean_text string")
    weights = quality.train_quality(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int"))
    kept = quality.keep_good_texts(docs, weights, threshold=0.5).collect()
    assert tuple(kept[0]) == rows[0] and 2 not in {r.doc_id for r in kept}
    items = spark.createDataFrame([(1, "buy")], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.remove_passages(docs, items, max_coverage=0.1).collect()} == {rows[0], rows[2]}


def test_documents_are_packed_together_as_each_by_itself():
    each = [np.arange(n, dtype=np.uint32) * 70_001 for n in (0, 5, 4, 0, 1, 300)]
    counts = np.array([len(numbers) for numbers in each])
    packed = token_files.pack_documents(np.concatenate(each), counts)
    assert list(zip(*packed)) == [token_files.pack(numbers) for numbers in each]
    assert (token_files.unpack_documents(*packed, counts) == np.concatenate(each)).all()


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_path):
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert (token_files.unpack(*token_files.pack(numbers), len(numbers)) == numbers).all()
    docs = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    token_files.write_token_files(docs, str(tmp_path / "a"), BYTE, end_id=2, shards=3)
    got, start, library = by_id(token_files.read_token_files(spark, str(tmp_path / "a"))), 0, Tokenizer.from_file(BYTE)
    for doc_id, text in sorted(texts(docs).items()):
        want = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == want and got[doc_id].start == start
        start += len(want)
    token_files.write_token_files(no_docs, str(tmp_path / "b"), BYTE, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_bpe_equals_the_library(odd_docs, no_docs):
    library, plain = Tokenizer.from_file(WORD), texts(odd_docs)
    library.no_truncation()
    library.no_padding()
    for doc_id, row in by_id(bpe.decode(bpe.encode(odd_docs, WORD), WORD)).items():
        ids = library.encode(plain[doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    both = {(r.doc_id, bytes(r.ids), r.decoded) for r in bpe.encode_and_decode(odd_docs, WORD).collect()}
    assert both == {(r.doc_id, bytes(r.ids), r.decoded) for r in bpe.decode(bpe.encode(odd_docs, WORD), WORD).collect()}
    assert bpe.encode(no_docs, WORD).count() == 0


def test_tokens_per_section(odd_docs, no_docs):
    library, plain = Tokenizer.from_file(BYTE), texts(odd_docs.dropDuplicates(["doc_id"]))
    total = Counter()
    for r in token_counts.count_tokens(odd_docs.dropDuplicates(["doc_id"]), BYTE).collect():
        total[r.doc_id] += r.n_tokens
    assert total == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in plain.items()}
    section, crossing = token_counts.assign(np.array([[0, 2], [2, 7], [7, 9]]), np.array([0, 4, 8]))
    assert section.tolist() == [0, 1, 1] and crossing.tolist() == [False, True, True]
    assert token_counts.count_tokens(no_docs, BYTE).count() == 0


def test_repeated_words(odd_docs, no_docs):
    docs, seen = texts(odd_docs), set()
    got = by_id(repeats.remove_repeated_words(odd_docs))
    for doc_id in sorted(docs, key=lambda i: -1 if i is None else i):
        words = re.findall("[^\x20\x09-\x0D]+", docs[doc_id])
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        row = got[repeats_id(doc_id)]
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(gone), kept)
    assert repeats.remove_repeated_words(no_docs).count() == 0


def test_texts_under_one_id_are_cut_each_by_itself(spark):
    rng = np.random.default_rng(8)
    shared, *own = (" ".join(f"w{n}" for n in rng.integers(10**5, 10**6, 70)) for _ in range(7))  # made up for the test
    rows = [(i, f"{shared} {own[2 * k]}" if twice else own[2 * k + 1]) for k, i in enumerate((None, 1, 2)) for twice in (1, 0)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    kept = {(r.n_removed, r.kept_text) for r in repeats.remove_repeated_words(docs).collect()}
    assert kept == {(0, rows[0][1]), (70, own[2]), (70, own[4]), *((0, t) for t in own[1::2])}
    cut = Counter((r.doc_id, r.n_removed > 0) for r in suffixes.remove_repeated_bytes(docs).collect())
    assert cut == Counter([(repeats_id(i), len(t) > 600) for i, t in rows + rows[:1]])


def repeats_id(doc_id):
    return -(2**63) if doc_id is None else doc_id


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 1])
def test_repeated_bytes(odd_docs, no_docs, monkeypatch, crowd):
    monkeypatch.setattr(suffixes, "repeated_bytes", partial(suffixes.repeated_bytes, crowd=crowd))
    docs = {i: t.encode() for i, t in texts(odd_docs).items()}
    size = 100
    seen = Counter(t[i:i + size] for t in docs.values() for i in range(len(t) - size + 1))
    got = by_id(suffixes.remove_repeated_bytes(odd_docs, length=size))
    for doc_id, text in docs.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - size + 1):
            if seen[text[at:at + size]] > 1:
                gone[at:at + size] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        row = got[repeats_id(doc_id)]
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert suffixes.remove_repeated_bytes(no_docs).count() == 0


def test_common_sentence_does_not_fill_a_shard(spark, monkeypatch):
    rng = np.random.default_rng(9)
    sentence = " ".join(f"w{n}" for n in rng.integers(10**5, 10**6, 45))  # made up for the test, as are the texts around it
    around = [" ".join(f"w{n}" for n in rng.integers(10**5, 10**6, 60)) for _ in range(1200)]
    rows = [(i, f"{t[:240]} {sentence} {t[240:]}") for i, t in enumerate(around)]
    left, right = (" ".join(f"w{n}" for n in rng.integers(10**5, 10**6, 30)) for _ in range(2))
    rows += [(2000, f"a {left} {sentence} b"), (2001, f"c {left} {sentence} d"), (2002, f"e {sentence} {right} f"),
             (2003, f"g {sentence} {right} h")]
    gathered, runs = [], suffixes._runs
    monkeypatch.setattr(suffixes, "_runs", lambda rows, *rest: gathered.append(rows) or runs(rows, *rest))
    got = by_id(suffixes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.n_removed for i, r in got.items() if r.n_removed} == dict.fromkeys(range(2000, 2004), len(left) + len(sentence) + 3)
    assert (gathered[0].agg(F.sum(F.size("places"))).first()[0] or 0) < 1000


def test_repeated_phrase_is_settled_within_its_text(spark, monkeypatch):
    rng = np.random.default_rng(10)
    around = [" ".join(f"w{n}" for n in rng.integers(10**5, 10**6, 90)) for _ in range(6)]  # made up for the test
    phrase = "over and " * 600
    rows = [(i, f"{around[2 * i]}{'xyz'[i]}{phrase}{'xyz'[i]}{around[2 * i + 1]}") for i in range(3)] + [(3, phrase[:405])]
    looked_for, repeated = [], suffixes.repeated
    monkeypatch.setattr(suffixes, "repeated", lambda found, *rest: looked_for.append(found) or repeated(found, *rest))
    got = by_id(suffixes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].n_removed for i in range(4)] == [len(phrase)] * 3 + [405]
    assert looked_for[0].count() < 300


def test_loser_tree_merges_in_order():
    rng = np.random.default_rng(4)
    runs = [sorted(bytes(rng.integers(97, 99, int(rng.integers(0, 9))).astype(np.uint8)) for _ in range(n)) for n in (5, 0, 9, 1, 7)]
    merged = list(suffixes.merge_runs([suffixes.front_code(run) for run in runs]))
    assert [m[3] for m in merged] == sorted(t for run in runs for t in run)
    assert all(m[2] == suffixes.shared_bytes(a[3], m[3]) for a, m in zip(merged, merged[1:]))


def test_licences(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Some words here.\nReleased under the MIT License."), (2, "Nothing of that kind."), (3, None)],
                                 "doc_id long, text string")
    models = licences.train_licences(docs.unionByName(odd_docs.select("doc_id", "text")))
    assert [(r.doc_id, r.paragraph, r.licence) for r in licences.find_licences(docs, models).collect()] == [(1, 1, "MIT")]
    assert licences.find_licences(no_docs, models).count() == 0


def test_licence_families_and_long_paragraphs(spark):
    rng = np.random.default_rng(10)
    words = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu") for b in ("ner", "ling", "pot", "sa", "gim", "dor")]
    prose = [" ".join(rng.choice(words, 1000)) for _ in range(40)]  # made up for the test
    lines = {"All rights reserved.": "all-rights-reserved", "Licensed under CC BY-SA 4.0.": "CC-BY-SA",
             "Licensed under CC BY 3.0.": "CC-BY", "Released under the Zlib License.": "unknown",
             "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
             "Released under the MIT License.": "MIT"}
    rows = [(i, f"{prose[i]}\n{line}") for i, line in enumerate(lines)]
    rows += [(i + 10, f"{prose[i][:3000]} {line} {prose[i][3000:]}") for i, line in enumerate(lines)]
    docs = spark.createDataFrame(rows + [(i + 20, t) for i, t in enumerate(prose)], "doc_id long, text string")
    got = {(r.doc_id, r.paragraph): r.licence for r in licences.find_licences(docs, licences.train_licences(docs)).collect()}
    want = {(i + 10 * inside, 1 - inside): f for i, f in enumerate(lines.values()) for inside in (0, 1)}
    assert {place: got.get(place) for place in want} == want
    assert len(got) <= len(want) + 2  # of 46 paragraphs without a licence
