"""Operators on documents against brute-force versions, on small rows that include odd ones."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import DOCS, frame, odd_rows, words
from vercat.llm import line_dedup, mixing, packing, quality_classifier, quality_rules, sharding, simhash
from vercat.llm.order import hilbert_index, quantised

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int, toxic int"


def labels(spark, rows=((1, 1, 0), (1, 0, 0), (2, None, 0), (None, 1, None), (5, 1, 0), (7, 0, 1))):
    return spark.createDataFrame(list(rows), LABELS)


def test_word_memory_is_bounded_and_keeps_words_in_use():
    memory, encoded = packing.WordIds(packing.default_tokenizer(), most=20), Counter()
    encode = memory._encoded
    memory._encoded = lambda word: encoded.update([word]) or encode(word)
    for i in range(500):
        text = f"common x{i}"
        assert memory.of(text) == encode("common") + encode(f"x{i}")
        assert len(memory) + len(memory.before) <= 40
    assert encoded["common"] == 1
    # Without an argument it must not grow to hundreds of megabytes in each worker.
    assert packing.word_ids(packing.default_tokenizer()).most <= 1 << 18


def test_new_words_of_a_text_are_encoded_in_one_call():
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.calls = tokenizer, 0

        def encode(self, *args, **kwargs):
            self.calls += 1
            return self.tokenizer.encode(*args, **kwargs)

    # Words made up for the test, with letters, marks and case that a tokenizer may treat in special ways.
    odd = "İx Σας ΟΔΟΣ don't DON'T can't. it's! a1b2 x_y J̌a ́x é Å ẞ. c'' d'. b.,; <|endoftext|> A<|ENDOFTEXT|>. “Quote.” a\x1cb. q\xa0r. 漢字. 😀."
    memory = packing.WordIds(packing.default_tokenizer())
    tokenizer = memory.tokenizer
    memory.tokenizer = counting = Counting(tokenizer)
    texts = [" ".join(f"Wörd{'xyzab'[i % 5] * (i // 5 + 1)}{'.,!'[i % 3]}" for i in range(200)), odd, odd.upper(), *odd.split(" ")]
    found = [np.frombuffer(memory.of(text), memory.dtype).tolist() for text in texts[:1]]
    assert counting.calls == 1
    found += [np.frombuffer(memory.of(text), memory.dtype).tolist() for text in texts[1:]]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_new_words_cost_the_same_beside_a_full_memory():
    memory, full = (packing.WordIds(packing.default_tokenizer()) for _ in range(2))
    full.before = {f"w{i}": b"" for i in range(memory.most)}
    seconds = []
    for words_seen in (memory, full):
        begin = time.process_time()
        for i in range(200):
            words_seen.of(f"a{i}x b{i}x c{i}x")
        seconds.append(time.process_time() - begin)
    assert seconds[1] < 5 * seconds[0]


def test_texts_taken_together_keep_their_own_ids(monkeypatch):
    monkeypatch.setattr(packing, "LETTERS", 30)
    memory = packing.WordIds(packing.default_tokenizer())
    # Texts made up for the test: empty ones, one longer than the limit, and a control character inside a word.
    texts = ["", " Some words. ", "a\x1cb some\tmore", "", "words " * 20, "\n", "some"]
    expected = [memory.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, memory.dtype).tolist() for ids in memory.of_all(texts)] == expected
    assert memory.of_all([]) == []


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    for n, bits in ((2, 3), (3, 2), (3, 1)):
        cells = [F.shiftright("id", bits * i).bitwiseAND(F.lit((1 << bits) - 1)) for i in range(n)]
        rows = spark.range(1 << n * bits).select(*[c.alias(f"c{i}") for i, c in enumerate(cells)], hilbert_index(cells, bits).alias("k"))
        found = sorted(rows.collect(), key=lambda r: r["k"])
        assert [r["k"] for r in found] == list(range(1 << n * bits))
        assert all(sum(abs(a[i] - b[i]) for i in range(n)) == 1 for a, b in zip(found, found[1:]))


def test_shards_hold_equal_row_counts_with_gapless_slots(spark):
    docs = frame(spark, odd_rows() + [(100 + i, words(i, 5), "en", "a", 1, "x", 1, "y") for i in range(60)])
    rows = sharding.curve_shards(docs, 7, sharding.document_dimensions()).collect()
    slots: dict[int, list] = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == 71 and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.curve_shards(frame(spark, []), 7, sharding.document_dimensions()).count() == 0


def test_sources_with_a_common_beginning_fall_in_different_cells(spark):
    docs = spark.range(40).select(F.concat(F.lit("https://site"), F.col("id") % 4).alias("source"))
    cell, = quantised(docs, {"source": F.col("source")}, 2)
    assert {tuple(r) for r in docs.select("source", cell).collect()} == {(f"https://site{i}", i) for i in range(4)}


def test_statistics_equal_a_plain_count(spark):
    extra = ["a b c a b c a b c d", "x y\nx y\n \nx y\nz", "# a|b <c> $% & *", "a a a a a"]
    rows = odd_rows() + [(20 + i, t, "en", "a", 1, "", 1, "") for i, t in enumerate(extra)]
    found = quality_rules.with_statistics(frame(spark, rows)).select("text", "_s.*").collect()
    assert len(found) == len(rows)
    for r in found:
        text = r["text"] or ""
        own = WORD.findall(text)
        triples = Counter(zip(own, own[1:], own[2:]))
        covered = {k + d for k in range(len(own) - 2) if triples[tuple(own[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 40, 0.2), (5, 2000, 0.004), (90, 100_000, 0.001), (9, 10, 0.1)]
    for k, n, p in cases:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p))
                    for i in range(k + 1))
        assert got == pytest.approx(exact if k < n * p else 1.0, rel=1e-7)


def test_certified_cutoffs_reject_bad_documents_and_keep_good_ones(spark):
    good = [(i, words(i, 60), "en", "a", 1, "", 1, "") for i in range(3000)]
    bad = [(5000 + i, words(i, 60).replace(" ", "### "), "en", "a", 1, "", 1, "") for i in range(200)]
    docs = frame(spark, good + bad)
    marks = labels(spark, [(r[0], int(r[0] < 5000), 0) for r in good + bad])
    kept = {r["doc_id"] for r in quality_rules.judged_documents(docs, marks).where("kept").collect()}
    assert kept == set(range(3000))
    few = quality_rules.judged_documents(docs, marks.where("doc_id < 50 or doc_id > 5100"))
    assert few.where("kept").count() == 3200  # too few labels certify nothing


def test_few_hundred_labels_certify_cutoffs_in_every_language(spark):
    good = [(i, words(i, 60), "de" if i < 260 else "es", "a", 1, "", 1, "") for i in range(520)]
    bad = [(1000 + i, words(i, 60).replace(" ", "### "), ("de", "es", "fr")[i % 3], "a", 1, "", 1, "") for i in range(60)]
    marks = labels(spark, [(r[0], int(r[0] < 1000), 0) for r in good + bad])
    kept = {r["doc_id"] for r in quality_rules.judged_documents(frame(spark, good + bad), marks).where("kept").collect()}
    assert kept == set(range(520)) | set(range(1002, 1060, 3))  # no good document of the third language is known


def test_strata_without_enough_labels_take_no_part_of_the_failure_rate():
    assert quality_rules._certifiable([214, 47, 36, 30], 0.02, 0.05) == (214, 0.05)
    assert quality_rules._certifiable([1973, 488, 475, 307], 0.02, 0.05) == (307, 0.0125)
    assert quality_rules._certifiable([148], 0.02, 0.05)[0] == 149 and quality_rules._certifiable([], 0.02, 0.05)[0] == 1


def test_quality_rules_on_odd_rows(spark):
    docs = frame(spark, odd_rows())
    assert quality_rules.judged_documents(docs, labels(spark)).count() == len(odd_rows())
    kept = quality_rules.kept_documents(docs, labels(spark))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 5, None}
    assert quality_rules.judged_documents(frame(spark, []), labels(spark, [])).count() == 0


def test_golay_keys_join_all_fingerprints_within_four_bits():
    rng = random.Random(3)
    ones = np.array([rng.getrandbits(63) - (1 << 62) for _ in range(400)], np.int64)
    for n in range(5):
        others = np.array([int(np.bitwise_xor.reduce([np.int64(x)] + [np.uint64(1 << b).astype(np.int64) for b in rng.sample(range(64), n)]))
                           for x in ones], np.int64)
        keys = [{}, {}]
        for side, prints in zip(keys, (ones, others)):
            for row, key in zip(*simhash.keys_of(prints)):
                side.setdefault(int(row), set()).add(int(key))
        assert all(keys[0][i] & keys[1][i] for i in range(400))


def test_small_buckets_give_close_pairs_and_large_ones_their_members():
    """Made-up buckets of many sizes, cut into batches anywhere: chance company of other keys leaves no row."""
    rng = random.Random(5)
    sizes = [1, 2, 3, simhash.LARGE - 1, simhash.LARGE, simhash.LARGE + 1, 2 * simhash.LARGE + 1, 500, 2, 1]
    rows = [(key, (rng.getrandbits(40) << 4) | rng.getrandbits(4) if n % 3 else 7 << n % 50) for key, size in enumerate(sizes) for n in range(size)]
    pairs = {frozenset((a, b)) for (k, a), (j, b) in combinations(rows, 2)
             if k == j and a != b and sizes[k] <= simhash.LARGE and (a ^ b).bit_count() <= 4}
    members = Counter(r for r in rows if sizes[r[0]] > simhash.LARGE)
    for length in (1, 7, 40, 1000):
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[i:i + length])], ["key", "fp"])
                   for i in range(0, len(rows), length)]
        found = [r for b in simhash._compared(4)(iter(batches)) for r in b.to_pylist()]
        assert {frozenset((r["fp"], r["other"])) for r in found if r["key"] is None and r["fp"] != r["other"]} == pairs
        assert Counter((r["key"], r["fp"]) for r in found if r["key"] is not None) == members


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [words(i, 40) for i in range(20)]
    for i in range(60):
        own = texts[i % 5].split()
        own[rng.randrange(40)] = "changed"
        texts.append(" ".join(own))
    rows = odd_rows() + [(50 + i, t, "en", "a", 1, "", 1, "") for i, t in enumerate(texts)]
    found = simhash.near_duplicates(frame(spark, rows), bits=4).collect()
    prints = [simhash.fingerprint(r[1]) & (1 << 64) - 1 for r in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))
    assert Counter((r["id"], r["fp"] & (1 << 64) - 1, r["component_id"]) for r in found) == expected
    kept = simhash.without_near_duplicates(frame(spark, rows))
    assert kept.count() == len(set(group)) and kept.columns == frame(spark, []).columns


def test_knapsack_meets_the_budget_exactly():
    rng = np.random.default_rng(0)
    lengths, counts = np.unique(rng.integers(1, 400, 500), return_counts=True)
    for budget in (0, 1, 57, 5000, int((lengths * counts).sum()) - 3, int((lengths * counts).sum())):
        taken = mixing.fitted_counts(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert abs(int((taken * lengths).sum()) - budget) <= 1


def test_mix_meets_targets_and_repeats(spark):
    rows = odd_rows() + [(100 + i, words(i, 3 + i % 50), "en", "abcd"[i * i % 4], 1, "", 1, "") for i in range(400)]
    docs = frame(spark, rows)
    found = mixing.mixed(docs, columns=["doc_id", "source"]).collect()
    assert len(found) == len(rows) and all(0 <= r["copies"] <= 3 for r in found)
    sizes, targets, taken = Counter(), {}, Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        taken[r["source"]] += r["size"] * r["copies"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    assert abs(taken["b"] - targets["b"]) <= 1 and sizes["b"] > 1000
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed(docs.repartition(3), columns=["doc_id", "source"]).collect()))
    assert mixing.mixed_rows(docs).columns == docs.columns
    assert mixing.mixed(frame(spark, [])).count() == 0


def test_packed_pieces_restore_every_document(spark):
    rows = odd_rows() + [(50 + i, words(i, 20 * i) + ", It's <|endoftext|> done.", "en", "a", 1, "", 1, "") for i in range(40)]
    found = packing.packed(frame(spark, rows), packing.default_tokenizer(), length=256).collect()
    tokenizer = packing.word_ids(packing.default_tokenizer()).tokenizer
    expected, pieces = Counter(), Counter()
    for r in rows:
        ids = np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4")
        expected[r[0], len(ids)] += len(ids)
        for p in {(p["start"], p["length"], p["ids_crc32"]) for p in found if (p["doc_id"], p["doc_tokens"]) == (r[0], len(ids))}:
            pieces[r[0]] += zlib.crc32(ids[p[0]:p[0] + p[1]]) == p[2]
    got = Counter()
    for p in found:
        got[p["doc_id"], p["doc_tokens"]] += p["length"]
    assert got == expected and all(pieces[r[0]] for r in rows)
    end = 0
    for p in sorted(found, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["sequence_id"] * 256 + p["offset"] == end
        end += p["length"]
    assert packing.packed(frame(spark, []), packing.default_tokenizer()).count() == 0


def test_held_out_quality(spark):
    rows = [(i, words(i, 30 + i % 90) if i % 5 else words(i, 40).replace(" ", "*** "), "en", "a", 1, "", 1, "") for i in range(600)]
    marks = labels(spark, [(i, int(i % 5 > 0), 0) for i in range(600)])
    found = quality_classifier.scored(frame(spark, rows + odd_rows()), marks).collect()
    held = [r for r in found if r["held_out"] and r["doc_id"] > 8]
    assert len(held) > 60 and np.mean([r["predicted"] == int(r["doc_id"] % 5 > 0) for r in held]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)
    unlabelled = quality_classifier.scored(frame(spark, odd_rows()), labels(spark, []))
    assert {round(r["score"], 6) for r in unlabelled.collect()} == {0.5}
    assert quality_classifier.scored(frame(spark, []), marks).count() == 0


def test_repeated_passages_leave_the_later_document(spark):
    passage, short = words(900, 60), words(901, 10)
    two = words(902, 30) + "\n" + words(903, 30)
    rows = [(1, f"{words(1, 9)}\n{passage}\n{short}"), (2, f"{short}\n{words(2, 9)}\n{passage}"), (3, f"{two}\n{words(3, 9)}\n{passage}"),
            (4, f"{passage}\n{words(4, 9)}\n{two}"), (5, passage)]
    docs = frame(spark, [(i, t, "en", "a", 1, "", 1, "") for i, t in rows] + odd_rows())
    found = line_dedup.without_repeated_passages(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in found if r["source"] == "a" and r["doc_id"] not in (1, 2)}
    by_text = {r["text"] for r in found}
    assert len(found) == len(rows) + len(odd_rows())
    assert rows[0][1] in by_text and f"{short}\n{words(2, 9)}" in by_text
    assert texts[3] == f"{two}\n{words(3, 9)}" and texts[4] == words(4, 9)
    assert "" in by_text and words(1, 30_000) in by_text
    assert line_dedup.without_repeated_passages(frame(spark, [])).count() == 0


def test_passage_whose_parts_others_had_first(spark):
    a, b, c = (words(910 + i, 20) for i in range(3))
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b}\n{c}"), (4, f"{words(4, 9)}\n{a}\n{b}\n{c}"), (5, f"{c}\n{words(5, 9)}\n{a}")]
    found = line_dedup.without_repeated_passages(frame(spark, [(i, t, "en", "a", 1, "", 1, "") for i, t in rows])).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(rows) | {4: words(4, 9)}


def test_passages_inside_longer_lines(spark):
    passage, other = words(920, 50), words(921, 49)
    p1, p2 = words(922, 30), words(923, 30)
    rows = [(1, f"{words(1, 9)} {passage} {other}"), (2, f"{words(2, 9)} {passage} end\n{other}"), (3, f"first\n{passage} then {other}"),
            (4, f"{p1}\n{p2}"), (5, f"{p1}\nx\n{p1}\n{p2}")]
    found = line_dedup.without_repeated_passages(frame(spark, [(i, t, "en", "a", 1, "", 1, "") for i, t in rows])).collect()
    expected = dict(rows) | {2: f"{words(2, 9)} end\n{other}", 3: f"first\nthen {other}", 5: f"{p1}\nx"}
    assert {r["doc_id"]: r["text"] for r in found} == expected
    assert {r["doc_id"]: r["_removed"] for r in found} == {1: 0, 2: 50, 3: 50, 4: 0, 5: 60}


def test_repeated_words_equal_brute_force(spark):
    rng = random.Random(8)
    pool = words(930, 400).split()
    rows = []
    for i in range(80):
        text = []
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(380)
            text += pool[at:at + rng.randint(1, 20)] + [f"own{i}"] * rng.randint(0, 2)
        rows.append((i, " ".join(text)))
    seen, expected = {}, {}
    for i, text in rows:
        own = text.split()
        runs = [tuple(own[k:k + 7]) for k in range(len(own) - 6)]
        gone = {k + d for k, r in enumerate(runs) if seen.setdefault(r, i) != i for d in range(7)}
        expected[i] = " ".join(w for k, w in enumerate(own) if k not in gone)
    found = line_dedup.without_repeated_passages(frame(spark, [(i, t, "en", "a", 1, "", 1, "") for i, t in rows]), 7).collect()
    assert {r["doc_id"]: r["text"] for r in found} == expected != dict(rows)
