"""Each corpus operator on small made-up texts, against brute force, round trips or held-out rows."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (content_sort, decontamination, language, licences, line_quality, mixture, near_duplicates,
                          permutation, personal_data, repeated_passages, training_order)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, words=None):
    """Made-up text of n words."""
    pick = random.Random(seed)
    words = words or [f"w{k}" for k in range(300)]
    return " ".join(pick.choice(words) for _ in range(n))


#: Nulls, an empty text, white space only, repeated rows, ties and one very long text; all made up for the tests.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(1, 90)), (5, prose(1, 90)), (6, prose(1, 90)), (7, prose(2, 60_000)),
       (None, prose(3, 50)), (8, "Ünïcödé " * 40), (9, prose(1, 45) + "\n" + prose(4, 45)), (10, "same " * 200)]


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permutation_hits_every_place_once(size):
    first, other = (permutation.permuted(np.arange(size), size, key) for key in (1, 2))
    assert sorted(first.tolist()) == list(range(size))
    assert size < 64 or (first != other).any()


@pytest.mark.parametrize("rows", [ODD, []])
def test_token_shards_give_the_texts_back(spark, table, tmp_path, rows):
    import tiktoken

    ranks = training_order.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=training_order.SPLIT, mergeable_ranks=ranks, special_tokens={})
    extra = [(20, "a  b  c\n\n d\t"), (21, "it's 12,5%  \n")] if rows else []
    folder = str(tmp_path / "shards")
    docs = table(rows + extra).coalesce(1)
    placed = training_order.write_in_training_order(docs, folder, ranks, length=32, shard_sequences=100).collect()
    if not rows:
        assert placed == [] and not os.path.exists(folder)
        return
    assert sorted(r.slot for r in placed) == list(range(len(placed)))
    ids = {r.slot: r.ids for r in training_order.read_from(spark, folder, 0, 32, 100).collect()}
    assert len(ids) == len(placed) and training_order.read_from(spark, folder, 150, 32, 100).count() == len(placed) - 150
    # undo the order: sequence k of the only partition went to place k of the permutation
    order = permutation.permuted(np.arange(len(placed)), len(placed), 1)
    stream = [i for slot in order for i in ids[slot]]
    want = [i for _, text in rows + extra if text for i in [*plain.encode_ordinary(text), len(ranks)]]
    assert stream[:len(want)] == want and set(stream[len(want):]) <= {len(ranks)}


def test_mix_meets_its_targets(table):
    docs = table([(k, prose(k, 20 + k % 50), None, [None, "a", "b", "c"][k % 4]) for k in range(10, 410)] + ODD)
    mixed = mixture.mix_sources(docs, (3, 1, 2), block_words=16, shard_slots=64)
    rows = mixed.collect()
    assert len(rows) == 400 + len(ODD) and {r.row["size"] for r in rows} == {"mine"}
    for source in (None, "a", "b", "c"):
        own = [r for r in rows if r.row.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert sum({r.row.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(r.taken <= 2 * r.size for r in rows)
    taken = Counter()
    for r in mixture.taken_texts(mixed).collect():
        taken[r.doc_id] += len(WORDS.findall(r.text))
    want = Counter()
    for r in rows:
        want[r.row.doc_id] += r.taken
    assert taken == +want
    assert mixture.mix_sources(table([]), (1,)).count() == 0


def broadcast_steps(plan):
    """The lines of a plan that stand below a broadcast."""
    found, above = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if above is not None and depth > above:
            found.append(line)
        else:
            above = depth if "BroadcastExchange" in line else None
    return "\n".join(found)


def test_drawn_slots_and_blocks_are_not_broadcast(table, capsys):
    docs = table([(k, prose(k, 40), None, "ab"[k % 2]) for k in range(50)])
    mixture.mix_sources(docs, (3, 1, 2), block_words=8, shard_slots=64).explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "MapInPandas" not in broadcast_steps(plan)


def test_words_taken_are_not_broadcast(table, capsys):
    docs = table([(k, prose(k, 40), None, "ab"[k % 2]) for k in range(50)])
    report = mixture.mix_report(docs, (3, 1, 2))
    assert len(report.collect()) == 50
    report.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "Generate" in plan and "Generate" not in broadcast_steps(plan)


@pytest.mark.parametrize("lots", [1, 7, 4096])
def test_many_sources_meet_their_targets(table, lots):
    docs = table([(k, prose(k, 40 + k), None, None if k % 30 == 0 else f"s{k % 30}") for k in range(300)])
    rows = mixture.mix_sources(docs, (3, 1, 2), block_words=8, shard_slots=64, most_lots=lots).collect()
    size = Counter()
    for r in rows:
        size[r.row.source] += r.size
    names = [*sorted(s for s in size if s), None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    left, open_, want = 1.5 * sum(size.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > 2 * size[s]}
        want |= {s: 2 * size[s] if full else weight[s] * unit for s in full or open_}
        left -= sum(want[s] for s in full)
        open_ = open_ - full if full else set()
    for r in rows:
        assert (r.source_size, r.target) == (size[r.row.source], pytest.approx(want[r.row.source])) and r.taken <= 2 * r.size
    for s in names:
        assert sum(r.taken for r in rows if r.row.source == s) == pytest.approx(want[s], rel=0.03)


def test_shard_counts_add_up_to_the_slots():
    slots = np.array([700, 0, 250, 51])
    shards = [mixture.shard_counts(k, slots, 100, seed=3) for k in range(11)]
    assert [int(c.sum()) for c, _ in shards] == [100] * 10 + [1]
    assert (sum(c for c, _ in shards) == slots).all()
    assert all((shards[k][1] == sum(c for c, _ in shards[:k])).all() for k in range(1, 11))


def test_language_of_held_out_texts(table):
    # invented vocabularies stand for languages
    words = {"x": ["bane", "tilo", "rumi", "bato"], "y": ["scht", "kron", "pfer", "tzak"]}
    docs = table([(k, prose(k, 30, words[g]).upper() if k % 5 == 0 else prose(k, 30, words[g]), g) for k in range(80) for g in ["xy"[k % 2]]]
                 + [(100, None, "x"), (101, "12 !", "y"), (102, prose(1, 30, words["x"]), None), (None, "bane tilo", "x")])
    got = {r.doc_id: r for r in language.language_report(docs).collect()}
    assert len(got) == 84 and any(r.held_out for r in got.values())
    assert all(got[k].lang_pred == "xy"[k % 2] and 0 <= got[k].score <= 1 for k in range(80))
    assert got[100].lang_pred == got[101].lang_pred == "und" and got[102].lang_pred == got[None].lang_pred == "x"
    assert language.language_report(table([])).count() == 0
    assert {r.lang_pred for r in language.language_report(table([(1, "abc")])).collect()} == {"und"}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_equal_texts(table, keep):
    docs = table([r for r in ODD if r[0] is not None and r[0] != 5] + [(k, "copy") for k in range(100, 140)])
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    for r in content_sort.exact_duplicates(docs, keep).collect():
        text, ids = next((t, g) for t, g in groups.items() if r.doc_id in g)
        best = (min if keep == "smallest" else max)(ids)
        assert tuple(r) == (r.doc_id, best, len(ids), r.doc_id == best, sha256(text.encode()).hexdigest())
    assert content_sort.exact_duplicates(table([])).count() == 0


def test_block_max_search_finds_what_a_full_sum_finds():
    pick = random.Random(5)
    for _ in range(300):
        lists = []
        for _ in range(pick.randint(1, 7)):
            items = sorted(pick.sample(range(400), pick.randint(1, 200)))
            weights = [pick.random() for _ in items]
            at = range(0, len(items), decontamination.BLOCK)
            lists.append(decontamination.Postings(items, weights, [items[min(a + decontamination.BLOCK, len(items)) - 1] for a in at],
                                                  [max(weights[a:a + decontamination.BLOCK]) for a in at], max(weights)))
        total = Counter()
        for one in lists:
            total.update(dict(zip(one.items, one.weights, strict=True)))
        least = pick.uniform(0.4, 3)
        assert sorted(i for i, _ in decontamination.search(lists, least)) == sorted(i for i, w in total.items() if w >= least)


def test_leaked_items_are_found_and_clean_texts_left(spark, table, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 4)  # so that several rounds are needed
    items = spark.createDataFrame([(k, f"{prose(1000 + k, 20)}. {prose(2000 + k, 6)}.") for k in range(10)]
                                  + [(50, None), (None, "no id"), (51, "too short")], "item_id long, text string")
    texts = {r.item_id: r.text for r in items.collect()}
    docs = table(ODD + [(100 + k, f"{prose(k, 70 * k)} {texts[k]} {prose(k + 1, 30)}", None, None) for k in range(10)])
    parts = decontamination.question_and_answer(items)
    found = decontamination.find_leaks(docs, parts).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100 + k, k) for k in range(10)]
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 1000)  # one round gives the same scores
    assert sorted(map(repr, decontamination.find_leaks(docs, parts).collect())) == sorted(map(repr, found))
    assert decontamination.without_leaks(docs, parts).count() == len(ODD)
    assert decontamination.find_leaks(docs, parts.limit(0)).count() == 0
    assert decontamination.find_leaks(table([]), parts).count() == 0


def test_short_items_leak_only_word_for_word(spark, table):
    # made-up questions; the last two have no answer or no id
    items = spark.createDataFrame([(1, "Capital of Peru?", "Lima"), (2, "Is ice cold?", "Yes, it is."), (3, "Lima", None), (None, "So?", "No")],
                                  "item_id long, question string, answer string")
    docs = table(ODD + [(100, f"{prose(1, 50)} capital of Peru?\nLima {prose(2, 9)}"), (101, "Lima is the capital of Peru? Yes"), (102, "So? No"),
                        (103, "Is ice cold? Yes, it is."), (104, "Capital of Peru? Lima Is ice cold? Yes, it is. Capital of Peru? Lima")])
    for some, want in ((items, [(100, 1, 50), (103, 2, 0), (104, 1, 0), (104, 2, 4)]), (items.where("item_id = 3"), [])):
        assert sorted((r.doc_id, r.item_id, r.first_word) for r in decontamination.find_leaks(docs, some).collect()) == want
    assert decontamination.without_leaks(docs, items).count() == len(ODD) + 2


def test_licence_notices(table):
    # notices worded unlike the templates, and texts that only mention licences
    docs = table(ODD + [(100, prose(1, 40) + "\nThis file is licensed under the Apache License Version 2.0\n" + prose(2, 30)),
                        (101, "Released under the terms of the MIT License."), (102, "She has had a driving licence since May."),
                        (None, "© 2021 Someone. All rights reserved.")] + [(200 + k, prose(k, 40)) for k in range(60)])
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.licence_report(docs).collect()}
    assert found == {(100, 1, "apache-2.0"), (101, 0, "mit"), (None, 0, "all-rights-reserved")}
    assert licences.licence_report(table([])).count() == 0


def test_licence_notices_inside_long_lines(table):
    mit, cc = "Released under the MIT License.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."
    docs = table([(k, prose(k, 40)) for k in range(60)] + [(100 + k, f"{prose(k, 61 * k)} {mit} {prose(k + 50, 500 - 61 * k)}") for k in range(9)]
                 + [(200, f"{prose(1, 300)} {mit} {prose(2, 90)} {cc} {prose(3, 70)}\nAll rights reserved."), (201, prose(5, 5000))])
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licences.licence_report(docs).collect())
    assert found == [(100 + k, 0, "mit") for k in range(9)] + [(200, 0, "cc-by-nc"), (200, 0, "mit"), (200, 1, "all-rights-reserved")]


@pytest.mark.parametrize("most", [1, 2000])
def test_repeated_windows_against_brute_force(table, most):
    passage = prose(77, 60)
    rows = ODD + [(100 + k, f"{prose(k, 25)} {passage} {prose(k + 50, 25)}") for k in range(6)]
    rows += [(200, prose(9, 34)), (201, prose(9, 34)), (202, prose(8, 35)), (203, prose(8, 35)), (204, "again and " * 18)]
    split = [WORDS.findall(text or "") for _, text in rows]
    seen = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    want = Counter()
    for (doc_id, _), words in zip(rows, split, strict=True):
        gone = {j for k in range(len(words) - 34) if seen[tuple(words[k:k + 35])] > 1 for j in range(k, k + 35)}
        want[doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    got = repeated_passages.remove_repeated(table(rows), 35, most).select("row.doc_id", "n_words", "n_removed", "kept")
    assert Counter(map(tuple, got.collect())) == want
    assert repeated_passages.remove_repeated(table([]), 35).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_against_brute_force(table, size, monkeypatch):
    # Small shares and blocks, so that each group is dealt over several tasks.
    monkeypatch.setattr(near_duplicates, "SHARE", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    pick, rows = random.Random(3), [r for r in ODD if r[0] not in (None, 5)]
    for group in range(4):
        words = prose(group + 500, 60 + 30 * group).split()
        for k in range(12):
            changed = [w if pick.random() > 0.004 * k else "new" for w in words]
            rows.append((100 * (group + 1) + k, " ".join(changed)))
    sets = {}
    for doc_id, text in rows:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    part = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {d: low if p == high else p for d, p in part.items()}
    got = {tuple(r) for r in near_duplicates.near_duplicates(table(rows), size, 80).collect()}
    assert got == {(d, len(s), part[d], part[d] == d) for d, s in sets.items()}
    assert near_duplicates.near_duplicates(table([])).count() == 0


def test_quality_of_held_out_documents(spark, table):
    good = lambda k: "\n".join(prose(k + j, 12) + "." for j in range(1 + k % 5))
    bad = lambda k: "\n".join(prose(k + j, 12).upper().replace(" ", "!! ") for j in range(1 + k % 5))
    rows = [(k, (bad if k % 3 == 0 else good)(k)) for k in range(150)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)] + [(None, 1), (2, 1), (1, None)], "doc_id long, quality int")
    docs = table(rows + [(500, None), (501, ""), (502, "\n\n"), (None, good(1)), (503, good(7) * 3000)])
    got = {r.doc_id: r for r in line_quality.quality_report(docs, labels).collect()}
    assert all(got[k].predicted == int(k % 3 > 0) for k in range(150)) and any(got[k].held_out for k in range(150))
    assert all(0 <= r.score <= 1 for r in got.values()) and got[500].score == got[501].score == got[502].score
    assert line_quality.quality_report(table([]), labels).count() == 0
    assert {r.score for r in line_quality.quality_report(docs, labels.limit(0)).collect()} == {0.5}


def test_chain_marginals_against_all_labellings():
    odds, stay, first = np.array([0.5, -1.0, 2.0, 0.3]), 0.7, np.array([0, 3, 3, 4])
    good, same = line_quality.marginals(odds, first, stay)
    weights = {}
    for bits in range(8):
        y = [bits >> k & 1 for k in range(3)]
        weights[tuple(y)] = np.exp(sum(o * v for o, v in zip(odds, y, strict=False)) + stay * sum(a == b for a, b in zip(y, y[1:], strict=False)))
    total = sum(weights.values())
    for k in range(3):
        assert good[k] == pytest.approx(sum(w for y, w in weights.items() if y[k]) / total)
    assert same[0] == pytest.approx(sum(w for y, w in weights.items() if y[0] == y[1]) / total)
    assert good[3] == pytest.approx(1 / (1 + np.exp(-0.3)))


def test_personal_data(table):
    # made-up addresses and numbers; the card and account numbers only pass their checksums
    text = "Mail a.b@c.example or call +44 20 7946 0958. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. IBAN GB82 WEST 1234 5698 7654 32, host 10.0.0.1 not 10.0.0.999"
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(ODD + [(100, text)])).collect()}
    assert [(f.kind, text[f.start:f.end]) for f in found[100].findings] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958"),
        ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert not any(found[k].findings for k in range(1, 11))
    assert personal_data.personal_data_report(table([])).count() == 0


def test_account_numbers_before_other_words(table):
    # account numbers of the kind that banks print as examples, not of real accounts
    numbers = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    ends = ["", " Please pay", " 2024", " A", " BIC COBADEFF", ", 2024", " please", " DE89 3704 0044 0532 0130 00"]
    texts = [f"To {n}{e}" for n in numbers for e in ends]
    found = {r.doc_id: [f.value for f in r.findings if f.kind == "iban"] for r in personal_data.find_personal_data(table(list(enumerate(texts)))).collect()}
    assert found == {k: [numbers[k // len(ends)]] + [ends[-1].strip()] * (k % len(ends) == len(ends) - 1) for k in range(len(texts))}
    wrong = table([(1, "DE89370400440532013001 Please"), (2, "DE89370400440532013000X"), (3, "XDE89370400440532013000 A")])
    assert not any(r.findings for r in personal_data.find_personal_data(wrong).collect())


def test_base_kinds_against_their_patterns(table):
    # random strings of the characters that the four kinds are made of
    pick, alphabet = random.Random(6), "0123456789" * 3 + "..--+() @@aZ%_é𝄞\n"
    texts = ["".join(pick.choice(alphabet) for _ in range(pick.randint(0, 80))) for _ in range(3000)]
    # made-up numbers, many in one text
    texts += [" ".join(f"a{k}@b.example 10.0.{k % 300}.1 +44 20 7946 {k:04} 4111 1111 1111 {k:04}" for k in range(3000))]

    def luhn(digits):
        return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    for r in personal_data.find_personal_data(table(list(enumerate(texts)))).collect():
        want = [(kind, m.start(), m.end()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, texts[r.doc_id]) if holds(m[0])]
        assert [(f.kind, f.start, f.end) for f in r.findings if f.kind in kinds] == want


def test_long_and_repeated_texts_give_the_driver_few_lines(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "LEARNED_LINES", 7)
    seen = []
    monkeypatch.setattr(line_quality, "fit", lambda features, sizes, first, labels: seen.append(np.diff(first).tolist()))
    rows = [(1, 1, "a line.\n" * 5000), (2, 0, "one\ntwo"), (3, 0, None)] + [(4, 1, "x\n" * 6)] * 50
    line_quality.learn_quality(spark.createDataFrame(rows, "doc_id long, quality int, text string"))
    assert seen == [[7, 2, 0, 6]]


def test_less_common_and_unknown_licences(table):
    # the last two only mention licences
    texts = ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not given, get one.", "Released under the ISC License",
             "This is free and unencumbered software released into the public domain.", "Licensed under the Eclipse Public License, see NOTICE.",
             "Distributed under the Boost Software License.", "She has had a driving licence since May.", "The license of a program says who may copy it."]
    docs = table([(k, f"{prose(k, 30)}\n{t}\n{prose(k + 9, 20)}") for k, t in enumerate(texts)] + [(100 + k, prose(k, 40)) for k in range(60)])
    found = sorted((r.doc_id, r.family) for r in licences.licence_report(docs).collect())
    assert found == [(0, "mpl-2.0"), (1, "isc"), (2, "public-domain"), (3, "unknown"), (4, "unknown")]
