"""Toxicity, spelling variants and the conversation trie on small made-up rows."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from shoplens.llm import conversation_trie, spelling_variants, toxicity


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(300)}" for _ in range(n))


def test_toxicity_of_held_out_documents(spark, table):
    # "grubb" and "snark" are made-up insults; clean texts never hold them
    insult = lambda k: ["Grubb!", "snark,", "grubbing", "GRUBB"][k % 4]
    rows = [(k, f"{prose(k, 20 + k)} {insult(k) if k % 4 == 0 else 'plain'} {prose(k + 900, 9)} {insult(k // 4) if k % 4 == 0 else 'word'}") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (1, None), (2, 0), (2, 0)], "doc_id long, toxic int")
    odd = [(500, None), (501, ""), (502, " \n"), (None, "grubb snark"), (503, prose(5, 50_000)), (2, "a second row of one document")]
    rows_out = toxicity.toxicity_report(table(rows + odd), labels).collect()
    got = {r.doc_id: r for r in rows_out}
    assert len(rows_out) == 406 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows_out)
    held = [k for k in range(400) if got[k].held_out and k != 2]
    assert len(held) > 50 and all(got[k].predicted == (k % 4 == 0) for k in held)
    assert got[500].score == got[501].score == got[502].score < 0.7 and got[503].predicted == 0
    assert toxicity.toxicity_report(table([]), labels).count() == 0
    assert {r.score for r in toxicity.toxicity_report(table(rows[:9]), labels.limit(0)).collect()} == {0.5}


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    return a != b and (a[k + 1:] == b[k:] or len(a) == len(b) and a[k + 1:] == b[k + 1:])


def test_spelling_variants_against_all_pairs(spark):
    pick, count = random.Random(8), Counter({"ü" * 3000: 2, "ü" * 3001: 50, "colour": 5000, "color": 300, "colr": 20, "clr": 2})
    for _ in range(500):
        count["".join(pick.choice("aeté𝄞") for _ in range(pick.randint(3, 6)))] += pick.choice([1, 2, 30, 400])
    rows = spark.createDataFrame([(w, n) for w, n in count.items()] + [(None, 3)], "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS form")
    words = {w: n for w, n in count.items() if len(w) >= 3 and n >= 2}
    want = {}
    for w, n in words.items():
        near = [o for o in words if abs(len(o) - len(w)) < 2 and one_edit(w, o)]
        best = min(near, key=lambda o: (-words[o], o), default=None)
        want[w] = (best if near and words[best] >= 10 * n else None, n, len(near))
    got = {r.word: r for r in spelling_variants.spelling_variants(rows, least_length=3).collect()}
    assert got.keys() == want.keys()
    for w, (form, n, n_near) in want.items():
        root = w
        while want[root][0]:
            root = want[root][0]
        assert tuple(got[w]) == (w, form, root, n, n_near, words.get(form))
    assert got["clr"].root == "colour"
    assert spelling_variants.spelling_variants(rows.limit(0)).count() == 0


def test_words_are_runs_of_letters(table):
    docs = table([(1, "It's ÉTÉ-Été x2y"), (2, None), (3, ""), (None, "End")])
    assert sorted(r.word for r in spelling_variants.letter_runs(docs).collect()) == sorted(["it", "s", "ÉtÉ", "Été", "x", "y", "end"])


def plain_trie(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    below, saved, leaves = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for prefix, own in members.items():
        for d in range(len(prefix) + 1):
            saved[prefix[:d]] += (len(own) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            leaves[prefix[:d]] += not below[prefix]
    for prefix, own in members.items():
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(prefix))
        yield (own[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(own), below[prefix], leaves[prefix], saved[prefix],
               sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("kind", ["few openings", "one text", "long"])
def test_trie_against_all_prefixes(spark, kind, monkeypatch):
    monkeypatch.setattr(conversation_trie, "STRETCH", 3)
    monkeypatch.setattr(conversation_trie, "IDS_IN_PIECE", 2)
    pick = random.Random(11)
    texts = {"few openings": ["a", "é", ""], "one text": ["same"], "long": ["x", "yy"]}[kind]
    length = {"few openings": 5, "one text": 4, "long": 40}[kind]
    chats = {c: [(pick.choice(["user", "bot"]) if kind != "one text" else "user", pick.choice(texts)) for _ in range(pick.randint(0, length))] for c in range(-60, 240)}
    chats |= {c: chats[7] for c in range(500, 600)}  # a large group of equal conversations
    rows = [(c, t, role or None, text or None, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*chats, None]], "conv_id long")
    assert Counter(map(tuple, conversation_trie.prefix_trie(turns, ids).collect())) == Counter(plain_trie(chats))
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 5, "user", "late"), (1, None, "user", "first"), (1, 2, None, None), (1, 2, "bot", "b"), (1, 2, "bot", "b"), (None, 1, "user", "none")]
    got = conversation_trie.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("turn").collect()
    assert [tuple(r) for r in got] == [(1, 0, "user", "first"), (1, 1, "", ""), (1, 2, "bot", "b"), (1, 3, "bot", "b"), (1, 4, "user", "late")]
